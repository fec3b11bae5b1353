"""Tests for parallel reads of large CSV files. The edge-case values and malformed files are synthetic."""

import csv
import gzip
import random
import re
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from lapforge.cli import main
from lapforge.operators.columns import union_by_name
from lapforge.sources import csv_scans
from lapforge.sources.csv_files import scan_csv_by_header
from lapforge.sources.csv_scans import FILE_ORDER
from lapforge.sources.imports import find_import_defects, import_table
from lapforge.sources.tables import read_saved_table
from tests.support import assert_rows, get_final_plan, collect_sorted_rows, settings

SINGLE_LINE_VALUES = [
    None,
    "NA",
    "a,b",
    '"',
    '""',
    'say "hi", then',
    "back\\",
    " ",
    " padded ",
    "#hash",
    "Zoë 車",
    "long " * 90,
]
MULTILINE_VALUES = [
    "two\nlines",
    "\n",
    "\n\n \n",
    '"\n"',
    '7,"x"\n8,y\n',
    "lone\rreturn",
    "both\r\nends\r",
    "many\n" * 3000,
]


@pytest.fixture(autouse=True)
def small_splits(spark) -> Iterator[None]:
    """Lower the size thresholds so that files of a few kilobytes are split."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "8192",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf), patch.object(
        csv_scans, "MAX_WHOLE_FILE_BYTES", 8192
    ):
        yield


def write_file(path: Path, texts: list[str | None], ending: str = "\n") -> list[tuple]:
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "wt", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("id", "text"), *enumerate(texts)]
        )
    return list(enumerate(texts))


def scan(spark, path: Path) -> DataFrame:
    return union_by_name(
        scan_csv_by_header(spark, str(path), StructType.fromDDL("id int, text string"))
    )


def collect_in_file_order(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*FILE_ORDER).drop("origin").collect()]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_file_is_read_in_parallel_and_preserves_row_order(
    spark, tmp_path, ending
):
    expected = write_file(
        tmp_path / "one [large] file.csv",
        random.Random(1).choices(SINGLE_LINE_VALUES, k=2000),
        ending,
    )
    df = scan(spark, tmp_path)
    assert df.select(spark_partition_id()).distinct().count() > 8
    assert collect_in_file_order(df) == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, ending):
    texts = (
        SINGLE_LINE_VALUES * 60 + MULTILINE_VALUES[:-1] * 60 + MULTILINE_VALUES[-1:] * 2
    )
    random.Random(2).shuffle(texts)
    expected = write_file(tmp_path / "a.csv", texts, ending) + write_file(
        tmp_path / "b 100%.csv", texts[::-1], ending
    )
    df = scan(spark, tmp_path)
    assert df.select("origin.offset").distinct().count() > 4
    assert collect_in_file_order(df) == expected


def test_mixed_csv_variants_are_read_into_one_table(spark, tmp_path):
    expected = [
        *write_file(tmp_path / "1 plain.csv", SINGLE_LINE_VALUES * 50),
        *write_file(tmp_path / "2 small.csv", MULTILINE_VALUES[:-1]),
        *write_file(tmp_path / "3 large.csv", MULTILINE_VALUES * 2),
        *write_file(tmp_path / "4 packed.csv.gz", [f"{i**9}\n" for i in range(2000)]),
    ]
    # Stray quotes in unquoted fields must not be parsed as the start and end of one multiline record.
    sizes = ['5" disk', *["plain"] * 3000, '3" disk']
    (tmp_path / "5 stray.csv").write_text(
        "id,text\n" + "".join(f"{key},{text}\n" for key, text in enumerate(sizes))
    )
    (tmp_path / "6 late header.csv").write_text("\n\ntext,id\n\nlast,0\n\n")
    assert collect_in_file_order(scan(spark, tmp_path)) == [
        *expected,
        *enumerate(sizes),
        (0, "last"),
    ]


def test_multiline_field_is_detected_despite_stray_quotes(spark, tmp_path):
    (tmp_path / "even.csv").write_text(
        'size,text,other,id\n5" disk,"two\nlines",3" disk,1\n'
    )
    assert collect_in_file_order(scan(spark, tmp_path)) == [(1, "two\nlines")]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_multiline_file_with_stray_quotes_is_still_split(spark, tmp_path, ending):
    rng = random.Random(3)
    path = tmp_path / "stray.csv"
    texts = [
        "".join(rng.choices('a,"\n ', k=rng.randint(1, 9))) for _ in range(3000)
    ] + ['"\n' * 9000, MULTILINE_VALUES[-1]]
    rng.shuffle(texts)
    unquoted = ["plain", '5" disk', 'a""', 'ends"', ""]
    lines = [
        ",".join(
            [
                rng.choice(unquoted),
                '"' + text.replace('"', '""') + '"',
                rng.choice(unquoted),
                str(key),
            ]
        )
        for key, text in enumerate(texts)
    ]
    path.write_text(ending.join(["size,text,other,id", *lines]), newline="")
    with path.open(newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts
    df = scan(spark, tmp_path)
    assert df.select("origin.offset").distinct().count() > 8
    assert collect_in_file_order(df) == list(enumerate(texts))


def test_supports_multiline_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\n"lap\n\ntime",id,text\n90,1,one\n')
    (tmp_path / "b.csv").write_text(
        '"lap\nnumber",text,id\n7,"t\nwo",2\n', encoding="utf-8-sig"
    )
    assert collect_in_file_order(scan(spark, tmp_path)) == [(1, "one"), (2, "t\nwo")]


def test_unclosed_quote_exceeding_record_size_limit_raises_with_file_name(
    spark, tmp_path
):
    (tmp_path / "open quote.csv").write_text('id,text\n0,"open\n' + "1,plain\n" * 5000)
    with patch.object(csv_scans, "MAX_RECORD_BYTES", 20_000), pytest.raises(
        ValueError, match="open quote.csv"
    ):
        scan(spark, tmp_path)


def test_generated_ids_are_sequential_across_splits(spark, tmp_path):
    (tmp_path / "drivers.csv").write_text(
        "driverId\n" + "".join(f"d{i}\n" for i in range(9000, 0, -1))
    )
    imported_df = import_table(spark, str(tmp_path), "drivers").select(
        "driver_key", "driverid"
    )
    assert_rows(imported_df, [(9001 - i, f"d{i}") for i in range(1, 9001)])


def test_multiline_records_are_parsed_at_every_offset_in_line_block(spark, tmp_path):
    texts = [
        text
        for newlines in (1, 2, 63, 64, 65, 130)
        for gap in range(66)
        for text in ["\n" * newlines, *"a" * gap]
    ]
    expected = write_file(tmp_path / "runs.csv", texts)
    assert collect_in_file_order(scan(spark, tmp_path)) == expected


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    write_file(
        tmp_path / "one break.csv",
        [*SINGLE_LINE_VALUES * 100, "two\nlines", *SINGLE_LINE_VALUES * 100],
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        get_final_plan(scan(spark, tmp_path)),
    )
    assert [re.sub(r"#\w+", "", keys) for keys in shuffle_keys] == ["file, record"]


@pytest.mark.parametrize(
    ("name", "copies"), [("Ana", 1), ('"A\nna"', 1), ("Ana", 900), ('"A\nna"', 900)]
)
def test_all_read_strategies_report_same_defects(spark, tmp_path, name, copies):
    valid_rows = [f"ana,{name},7.0,1990-01-31", "bo,, ,"] * copies
    invalid_rows = ["cy,Cy,seven,1990-02-30", "di,Di,8,1990-01-31,more", "ed,E"]
    header = "driverId,givenName,permanentNumber,dateOfBirth"
    (tmp_path / "drivers.csv").write_text(
        "\n".join([header, *valid_rows, *invalid_rows])
    )
    assert_rows(
        find_import_defects(spark, str(tmp_path), "drivers").drop("origin"),
        [
            ("unreadable", "permanentnumber", "seven"),
            ("unreadable", "dateofbirth", "1990-02-30"),
            ("field_count", None, invalid_rows[1]),
            ("field_count", None, invalid_rows[2]),
        ],
    )


def test_strict_import_reports_first_defect_and_imports_nothing(spark, tmp_path):
    source_path = tmp_path / "drivers.csv"
    table_path = tmp_path / "data" / "drivers.parquet"
    command = [
        "import",
        "drivers",
        "--input",
        str(source_path),
        "--output",
        str(table_path.parent),
        "--strict",
    ]
    source_path.write_text("driverId,note\nana,one\nbo,two, three\ncy\n")
    with pytest.raises(SystemExit, match="1 of 2: 'bo,two, three' in .*drivers.csv"):
        main([*command, "--defects", f"{tmp_path}/defects"])
    assert collect_sorted_rows(
        read_saved_table(spark, f"{tmp_path}/defects"), "text"
    ) == [("bo,two, three",), ("cy",)]
    assert not table_path.exists()
    source_path.write_text("driverId,note\nana,one\n")
    main(command)
    assert collect_sorted_rows(
        read_saved_table(spark, str(table_path)), "driverid"
    ) == [("ana",)]
