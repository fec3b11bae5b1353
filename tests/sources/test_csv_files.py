"""Tests for the CSV dialect. The edge-case strings are synthetic."""

import csv
from datetime import date, datetime

import pytest

from lapforge.sources.csv_files import read_csv, read_csv_by_name, write_csv
from lapforge.sources.tables import save_unless_empty
from tests.support import assert_rows, make_df

TEXTS = [
    None,
    "NA",
    "a,b",
    '"quoted" and ""doubled""',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\r\nreturn\r",
    "\ttabbed\t",
    "  padded  ",
    " ",
    "#hash",
    "Zoë Zoe\N{COMBINING DIAERESIS} 車",
    "long " * 5000,
]


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_round_trip_preserves_all_values_except_empty_strings(
    spark, tmp_path, byte_order_mark
):
    schema = "text string, id int, born date, at timestamp_ntz"
    temporal_values = (date(1898, 6, 9), datetime(2024, 3, 10, 2, 30, 0, 123_456))
    rows = [(text, row_id, *temporal_values) for row_id, text in enumerate(TEXTS)]
    write_csv(
        make_df(spark, schema, [*rows, ("", 99, None, None)]).repartition(2),
        str(tmp_path),
        byte_order_mark,
    )
    expected = [*rows, (None, 99, None, None)]
    assert_rows(read_csv(spark, str(tmp_path), schema), expected)
    assert_rows(read_csv_by_name(spark, str(tmp_path), schema), expected)

    stdlib_values = {}
    for file in tmp_path.glob("*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbf") == byte_order_mark
        with file.open(encoding="utf-8-sig", newline="") as stream:
            stdlib_values |= {
                int(row["id"]): row["text"] or None for row in csv.DictReader(stream)
            }
    assert stdlib_values == {row_id: text for text, row_id, *_ in expected}


def test_resolves_columns_by_header_in_each_file(spark, tmp_path):
    (tmp_path / "full [1] 100%.csv").write_text(
        '"Id",Name,code\r\n1,"Ana, Jr.",ANA\r\n', encoding="utf-8-sig"
    )
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "a+b.csv").write_text(
        "extra,name,id\nx,Bo,2\ny,Cy,not a number\n"
    )
    (tmp_path / "header_only.csv").write_text("id\n")
    (tmp_path / "empty.csv").write_text("")
    assert_rows(
        read_csv_by_name(spark, str(tmp_path), "id int, name string, code string"),
        [(1, "Ana, Jr.", "ANA"), (2, "Bo", None), (None, "Cy", None)],
    )


def test_arrays_are_serialized_as_json(spark, tmp_path):
    write_csv(
        make_df(
            spark,
            "id int, items array<struct<a: string>>",
            [(1, [{"a": "x"}]), (2, None)],
        ),
        str(tmp_path),
    )
    assert_rows(
        read_csv(spark, str(tmp_path), "id int, items string"),
        [(1, '[{"a":"x"}]'), (2, None)],
    )


def test_save_overwrites_existing_output_unless_input_is_empty(spark, tmp_path):
    path = tmp_path / "table"
    assert save_unless_empty(spark.range(0), str(path), write_csv) == 0
    assert not path.exists()
    assert [
        save_unless_empty(spark.range(row_count), str(path), write_csv)
        for row_count in (5, 2, 0)
    ] == [5, 2, 0]
    assert_rows(read_csv(spark, str(path), "id bigint"), [(0,), (1,)])
