"""Scan CSV files of any size in parallel, tracking each row's position in its source file.

Quoted fields can contain line breaks, so in general Spark has to read each file in a single task. One distributed pass
over the raw lines finds each file's header and detects multiline records. The result determines the read strategy:

* files without multiline records are split like any text file;
* small or compressed files with multiline records are read without splitting;
* large files with multiline records are split, and those records are reassembled afterwards.
"""

import csv
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    collect_set,
    expr,
    from_csv,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lapforge.paths import escape_glob
from lapforge.sources.csv_quotes import (
    ends_inside_quotes,
    is_blank_line,
    with_record_boundaries,
)

QUOTING = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MAX_WHOLE_FILE_BYTES = 128 * 1024 * 1024
MAX_RECORD_BYTES = 128 * 1024 * 1024

ORIGIN_SCHEMA = (
    "origin struct<file: string, offset: bigint, line: bigint, modified: timestamp>"
)
FILE_ORDER = ["origin.file", "origin.offset", "origin.line"]
# Corrupt record column. Add it as a schema's last field, of type string, to capture records with the wrong field count.
MISFIT = "_misfit"

_ORIGIN = """struct(_metadata.file_path AS file, _metadata.file_block_start AS offset,
    monotonically_increasing_id() AS line, _metadata.file_modification_time AS modified) AS origin"""


class CsvFileGroup(NamedTuple):
    """Files that share a header and a read strategy."""

    header: list[str]
    scan: Callable[[StructType], DataFrame]
    """Read the files, applying a schema by position and adding ``origin``. Sort by ``FILE_ORDER`` for source order."""


def discover_csv_groups(
    spark: SparkSession, path: str | list[str]
) -> Iterator[CsvFileGroup]:
    """Group the CSV files at or under ``path`` by header and read strategy, skipping files without a header line.

    Raises if a multiline record exceeds ``MAX_RECORD_BYTES``, for example because of an unclosed quote.
    """
    if not path:
        return
    is_large = f"_metadata.file_size > greatest({MAX_WHOLE_FILE_BYTES}, _metadata.file_block_length) AS is_large"
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "value", _ORIGIN, is_large
    )
    value = col("value")
    # Outside multiLine mode, Spark skips whitespace-only lines even though they can be valid rows.
    needs_multiline = ends_inside_quotes(value) | (value != "") & is_blank_line(value)
    header_order = when(
        (col("origin.offset") == 0) & ~is_blank_line(value), col("origin.line")
    )
    files = (
        lines.withColumn("is_irregular", needs_multiline)
        .filter("origin.offset = 0 OR is_irregular")
        .groupBy("origin.file", "is_large")
        # collect_set makes Spark use hash aggregation. With min_by alone, it would sort all lines first.
        .agg(
            min_by("value", header_order).alias("header"),
            collect_set("is_irregular").alias("verdicts"),
        )
        .filter("header IS NOT NULL")
        .withColumn("is_irregular", array_max("verdicts"))
    )
    needs_reassembly = expr("is_irregular AND is_large") | ends_inside_quotes(
        col("header")
    )
    groups = files.groupBy("header", "is_irregular", needs_reassembly).agg(
        collect_list("file")
    )
    for header, needs_multiline, needs_reassembly, uris in sorted(groups.collect()):
        if needs_reassembly:
            yield from _group_multiline_files(spark, uris)
        else:
            yield CsvFileGroup(
                _names(header), partial(_scan_files, spark, uris, needs_multiline)
            )


def _build_read_options(schema: StructType) -> dict[str, str]:
    """Build the CSV read options. Spark only checks a record's field count when column pruning is disabled."""
    corrupt_record_options = {
        "columnNameOfCorruptRecord": MISFIT,
        "columnPruning": "false",
    }
    return QUOTING | corrupt_record_options if MISFIT in schema.names else QUOTING


def _scan_files(
    spark: SparkSession, uris: list[str], whole: bool, schema: StructType
) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **_build_read_options(schema), header=True, multiLine=whole
    )
    return reader.csv(_uris_to_paths(uris)).selectExpr("*", _ORIGIN)


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    parsed = records.select(
        from_csv("value", schema.toDDL(), _build_read_options(schema)).alias("record"),
        "origin",
    )
    return parsed.select("record.*", "origin")


def _group_multiline_files(
    spark: SparkSession, uris: list[str]
) -> Iterator[CsvFileGroup]:
    """Group files by their header record, which may itself span multiple lines."""
    lines = with_record_boundaries(
        spark.read.text(_uris_to_paths(uris), lineSep="\n").selectExpr("value", _ORIGIN)
    )
    _validate_record_sizes(lines)
    headers = (
        _assemble_records(lines.filter("is_heading"))
        .filter(~is_blank_line(col("value")))
        .groupBy("value")
    )
    for header, group_uris in sorted(
        headers.agg(collect_list("origin.file")).collect()
    ):
        records = _assemble_records(
            lines.filter(col("file").isin(group_uris) & ~col("is_heading"))
        )
        yield CsvFileGroup(_names(header), partial(_parse_records, records))


def _validate_record_sizes(lines: DataFrame) -> None:
    sizes = (
        lines.filter("is_heading OR NOT is_whole")
        .groupBy("file", "record")
        .agg(F.sum("size").alias("size"))
    )
    for file, _, size in sizes.filter(col("size") > MAX_RECORD_BYTES).take(1):
        raise ValueError(
            f"{unquote(file)} has a record of {size} bytes: a closing quote or a line feed is missing"
        )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records with a ``value`` and ``origin``. Only the lines of multiline records are shuffled."""
    record_text = array_join(
        sort_array(collect_list(struct("origin.offset", "origin.line", "value")))[
            "value"
        ],
        "\n",
    )
    multiline_groups = lines.filter("NOT is_whole").groupBy("file", "record")
    multiline_records = multiline_groups.agg(
        record_text.alias("value"), F.min("origin").alias("origin")
    )
    records = (
        lines.filter("is_whole")
        .select("value", "origin")
        .union(multiline_records.select("value", "origin"))
    )
    without_trailing_cr = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return records.withColumn("value", without_trailing_cr).filter("value != ''")


def _names(header: str) -> list[str]:
    return next(csv.reader([header]))


def _uris_to_paths(uris: list[str]) -> list[str]:
    return [escape_glob(unquote(uri)) for uri in sorted(uris)]
