"""Read and write the project's CSV dialect: UTF-8, header row, minimal quoting, doubled quotes, nulls as empty fields.

Empty strings are indistinguishable from nulls and are read back as null. All other strings round-trip unchanged,
including leading and trailing whitespace.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import StringType, StructField, StructType

from lapforge.operators.columns import quoted, union_by_name
from lapforge.operators.types import NESTED_TYPES
from lapforge.paths import exists, escape_glob, require_path
from lapforge.runtime import create_literal_df
from lapforge.sources.csv_scans import MISFIT, QUOTING, discover_csv_groups
from lapforge.sources.publishing import publish, resolve_published_path

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
COMPRESSIONS = ("none", "gzip")

_WRITE_OPTIONS = {
    **QUOTING,
    "header": "true",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Cap the file size, since most tools cannot split a file with multiline fields.
    "maxRecordsPerFile": "2000000",
}


def write_csv(
    df: DataFrame,
    path: str,
    byte_order_mark: bool = False,
    unless_empty: bool = False,
    compression: str = "none",
) -> int:
    """Write ``df`` to a CSV directory with ``publish``, overwriting previous output, and return the row count.

    Arrays, maps and structs are serialized as JSON, and sort order is preserved across files. ``byte_order_mark``
    starts each file with the BOM that spreadsheets need to detect UTF-8. ``compression`` is one of ``COMPRESSIONS``;
    gzip files end in ``.csv.gz`` and decompress to the same bytes as the uncompressed output.
    """
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    flat_df = (
        df.withColumns({name: to_json(quoted(name)) for name in nested_columns})
        if nested_columns
        else df
    )
    if byte_order_mark:
        flat_df = flat_df.withColumnRenamed(
            flat_df.columns[0], BYTE_ORDER_MARK + flat_df.columns[0]
        )
    options = _WRITE_OPTIONS | {"compression": compression}
    return publish(
        flat_df,
        path,
        lambda output_df, folder: output_df.write.options(**options).csv(folder),
        unless_empty,
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by position. Values of the wrong type become null."""
    empty_df = create_literal_df(spark, schema)
    positional_schema = StructType(
        [
            StructField(f"_{index}", field.dataType)
            for index, field in enumerate(empty_df.schema)
        ]
    )
    scans = (
        group.scan(positional_schema).drop("origin").toDF(*empty_df.columns)
        for group in discover_csv_groups(spark, path)
    )
    return union_by_name([empty_df, *scans])


def find_csv(spark: SparkSession, folder: str, table_name: str) -> list[str]:
    """Return the paths of a table in ``folder``, with or without the ``.csv`` extension.

    Returns an empty list if the table is missing, but raises if the directory is missing.
    """
    require_path(spark, folder)
    candidate_paths = (
        resolve_published_path(spark, f"{folder}/{table_name}{extension}")
        for extension in ("", ".csv")
    )
    return [escape_glob(path) for path in candidate_paths if exists(spark, path)]


def read_csv_by_name(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    required_columns: Iterable[str] = (),
) -> DataFrame:
    """Read all CSV files under ``path`` into one DataFrame, matching each file's columns by header name.

    Matching is case-insensitive. Columns missing from a file are null, and columns not in ``schema`` are ignored.
    Raises if files exist and any of the ``required_columns`` is missing from all of them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    scans = scan_csv_by_header(spark, path, schema)
    require_columns(path, [scan.columns for scan in scans], required_columns)
    return union_by_name([create_literal_df(spark, schema), *scans]).select(
        *map(quoted, schema.names)
    )


def scan_csv_by_header(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    capture_corrupt_records: bool = False,
) -> list[DataFrame]:
    """Return one scan per group of files under ``path`` that share a header, since Spark applies schemas by position.

    Each scan has the ``schema`` columns present in its header, plus an ``origin`` struct: the source ``file``, the
    ``offset`` of the row's split, a ``line`` ID that increases within the split, and the file's ``modified`` time.
    ``capture_corrupt_records`` adds the ``MISFIT`` column, which holds the raw text of records whose field count
    differs from the header's, and is null otherwise.
    """
    scans = []
    corrupt_record_fields = (
        [StructField(MISFIT, StringType())] if capture_corrupt_records else []
    )
    for header, scan in discover_csv_groups(spark, path):
        unmatched_fields = {field.name.lower(): field for field in schema}
        file_fields = [
            unmatched_fields.pop(
                name.lower(), StructField(f"_ignored_{index}", StringType())
            )
            for index, name in enumerate(header)
        ]
        matched_columns = [
            quoted(field.name)
            for field in [*schema, *corrupt_record_fields]
            if field.name.lower() not in unmatched_fields
        ]
        scans.append(
            scan(StructType(file_fields + corrupt_record_fields)).select(
                *matched_columns, "origin"
            )
        )
    return scans


def require_columns(
    path: str | list[str],
    column_lists: list[Iterable[str]],
    required_columns: Iterable[str],
) -> None:
    """Raise if ``column_lists`` is non-empty and a required column appears in none of them."""
    missing_columns = set(required_columns).difference(*column_lists)
    if column_lists and missing_columns:
        raise ValueError(
            f"No CSV file under {path} has a column for {', '.join(sorted(missing_columns))}"
        )
