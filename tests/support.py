"""Helpers for building test tables and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapforge.plans.archive import sql as archive_sql
from lapforge.plans.feed import sql as feed_sql
from lapforge.plans.results import sql as results_sql
from lapforge.plans.timing import sql as timing_sql
from lapforge.sources.schemas import SCHEMAS
from lapforge.streaming import sql as streaming_sql

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def _to_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _assign_row_ids(name: str, rows: Iterable[dict]) -> list[dict]:
    return [
        {SCHEMAS[name].split()[0]: row_id} | row for row_id, row in enumerate(rows, 1)
    ]


def table(
    spark: SparkSession, name: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Create an input table, applying ``defaults`` and sequential IDs from 1 unless a row overrides them."""
    return make_df(
        spark, SCHEMAS[name], _assign_row_ids(name, (defaults | row for row in rows))
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``data_dir``, assigning IDs as in ``table``. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, _assign_row_ids(name, rows.get(name, []))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_csv_rows(csv_dir: Path) -> list[dict]:
    """Read all rows from a CSV directory, ordered by file name and line."""
    files = (
        file.read_text("utf-8-sig").splitlines(keepends=True)
        for file in sorted(csv_dir.glob("*.csv"))
    )
    return [row for lines in files for row in csv.DictReader(lines)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        non_float_reprs,
        null_mask,
        [value for value in row if isinstance(value, float)],
    )


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_approx_equal, row, expected_row)
        ), f"{df.columns}\n{row}\n!=\n{expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    modules = (feed_sql, results_sql, timing_sql, archive_sql, streaming_sql)
    return next(
        (
            getattr(module, query_name.upper())
            for module in modules
            if hasattr(module, query_name.upper())
        ),
        None,
    )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result for ``statement``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert df.columns == list(expected.columns)
        for (name, actual_type), expected_type in zip(
            df.dtypes, map(str, expected.types)
        ):
            if not expected_type.endswith("[]"):
                assert actual_type == _SPARK_TYPES.get(
                    expected_type, expected_type.lower()
                ), name
        assert_rows(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
