"""Read the input tables, and save and reread Parquet tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapforge.operators.columns import nan_to_null, stack_tables
from lapforge.paths import exists, escape_glob
from lapforge.sources.publishing import publish, resolve_published_path
from lapforge.sources.responses import read_responses
from lapforge.sources.schemas import SCHEMAS

RAW_RESPONSES_DIR = "responses"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, either a file or an optionally partitioned directory.

    NaN is converted to null once here, and downstream jobs rely on that. Columns missing from the files are null. If
    the ``feed_pages`` table does not exist, it falls back to a ``RAW_RESPONSES_DIR`` with one file per response.
    """
    if raw_dir := find_raw_responses_dir(spark, data_dir, name):
        return conform_to_schema(read_responses(spark, raw_dir), name)
    return conform_to_schema(
        read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name]), name
    )


def find_raw_responses_dir(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the raw responses directory if it should be read instead of the input table ``name``, else ``None``."""
    path = f"{data_dir}/{name}.parquet"
    raw_dir = f"{data_dir}/{RAW_RESPONSES_DIR}"
    return (
        raw_dir
        if name == "feed_pages" and not exists(spark, path) and exists(spark, raw_dir)
        else None
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Replace NaN with null and restore the input table's declared column order, including partition columns."""
    declared_columns = StructType.fromDDL(SCHEMAS[name]).names
    return nan_to_null(
        df if df.columns == declared_columns else df.select(*declared_columns)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the requested order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_saved_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved Parquet table, inferring the schema from its files."""
    return spark.read.parquet(escape_glob(resolve_published_path(spark, path)))


def write_parquet(df: DataFrame, path: str, unless_empty: bool = False) -> int:
    """Write ``df`` as Parquet via ``publish``, replacing any previous output, and return the row count."""
    return publish(
        df,
        path,
        lambda output_df, staging: output_df.write.parquet(staging),
        unless_empty,
    )


def save_unless_empty(
    df: DataFrame, path: str, write: Callable[..., int] = write_parquet
) -> int:
    """Write ``df`` and return the row count. An empty DataFrame leaves ``path`` unchanged."""
    return write(df, path, unless_empty=True)


def save_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` as Parquet unless it is empty, and return the saved rows."""
    return (
        read_parquet(df.sparkSession, escape_glob(path), df.schema)
        if save_unless_empty(df, path)
        else df.limit(0)
    )


def union_saved_tables(
    spark: SparkSession, sources: Mapping[str, str], path: str
) -> int:
    """Union the named Parquet tables, even if their schemas differ, and save to ``path``, which may be a source."""
    return write_parquet(
        stack_tables(
            {name: read_saved_table(spark, source) for name, source in sources.items()}
        ),
        path,
    )
