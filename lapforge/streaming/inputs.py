"""Streaming file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from lapforge.runtime import new_folder
from lapforge.sources.responses import stream_responses
from lapforge.sources.schemas import SCHEMAS
from lapforge.sources.tables import (
    conform_to_schema,
    find_raw_responses_dir,
    read_parquet,
    read_table,
)

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from the directory ``path`` using the declared schema of ``table``."""
    return conform_to_schema(
        spark.readStream.schema(SCHEMAS[table])
        .options(**_build_file_stream_options(files_per_batch))
        .parquet(path),
        table,
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from ``data_dir``, whether it is stored as Parquet files or raw responses."""
    if raw_dir := find_raw_responses_dir(spark, data_dir, table):
        return conform_to_schema(
            stream_responses(
                spark, raw_dir, **_build_file_stream_options(files_per_batch)
            ),
            table,
        )
    return read_stream(spark, f"{data_dir}/{table}.parquet", table, files_per_batch)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches, to backfill a job's tables.

    A table with enough files is streamed in place. Otherwise, it is first split into more files.
    """
    df = read_table(spark, data_dir, table)
    if (num_files := len(df.inputFiles())) >= max(num_batches, 2):
        return stream_table(spark, data_dir, table, math.ceil(num_files / num_batches))
    path = new_folder(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        path
    )
    num_files = len(read_parquet(spark, path, df.schema).inputFiles())
    return read_stream(spark, path, table, math.ceil(num_files / num_batches))


def _build_file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    # By default, Spark ignores files that are more than a week older than the newest file.
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
