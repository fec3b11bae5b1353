"""Ingestion job that builds the feed's eleven tables from landed responses."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from lapforge.keys import Seasons
from lapforge.operators.joins import join_with_null_keys
from lapforge.plans.feed.audits import with_verdicts
from lapforge.plans.feed.tables import race_calendar, sorted_feed_table
from lapforge.runtime import (
    IterationCheckpointer,
    create_literal_df,
    materialize,
    run_concurrently,
    scratch_space,
)
from lapforge.sources.csv_files import write_csv
from lapforge.sources.feed import (
    DATASETS,
    REFERENCE_DATASETS,
    REQUEST_KEY,
    get_current_pages,
    get_failure_reason,
    read_variant_records,
)
from lapforge.sources.publishing import published_together
from lapforge.sources.responses import read_responses
from lapforge.sources.tables import conform_to_schema, write_parquet

logger = logging.getLogger(__name__)

DEFAULT_SEASONS = Seasons(2024, 2024)

# Maps each output table name to its source dataset.
TABLES = {
    "Seasons": "seasons",
    "Drivers": "drivers",
    "Constructors": "constructors",
    "Circuits": "circuits",
    "Results": "results",
    "Qualifying": "qualifying",
    "Sprint": "sprint",
    "PitStops": "pitstops",
    "Laps": "laps",
    "DriverStandings": "driverStandings",
    "ConstructorStandings": "constructorStandings",
}


def prepare_pages(
    pages_df: DataFrame, datasets: Iterable[str] = DATASETS
) -> tuple[DataFrame, DataFrame]:
    """Materialize the current pages and the race calendar for reuse across multiple tables."""
    current_pages_df = materialize(
        get_current_pages(pages_df, ["calendar", *datasets]), partition_by="dataset"
    )
    return current_pages_df, materialize(race_calendar(current_pages_df))


def ingest_feed(
    pages_df: DataFrame, output_dir: str, seasons: Seasons | None = DEFAULT_SEASONS
) -> DataFrame:
    """Save each of ``TABLES`` as a CSV folder and return ``table_name``, ``row_count`` and ``written``.

    Reference tables are saved in full; the others are filtered to ``seasons`` unless it is ``None``. Files and rows
    preserve the feed order. Empty tables are not written, and no table is replaced until all are written.
    Requests without a valid response never fail the job: they are skipped and listed in ``skipped_requests``.
    """
    spark = pages_df.sparkSession
    pages_df = _filter_seasons(pages_df.filter(col("dataset").isin(*DATASETS)), seasons)
    with scratch_space(spark), published_together(spark):
        current_pages_df, calendar_df = prepare_pages(pages_df)

        def save_table(table_name: str) -> tuple[str, int, bool]:
            table_df = sorted_feed_table(
                current_pages_df, TABLES[table_name], calendar_df
            )
            row_count = write_csv(
                table_df, f"{output_dir}/{table_name}", unless_empty=True
            )
            return table_name, row_count, row_count > 0

        report_rows = run_concurrently(spark, save_table, TABLES)
        _report_skipped_requests(
            pages_df, current_pages_df, f"{output_dir}/skipped_requests"
        )
    return create_literal_df(
        spark, "table_name string, row_count bigint, written boolean", report_rows
    )


def ingest_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seasons: Seasons | None = DEFAULT_SEASONS,
) -> DataFrame:
    """Run ``ingest_feed`` on a folder of raw response files. Each is read once; other seasons' files are never opened.

    Returns each file's request key, ``byte_count``, ``verdict``, ``record_count`` (0 unless the file is current) and
    ``path``. Invalid files never fail the job or supersede a valid file: their raw bytes are saved to ``quarantine``.
    A missing input folder raises an error and nothing is written.
    """
    files_df = _filter_seasons(read_responses(spark, input_dir), seasons).withColumn(
        "verdict", get_failure_reason()
    )
    is_invalid = col("verdict").isNotNull()
    content_cols = {
        "body": when(is_invalid, col("body")),
        "payload": when(~is_invalid, col("payload")),
    }
    # Checkpoint the report, the only result still needed after the scratch space is cleaned up.
    checkpointer = IterationCheckpointer()
    with scratch_space(spark), published_together(spark):
        files_df = materialize(files_df.withColumns(content_cols))
        write_parquet(
            files_df.filter(is_invalid).drop("http_status", "payload"),
            f"{output_dir}/quarantine",
        )
        ingest_feed(conform_to_schema(files_df, "feed_pages"), output_dir, seasons)
        record_counts_df = (
            read_variant_records(files_df)
            .groupBy("page_id")
            .agg(count("*").alias("records"))
        )
        report_df = with_verdicts(files_df).join(record_counts_df, "page_id", "left")
        record_count_expr = (
            "if(verdict = 'current', coalesce(records, 0), 0) AS record_count"
        )
        report_cols = [
            "page_id",
            *REQUEST_KEY,
            "fetched_at",
            "byte_count",
            "verdict",
            record_count_expr,
            "path",
        ]
        return checkpointer.advance(report_df.selectExpr(*report_cols))


def _filter_seasons(pages_df: DataFrame, seasons: Seasons | None) -> DataFrame:
    return (
        pages_df.filter(col("dataset").isin(REFERENCE_DATASETS) | seasons.condition())
        if seasons
        else pages_df
    )


def _report_skipped_requests(
    pages_df: DataFrame, current_pages_df: DataFrame, path: str
) -> None:
    skipped_df = join_with_null_keys(
        pages_df.select(*REQUEST_KEY).distinct(),
        current_pages_df.select(*REQUEST_KEY),
        REQUEST_KEY,
        "left_anti",
    )
    if skipped_count := write_csv(skipped_df, path):
        logger.warning(
            "%d requests have no usable response; see %s", skipped_count, path
        )
