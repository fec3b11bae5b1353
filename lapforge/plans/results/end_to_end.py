"""Build the training table from landed responses and timing sessions, in three stages that share a folder.

The last stage reads only the saved output of the first two, so each stage can be rerun independently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from lapforge.keys import RACE, Seasons
from lapforge.plans.feed.ingest import prepare_pages
from lapforge.plans.feed.tables import ordered_feed_table
from lapforge.plans.results.training import (
    PACE_SEASONS,
    TrainingInputs,
    read_pace,
    save_training_table,
)
from lapforge.plans.timing.features import FEATURE_SCHEMA
from lapforge.runtime import run_concurrently, scratch_space
from lapforge.sources.feed import RECORD_ORDER
from lapforge.sources.publishing import published_together
from lapforge.sources.schemas import SCHEMAS
from lapforge.sources.tables import read_parquet, read_table, write_parquet

# The training inputs that come from the feed, mapped to their source datasets.
FEED_INPUTS = {
    "race_results": "results",
    "qualifying_results": "qualifying",
    "pit_stops": "pitstops",
    "driver_standings": "driverStandings",
    "constructor_standings": "constructorStandings",
    "drivers": "drivers",
}
SUMMARY_COLUMNS = """season round driver_driverid constructor_constructorid racename race_date grid points
    finish_time_s is_classified is_dnf quali_position q3_s pitstop_count pit_duration_total_s
    driver_points_pre driver_wins_pre driver_rank_pre constructor_points_pre constructor_rank_pre
    fp2_best_lap_s fp3_best_lap_s q_best_lap_s q_mean_throttle
    target_finish_pos target_podium target_fastest_lap""".split()


def save_feed_tables(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Stage 1: save the ``FEED_INPUTS`` of all seasons as Parquet, including the feed's ordering columns."""
    with scratch_space(spark), published_together(spark):
        current_pages, calendar = prepare_pages(
            read_table(spark, data_dir, "feed_pages"), FEED_INPUTS.values()
        )

        def save_table(table: str) -> None:
            write_parquet(
                ordered_feed_table(current_pages, FEED_INPUTS[table], calendar),
                f"{folder}/{table}",
            )

        run_concurrently(spark, save_table, FEED_INPUTS)


def save_feature_table(
    spark: SparkSession, data_dir: str, folder: str, seasons: Seasons = PACE_SEASONS
) -> None:
    """Stage 2: save the session features of ``seasons`` as Parquet."""
    write_parquet(read_pace(spark, data_dir, seasons), f"{folder}/session_features")


def save_modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3: build the training table from the saved tables, save it as CSV and return it."""
    inputs = TrainingInputs(
        **{table: _read_feed_table(spark, folder, table) for table in FEED_INPUTS},
        session_features=read_parquet(
            spark, f"{folder}/session_features", FEATURE_SCHEMA
        ),
    )
    return save_training_table(inputs, f"{folder}/training_table")


def run_all_stages(
    spark: SparkSession, data_dir: str, folder: str, seasons: Seasons = PACE_SEASONS
) -> DataFrame:
    """Run the first two stages concurrently, then the third, and return the training table."""
    stages = [save_feed_tables, partial(save_feature_table, seasons=seasons)]
    run_concurrently(spark, lambda stage: stage(spark, data_dir, folder), stages)
    return save_modelling_table(spark, folder)


def _read_feed_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a stage 1 table with the columns of ``SCHEMAS[table]``, using the feed order as a surrogate row ID."""
    row_id_field, *fields = StructType.fromDDL(SCHEMAS[table])
    order_schema = StructType.fromDDL("page_offset bigint, page_id bigint, item_no int")
    df = read_parquet(spark, f"{folder}/{table}", StructType([*fields, *order_schema]))
    if table != "drivers":
        df = df.na.drop(subset=RACE)
    return df.select(struct(*RECORD_ORDER).alias(row_id_field.name), "*").drop(
        *RECORD_ORDER
    )
