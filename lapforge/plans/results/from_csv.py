"""Build the training table from the CSV files written by ingestion and feature extraction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from lapforge.keys import RACE, Seasons
from lapforge.paths import require_path
from lapforge.plans.feed.ingest import TABLES, ingest_feed
from lapforge.plans.results.end_to_end import FEED_INPUTS
from lapforge.plans.results.training import (
    TrainingInputs,
    read_inputs,
    save_training_table,
    training_table,
)
from lapforge.plans.timing.features import read_session_features
from lapforge.plans.timing.saved_features import read_feature_csv, resume_feature_csv
from lapforge.plans.timing.sessions import select_pace_sessions
from lapforge.runtime import run_concurrently
from lapforge.sources.csv_files import find_csv, write_csv
from lapforge.sources.csv_scans import FILE_ORDER
from lapforge.sources.imports import read_with_origin
from lapforge.sources.tables import read_table, save_unless_empty

logger = logging.getLogger(__name__)

FEATURE_TABLE = "SessionFeatures"
SUMMARY_COLUMNS = """season round driver_driverid racename circuit_name constructor_constructorid grid points status
    race_date finish_time_s is_classified is_dnf quali_position q3_s pitstop_count pit_duration_total_s
    driver_points_pre driver_wins_pre driver_rank_pre constructor_points_pre constructor_rank_pre
    fp2_best_lap_s fp3_best_lap_s q_best_lap_s q_lap_count q_mean_throttle
    target_finish_pos target_podium target_fastest_lap""".split()

_TABLE_NAMES_BY_DATASET = {dataset: name for name, dataset in TABLES.items()}


def export_csv_inputs(
    spark: SparkSession, data_dir: str, csv_dir: str, pace_seasons: Seasons
) -> None:
    """Export the feed tables for all seasons and the features for ``pace_seasons`` as CSV to one folder."""

    def save_feed() -> None:
        ingest_feed(read_table(spark, data_dir, "feed_pages"), csv_dir, seasons=None)

    def save_features() -> None:
        features = read_session_features(
            spark, data_dir, select_pace_sessions(pace_seasons)
        )
        save_unless_empty(features, f"{csv_dir}/{FEATURE_TABLE}", write_csv)

    run_concurrently(spark, lambda save: save(), [save_feed, save_features])


def training_table_from_csv(
    spark: SparkSession, csv_dir: str, path: str, features: str | None = None
) -> DataFrame:
    """Build the training table from CSV inputs only, save it at ``path`` and return it.

    Each table is a file or a folder of files, with source order defined by file name and line number. A missing table
    is treated as empty. Pace features come from the CSV at ``features``, by default the folder's ``FEATURE_TABLE``.

    Raises an error if ``csv_dir`` or an explicit ``features`` path does not exist. If the folder has no results table,
    the output is empty and nothing is written, so an incorrect folder never overwrites a saved table.
    """
    paths = {
        table: find_csv(spark, csv_dir, _TABLE_NAMES_BY_DATASET[dataset])
        for table, dataset in FEED_INPUTS.items()
    }
    if features:
        require_path(spark, features)
    tables = dict(
        zip(
            paths,
            run_concurrently(
                spark, lambda table: _read_feed_table(spark, paths[table], table), paths
            ),
        )
    )
    pace_features = read_feature_csv(spark, features or f"{csv_dir}/{FEATURE_TABLE}")
    inputs = TrainingInputs(**tables, session_features=pace_features)
    if not paths["race_results"]:
        logger.warning("%s holds no results, so %s is left as it is", csv_dir, path)
        return training_table(inputs)
    return save_training_table(inputs, path)


def backfill_seasons(
    spark: SparkSession, data_dir: str, features: str, seasons: Seasons, path: str
) -> DataFrame:
    """Backfill the feature CSV for a range of seasons, then save and return the training table for those seasons.

    Only sessions missing from the CSV are computed, and pace features are read only from the CSV.
    """
    inputs = read_inputs(
        spark,
        data_dir,
        resume_feature_csv(spark, data_dir, features, select_pace_sessions(seasons)),
    )
    return save_training_table(
        inputs._replace(race_results=inputs.race_results.filter(seasons.condition())),
        path,
    )


def _read_feed_table(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read a feed table from CSV, using file order as a surrogate row ID to avoid computing row numbers."""
    df = read_with_origin(spark, paths, table, ["code"] if table == "drivers" else [])
    df = df.withColumn(df.columns[0], struct(*FILE_ORDER)).drop(
        "source_order", "origin"
    )
    return df if table == "drivers" else df.na.drop(subset=RACE)
