"""Read previously saved feature tables and incrementally update those stored as CSV."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lapforge.keys import SESSION
from lapforge.operators.columns import nan_to_null
from lapforge.paths import exists, find_paths, is_file, escape_glob
from lapforge.plans.timing.features import (
    FEATURE_SCHEMA,
    FEATURES,
    SESSION_DRIVER,
    compute_missing_session_features,
    open_feature_table,
)
from lapforge.plans.timing.sessions import SessionSelection
from lapforge.sources.csv_files import read_csv_by_name, write_csv
from lapforge.sources.publishing import resolve_published_path
from lapforge.sources.tables import read_parquet, read_tables, save_unless_empty


def read_saved_features(spark: SparkSession, path: str) -> DataFrame:
    """Read features from a Parquet table, an incremental feature store or CSV at ``path``."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    if path.endswith(".parquet") or find_paths(spark, path, "*.parquet"):
        return read_parquet(spark, escape_glob(path), FEATURE_SCHEMA)
    if find_paths(spark, path, "run_no=*"):
        return open_feature_table(spark, path).read().drop("run_no")
    return read_feature_csv(spark, path)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read features from a CSV file or directory, including appended runs. A missing path yields no rows."""
    locations = sorted(
        {resolve_published_path(spark, path), _get_append_path(spark, path)}
    )
    paths = [escape_glob(location) for location in locations if exists(spark, location)]
    return nan_to_null(
        read_csv_by_name(spark, paths, FEATURE_SCHEMA, [*SESSION_DRIVER, *FEATURES])
    )


def resume_feature_csv(
    spark: SparkSession, data_dir: str, path: str, sessions: SessionSelection
) -> DataFrame:
    """Append the selected sessions missing from the feature CSV at ``path`` and return all its rows.

    Existing files are never modified. Each run is published atomically to a new directory, with each session in a
    single file, so an interruption cannot leave a session partially written. A run with no new rows writes nothing.
    """
    inputs = read_tables(
        spark, data_dir, "event_schedule", "session_laps", "car_samples"
    )
    new_features = compute_missing_session_features(
        read_feature_csv(spark, path), *inputs, sessions
    )
    if new_features is not None:
        save_unless_empty(
            new_features.repartition(*SESSION),
            f"{_get_append_path(spark, path)}/run-{uuid.uuid4().hex}",
            write_csv,
        )
    return read_feature_csv(spark, path)


def _get_append_path(spark: SparkSession, path: str) -> str:
    """Return the directory for appended runs: the published directory, or a sibling if ``path`` is a file."""
    return (
        f"{path}.added" if is_file(spark, path) else resolve_published_path(spark, path)
    )
