"""Jobs that read the CSV tables of a raw export to join them by lap or derive session features."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, struct

from lapforge.keys import SESSION
from lapforge.operators.columns import nan_to_null
from lapforge.operators.joins import lookup
from lapforge.plans.timing.features import (
    filter_clean_driver_laps,
    aggregate_driving_features,
    build_feature_rows,
)
from lapforge.plans.timing.sessions import FEATURE_SESSIONS, SessionSelection
from lapforge.plans.timing.weather import with_weather
from lapforge.runtime import materialize
from lapforge.sources.csv_files import find_csv, read_csv_by_name, write_csv
from lapforge.sources.csv_scans import FILE_ORDER
from lapforge.sources.imports import import_table, read_with_origin
from lapforge.sources.schemas import SESSION_SCHEMA

_LAP_COLUMNS = """row_id season round session_type driver_code driver_number team lap_number lap_time_us sector1_us
    sector2_us sector3_us compound fresh_tyre pit_in_us pit_out_us track_status lap_start_us""".split()
_FEATURE_INPUTS = (
    "team track_status pit_in_us pit_out_us sector1_us sector2_us sector3_us".split()
)
# lap_number is read as a double because it may be formatted as 3.0.
_TELEMETRY_SCHEMA = f"""{SESSION_SCHEMA}, driver_id string, lap_number double, distance_m double, distance double,
    speed double, throttle double, brake boolean"""
_TELEMETRY_JOIN_KEY = [*SESSION, "driver_id", "lap_number"]


class ExportTableNames(NamedTuple):
    """Table names within an export directory. Each refers to a single file or a directory of files."""

    laps: str = "laps"
    telemetry: str = "telemetry"
    weather: str = "weather"


def join_exported_sessions(
    spark: SparkSession, export_dir: str, names: ExportTableNames = ExportTableNames()
) -> DataFrame:
    """Join each exported lap to its telemetry summary and the weather at its start, restoring source column names.

    Telemetry is joined on session, driver and lap number, so a duplicated lap matches the samples of all its copies.
    A missing table is treated as empty; a table whose files lack a required column raises an error.
    """
    laps = import_table(
        spark,
        find_csv(spark, export_dir, names.laps),
        "session_laps",
        [*SESSION, "lap_start_us"],
    )
    weather = import_table(
        spark, find_csv(spark, export_dir, names.weather), "weather_readings"
    )
    lap_stats = _aggregate_telemetry_by_lap(
        _read_telemetry(spark, export_dir, names)
    ).withColumnRenamed("driver_id", "driver_code")
    joined = lookup(laps, lap_stats, [*SESSION, "driver_code", "lap_number"]).na.fill(
        0, ["telemetry_rows"]
    )
    joined = joined.select(*_LAP_COLUMNS, *lap_stats.drop(*_LAP_COLUMNS).columns)
    return with_weather(
        joined,
        weather.select(*SESSION, "time_us", "track_temp", "rainfall"),
        "lap_start_us",
    )


def build_features_from_export(
    spark: SparkSession,
    export_dir: str,
    path: str,
    names: ExportTableNames = ExportTableNames(),
    sessions: SessionSelection = FEATURE_SESSIONS,
) -> DataFrame:
    """Derive the session features from exported laps and telemetry, save them as CSV at ``path`` and return them.

    Row IDs and session times are not required: samples are joined to laps on session, driver and lap number, and a
    driver's team comes from their first clean lap in file order. A missing table is treated as empty. A missing
    directory or column raises an error. Neither these errors nor an empty result overwrite previously saved features.
    """
    laps = read_with_origin(
        spark,
        find_csv(spark, export_dir, names.laps),
        "session_laps",
        SESSION + _FEATURE_INPUTS,
    )
    samples = _read_telemetry(spark, export_dir, names, "speed", "throttle", "brake")
    row_id = struct(*FILE_ORDER).alias("row_id")
    laps = sessions.prune(laps).select(
        row_id, *SESSION, "driver_code", "lap_number", "lap_time_us", *_FEATURE_INPUTS
    )
    laps = materialize(laps)
    lap_row_counts = (
        filter_clean_driver_laps(laps)
        .groupBy(*_TELEMETRY_JOIN_KEY)
        .agg(count("*").alias("copies"))
    )
    driving_features = aggregate_driving_features(
        _aggregate_telemetry_by_lap(sessions.prune(samples)).join(
            lap_row_counts, _TELEMETRY_JOIN_KEY
        )
    )
    features = materialize(build_feature_rows(laps, driving_features))
    write_csv(features, path, unless_empty=True)
    return features


def _read_telemetry(
    spark: SparkSession,
    export_dir: str,
    names: ExportTableNames,
    *required_columns: str,
) -> DataFrame:
    paths = find_csv(spark, export_dir, names.telemetry)
    return nan_to_null(
        read_csv_by_name(
            spark, paths, _TELEMETRY_SCHEMA, [*_TELEMETRY_JOIN_KEY, *required_columns]
        )
    )


def _aggregate_telemetry_by_lap(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*_TELEMETRY_JOIN_KEY).agg(
        count("*").alias("telemetry_rows"),
        F.max(coalesce("distance_m", "distance")).alias("distance_m"),
        F.max("speed").alias("max_speed"),
        avg("throttle").alias("mean_throttle"),
        avg(col("brake").cast("double")).alias("mean_brake"),
    )
