"""Pace and driving features per driver and session, computed in a single batch or incrementally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, min_by, stddev_samp

from lapforge.functions.values import micros_to_seconds
from lapforge.keys import SESSION
from lapforge.operators.joins import KeySet
from lapforge.plans.timing.laps import SECTORS, is_clean
from lapforge.plans.timing.sessions import FEATURE_SESSIONS, SessionSelection
from lapforge.plans.timing.telemetry import (
    SPAN,
    aggregate_samples_by_interval,
    with_channel_means,
)
from lapforge.sources.partitioned import PartitionedTable
from lapforge.sources.schemas import SESSION_SCHEMA
from lapforge.sources.session_store import read_timing_tables

MIN_CLEAN_LAPS = 3
SESSION_DRIVER = [*SESSION, "driver_id"]

# Feature columns, in schema order.
FEATURES = [
    "best_lap_s",
    "mean_lap_s",
    "lap_consistency",
    "mean_s1",
    "mean_s2",
    "mean_s3",
    "mean_throttle",
    "mean_brake",
    "max_speed",
    "lap_count",
]
FEATURE_SCHEMA = f"""{SESSION_SCHEMA}, driver_id string, team string, best_lap_s double, mean_lap_s double,
    lap_consistency double, mean_s1 double, mean_s2 double, mean_s3 double, mean_throttle double,
    mean_brake double, max_speed double, lap_count bigint"""


def filter_clean_driver_laps(laps: DataFrame) -> DataFrame:
    """Filter to clean laps with a non-null driver code, and rename that column to ``driver_id``."""
    return (
        laps.filter(is_clean())
        .filter("driver_code IS NOT NULL")
        .withColumnRenamed("driver_code", "driver_id")
    )


def compute_lap_time_stats(laps: DataFrame) -> DataFrame:
    """Return the team and clean lap time statistics per driver and session. ``lap_count`` includes untimed laps."""
    aggregates_us = {
        "best_lap_s": F.min("lap_time_us"),
        "mean_lap_s": avg("lap_time_us"),
        "lap_consistency": stddev_samp("lap_time_us"),
        **{
            f"mean_s{sector_no}": avg(sector)
            for sector_no, sector in enumerate(SECTORS, 1)
        },
    }
    return (
        filter_clean_driver_laps(laps)
        .groupBy(*SESSION_DRIVER)
        .agg(
            min_by("team", "row_id").alias("team"),
            *(
                micros_to_seconds(expr).alias(name)
                for name, expr in aggregates_us.items()
            ),
            count("*").alias("lap_count"),
        )
    )


def compute_representative_pace(laps: DataFrame) -> DataFrame:
    """Compute lap time statistics for drivers with at least ``MIN_CLEAN_LAPS`` clean laps in a session."""
    return compute_lap_time_stats(laps).filter(col("lap_count") >= MIN_CLEAN_LAPS)


def aggregate_driving_features(lap_means: DataFrame) -> DataFrame:
    """Aggregate throttle, brake and top speed per driver from distinct laps and their row counts (``copies``).

    The means are averages of per-lap means, so every lap row has equal weight regardless of its sample count.
    """

    def weighted_mean(name: str) -> Column:
        return F.expr(
            f"sum({name} * copies) / sum(copies) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )

    return lap_means.groupBy(*SESSION_DRIVER).agg(
        weighted_mean("mean_throttle"),
        weighted_mean("mean_brake"),
        F.max("max_speed").alias("max_speed"),
    )


def telemetry_stats(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute driving features over clean laps, for drivers with samples in at least one of those laps."""
    lap_intervals = (
        filter_clean_driver_laps(laps)
        .groupBy(*SPAN, "driver_id")
        .agg(count("*").alias("copies"))
    )
    return aggregate_driving_features(
        with_channel_means(aggregate_samples_by_interval(lap_intervals, samples))
    )


def build_feature_rows(laps: DataFrame, driving_features: DataFrame) -> DataFrame:
    """Build feature rows for every session in ``laps``, with nulls where a driver has no ``driving_features``."""
    features = compute_representative_pace(laps).join(
        driving_features, SESSION_DRIVER, "left"
    )
    return features.selectExpr(*SESSION_DRIVER, "team", *FEATURES)


def compute_session_features(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute feature rows from laps and samples that use the same session clock."""
    return build_feature_rows(laps, telemetry_stats(laps, samples))


def session_features(
    schedule: DataFrame,
    laps: DataFrame,
    samples: DataFrame,
    sessions: SessionSelection = FEATURE_SESSIONS,
) -> DataFrame:
    """Compute feature rows for the selected sessions, pushing the session filter down to the lap and sample scans."""
    return compute_session_features(*sessions.select(schedule, laps, samples))


def read_session_features(
    spark: SparkSession, data_dir: str, sessions: SessionSelection = FEATURE_SESSIONS
) -> DataFrame:
    """Read the input tables from ``data_dir`` and compute ``session_features``."""
    inputs = read_timing_tables(
        spark, data_dir, "event_schedule", "session_laps", "car_samples"
    )
    return session_features(*inputs, sessions)


def find_pending_sessions(
    schedule: DataFrame, laps: DataFrame, sessions: SessionSelection = FEATURE_SESSIONS
) -> DataFrame:
    """Return the selected sessions that produce no feature rows yet, with their current lap and driver counts."""
    progress = (
        sessions.prune(laps)
        .groupBy(*SESSION, "driver_code")
        .agg(count("*").alias("lap_rows"), count_if(is_clean()).alias("clean_laps"))
        .groupBy(*SESSION)
        .agg(
            F.sum("lap_rows").alias("lap_rows"),
            count("driver_code").alias("driver_count"),
            F.expr(
                f"any(driver_code IS NOT NULL AND clean_laps >= {MIN_CLEAN_LAPS}) AS is_finished"
            ),
        )
    )
    selected_sessions = sessions.grid(schedule).join(progress, SESSION, "left")
    return (
        selected_sessions.filter("is_finished IS NOT TRUE")
        .drop("is_finished")
        .na.fill(0, ["lap_rows", "driver_count"])
    )


def compute_missing_session_features(
    existing_features: DataFrame,
    schedule: DataFrame,
    laps: DataFrame,
    samples: DataFrame,
    sessions: SessionSelection,
) -> DataFrame | None:
    """Return feature rows for selected sessions missing from ``existing_features``, or ``None`` if there are none.

    Only laps from the missing sessions are aggregated. The result determines which sessions have enough clean laps,
    and only samples from those sessions are used.
    """
    missing_keys = KeySet(
        sessions.grid(schedule).join(
            existing_features.select(*SESSION).distinct(), SESSION, "left_anti"
        )
    )
    if missing_keys.is_empty():
        return None
    ready_keys = KeySet(
        compute_representative_pace(missing_keys.narrow(sessions.prune(laps))).select(
            *SESSION
        )
    )
    return (
        None
        if ready_keys.is_empty()
        else compute_session_features(
            ready_keys.narrow(laps), ready_keys.narrow(samples)
        )
    )


def open_feature_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the incremental feature table. Each run atomically adds one ``run_no`` partition."""
    return PartitionedTable(spark, path, f"{FEATURE_SCHEMA}, run_no int", ["run_no"])


def add_missing_sessions(
    table: PartitionedTable,
    schedule: DataFrame,
    laps: DataFrame,
    samples: DataFrame,
    run_no: int,
    sessions: SessionSelection = FEATURE_SESSIONS,
) -> None:
    """Run one incremental extraction, atomically adding the sessions missing from ``table``.

    Stored sessions are never recomputed, even for late-arriving laps. Sessions that produce no rows are retried on
    the next run, and a run with no new rows writes nothing. Rerunning a ``run_no`` that has added rows is a no-op.
    """
    existing_features = table.read()
    if existing_features.filter(col("run_no") == run_no).isEmpty():
        new_features = compute_missing_session_features(
            existing_features, schedule, laps, samples, sessions
        )
        if new_features is not None:
            table.overwrite(new_features, run_no=run_no)
