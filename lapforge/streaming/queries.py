"""Queries that backfill a streaming job's tables by replaying stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from lapforge.runtime import new_folder, scratch_space
from lapforge.streaming.inputs import replay_table
from lapforge.streaming.job import StreamJob
from lapforge.streaming.results import PitSummaryJob, RaceResultsJob
from lapforge.streaming.timing import (
    SessionFeaturesJob,
    LapTelemetryJob,
    LeaderboardJob,
    TelemetryWindowJob,
)


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    with scratch_space(job.spark):
        return job.catch_up(
            *(replay_table(job.spark, data_dir, table) for table in job.sources)
        )


def streaming_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract session features as events are marked complete."""
    return _replay(
        SessionFeaturesJob(spark, new_folder(spark, "live-features"), data_dir),
        data_dir,
    )


def streaming_feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert race results as responses arrive, replacing provisional pages with amended ones."""
    return _replay(RaceResultsJob(spark, new_folder(spark, "live-results")), data_dir)


def streaming_best_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of best lap times per session, handling late-arriving and corrected laps."""
    return _replay(
        LeaderboardJob(spark, new_folder(spark, "live-leaderboard")), data_dir
    )


def streaming_telemetry_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute speed, throttle and brake metrics for each car, ignoring duplicate samples."""
    return _replay(
        TelemetryWindowJob(spark, new_folder(spark, "live-minutes")), data_dir
    )


def streaming_lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-lap driving metrics by joining the lap and telemetry streams."""
    return _replay(
        LapTelemetryJob(spark, new_folder(spark, "live-lap-telemetry")), data_dir
    )


def streaming_pit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each driver's pit-stop summary as stops are reported."""
    return _replay(
        PitSummaryJob(spark, new_folder(spark, "live-pit-summary")), data_dir
    )
