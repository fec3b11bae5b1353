"""Streaming jobs for the timing feed. Each batch reads and writes only the partitions that contain its races."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from lapforge.functions.values import truncate_to_minute
from lapforge.keys import CAR, LAP, TIME
from lapforge.operators.columns import select_existing, union_by_name
from lapforge.operators.dedup import keep_last
from lapforge.operators.joins import KeySet
from lapforge.operators.temporal import time_bucket, explode_time_buckets
from lapforge.plans.timing.features import add_missing_sessions, open_feature_table
from lapforge.plans.timing.lap_reports import build_leaderboard
from lapforge.plans.timing.laps import get_latest_lap_versions
from lapforge.plans.timing.sessions import FEATURE_SESSIONS, SessionSelection
from lapforge.plans.timing.telemetry import (
    BOUNDS,
    lap_figures,
    aggregate_samples_by_lap,
)
from lapforge.sources.partitioned import LOAD_COLUMN
from lapforge.sources.race_tables import MergedRaceTable, RaceLoadTable
from lapforge.sources.schemas import SESSION_SCHEMA
from lapforge.sources.tables import read_tables
from lapforge.streaming.job import StreamJob

_CAR_SCHEMA = f"{SESSION_SCHEMA}, driver_number string"
_SAMPLE_SCHEMA = f"{_CAR_SCHEMA}, {TIME} bigint, speed double, throttle double, brake boolean, {LOAD_COLUMN} int"
_LAP_SCHEMA = f"row_id bigint, {_CAR_SCHEMA}, lap_number int"
_LAP_INTERVAL_SCHEMA = (
    f"{_LAP_SCHEMA}, lap_start_us bigint, lap_end_us bigint, {LOAD_COLUMN} int"
)
_LAP_TIME_SCHEMA = (
    f"{_LAP_SCHEMA}, lap_time_us bigint, received_at timestamp_ntz, {LOAD_COLUMN} int"
)
_LEADERBOARD_SCHEMA = f"{_CAR_SCHEMA}, timed_laps bigint, best_lap_us bigint, best_lap_number int, place int, gap_us bigint"
_MINUTE_WINDOW_SCHEMA = f"""{_CAR_SCHEMA}, window_start timestamp_ntz, sample_count bigint, mean_speed double, max_speed double,
    mean_throttle double, mean_brake double"""
_LAP_METRICS_SCHEMA = f"{_LAP_SCHEMA}, sample_count bigint, mean_throttle double, mean_brake double, max_speed double"
_LAP_INCREMENTS_SCHEMA = f"""{_LAP_SCHEMA}, sample_count bigint, throttle_sum double, throttle_count bigint, brake_sum bigint,
    brake_count bigint, max_speed double, {LOAD_COLUMN} int"""
_SUM_COLUMNS = [
    "sample_count",
    "throttle_sum",
    "throttle_count",
    "brake_sum",
    "brake_count",
]


class SessionFeaturesJob(StreamJob):
    """Extract session features as the schedule marks events complete.

    The job is triggered by the schedule rather than by data files, because a stored session is never recomputed and
    must not be built from partial data. The lap and sample files in ``data_dir`` are listed again for every batch.
    """

    sources = ("event_schedule",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        sessions: SessionSelection = FEATURE_SESSIONS,
    ):
        super().__init__(spark, folder)
        self.features = open_feature_table(spark, f"{folder}/features")
        self.data_dir = data_dir
        self.sessions = sessions

    def prepare(self, schedule: DataFrame) -> DataFrame:
        return self.sessions.events(schedule)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        laps, samples = read_tables(
            self.spark, self.data_dir, "session_laps", "car_samples"
        )
        add_missing_sessions(
            self.features, batch_df, laps, samples, batch_id, self.sessions
        )

    def result(self) -> DataFrame:
        return self.features.read().drop("run_no")


class LeaderboardJob(StreamJob):
    """Maintain the best lap times per session, handling late-arriving and corrected laps.

    A correction can worsen or remove a best time, so every version of a lap is retained, and the races affected by
    a batch are re-ranked from the latest versions.
    """

    sources = ("session_laps",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.board = MergedRaceTable(
            spark,
            f"{folder}/leaderboard",
            _LEADERBOARD_SCHEMA,
            self._rank,
            _LAP_TIME_SCHEMA,
        )

    @staticmethod
    def _rank(laps: DataFrame) -> DataFrame:
        return build_leaderboard(get_latest_lap_versions(laps, "lap_time_us"))

    def prepare(self, laps: DataFrame) -> DataFrame:
        return select_existing(laps, self.board.loads.schema.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.board.read().filter("timed_laps > 0")


class TelemetryWindowJob(StreamJob):
    """Aggregate speed, throttle and brake per car over one-minute tumbling windows.

    All samples are retained, and the windows affected by a batch are recomputed from their distinct samples,
    so duplicates are dropped no matter how late they arrive.
    """

    sources = ("car_samples",)
    _KEY = (*CAR, "window_start")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sample_schema = f"{_SAMPLE_SCHEMA}, window_start timestamp_ntz"
        self.samples = RaceLoadTable(spark, f"{folder}/samples", sample_schema)
        deduplicate = partial(keep_last, keys=self._KEY, order=[LOAD_COLUMN])
        self.minutes = MergedRaceTable(
            spark, f"{folder}/minutes", _MINUTE_WINDOW_SCHEMA, deduplicate
        )

    def prepare(self, samples: DataFrame) -> DataFrame:
        windowed_samples = samples.withColumn(
            "window_start", truncate_to_minute("sampled_at")
        )
        return select_existing(windowed_samples, self.samples.schema.names)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.samples.overwrite(batch_df, load=batch_id)
        new_samples = self.samples.read().filter(col(LOAD_COLUMN) == batch_id)
        affected_keys = KeySet(new_samples.select(*self._KEY))
        distinct_samples = (
            affected_keys.narrow(self.samples.read_near(new_samples))
            .drop(LOAD_COLUMN)
            .distinct()
        )
        window_metrics = distinct_samples.groupBy(*self._KEY).agg(
            count("*").alias("sample_count"),
            avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            avg("throttle").alias("mean_throttle"),
            expr("avg(double(brake)) AS mean_brake"),
        )
        self.minutes.merge(window_metrics, batch_id)

    def result(self) -> DataFrame:
        return self.minutes.read()


class LapTelemetryJob(StreamJob):
    """Compute per-lap driving metrics by joining the lap and sample streams, regardless of arrival order.

    Both sides are stored. Each batch joins new laps to all samples so far and new samples to earlier laps,
    so each pair is counted exactly once, then merges the partial aggregates into the lap's stored totals.
    """

    sources = ("session_laps", "car_samples")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.laps = RaceLoadTable(spark, f"{folder}/laps", _LAP_INTERVAL_SCHEMA)
        self.samples = RaceLoadTable(
            spark, f"{folder}/samples", f"{_SAMPLE_SCHEMA}, bucket int"
        )
        self.figures = MergedRaceTable(
            spark,
            f"{folder}/lap_figures",
            _LAP_METRICS_SCHEMA,
            self._add_up,
            _LAP_INCREMENTS_SCHEMA,
        )

    @staticmethod
    def _add_up(increments: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        return lap_figures(
            increments.groupBy("row_id", *LAP).agg(
                *sum_exprs, F.max("max_speed").alias("max_speed")
            )
        )

    def prepare(self, laps: DataFrame, samples: DataFrame) -> DataFrame:
        streams_by_table = {
            self.laps: laps,
            self.samples: samples.withColumn("bucket", time_bucket(TIME)),
        }
        return union_by_name(
            select_existing(df, table.schema.names)
            for table, df in streams_by_table.items()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_lap = col("row_id").isNotNull()
        is_new = col(LOAD_COLUMN) == batch_id
        self.laps.overwrite(batch_df.filter(is_lap), load=batch_id)
        self.samples.overwrite(batch_df.filter(~is_lap), load=batch_id)
        new_laps = self.laps.read().filter(is_new)
        new_samples = self.samples.read().filter(is_new)
        laps = self.laps.read_near(new_samples)
        samples = self.samples.read_near(new_laps)
        # Read only the samples in the new laps' time buckets to avoid reshuffling a car's full history.
        new_lap_buckets = KeySet(
            explode_time_buckets(new_laps, *BOUNDS, "bucket").select(*CAR, "bucket")
        )
        earlier_laps = KeySet(new_samples.select(*CAR)).narrow(laps.filter(~is_new))
        increments = aggregate_samples_by_lap(
            new_laps, new_lap_buckets.narrow(samples)
        ).union(aggregate_samples_by_lap(earlier_laps, new_samples))
        self.figures.merge(increments, batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()
