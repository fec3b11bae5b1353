"""Queries over the timing feed's laps, car samples and weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.keys import CAR, LAP, SESSION, TIME
from lapforge.operators.columns import (
    convert_durations_to_seconds,
    select_existing,
    stack_tables,
)
from lapforge.operators.temporal import CELL, LANE
from lapforge.plans.timing import (
    comparisons,
    distance,
    exports,
    features,
    lap_reports,
    telemetry,
    telemetry_profile,
    weather,
)
from lapforge.plans.timing.laps import is_clean, open_lap_table, received_before
from lapforge.plans.timing.sessions import (
    EXPORT_SESSIONS,
    FEATURE_SESSIONS,
    SessionSelection,
)
from lapforge.plans.timing.telemetry import BOUNDS, DRIVING_CHANNELS
from lapforge.plans.timing.track_map import build_track_maps
from lapforge.runtime import new_folder
from lapforge.sources.partitioned import compute_content_fingerprint
from lapforge.sources.session_store import read_timing_tables
from lapforge.sources.tables import read_table, read_tables, save_and_reread

BACKLOG_END = "2024-01-01 00:00:00"

# A backfill run, an incremental run over all laps, and a rerun that confirms there is nothing left to add.
DEFAULT_RUNS = (BACKLOG_END, None, None)


def _read_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_timing_tables(spark, data_dir, "session_laps")[0]


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_timing_tables(spark, data_dir, "car_samples")[0]


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_timing_tables(spark, data_dir, "weather_readings")[0]


def _save_output(table: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return save_and_reread(
        table, f"{output_dir or new_folder(table.sparkSession, 'timing')}/{name}"
    )


def session_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: SessionSelection = FEATURE_SESSIONS,
) -> DataFrame:
    """Save pace and driving features per driver for each practice and qualifying session."""
    return _save_output(
        features.read_session_features(spark, data_dir, sessions),
        output_dir,
        "session_features",
    )


def incremental_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: SessionSelection = FEATURE_SESSIONS,
    runs: Sequence[str | None] = DEFAULT_RUNS,
) -> DataFrame:
    """Append missing sessions to the stored feature table and return the table.

    ``runs`` holds one cutoff per run. Each run reads the laps received before its cutoff, or all laps for ``None``.
    """
    schedule, laps, samples = read_tables(
        spark, data_dir, "event_schedule", "session_laps", "car_samples"
    )
    table = features.open_feature_table(
        spark, f"{output_dir or new_folder(spark, 'timing')}/feature_store"
    )
    last_run_no = table.read().agg(F.max("run_no")).first()[0] or 0
    for run_no, as_of in enumerate(runs, last_run_no + 1):
        received_laps = laps.filter(received_before(as_of)) if as_of else laps
        features.add_missing_sessions(
            table, schedule, received_laps, samples, run_no, sessions
        )
    return table.read()


def pending_sessions(
    spark: SparkSession, data_dir: str, sessions: SessionSelection = FEATURE_SESSIONS
) -> DataFrame:
    """Return the scheduled sessions that have no features yet and will be retried."""
    return features.find_pending_sessions(
        *read_tables(spark, data_dir, "event_schedule", "session_laps"), sessions
    )


def session_grid(
    spark: SparkSession, data_dir: str, sessions: SessionSelection = EXPORT_SESSIONS
) -> DataFrame:
    """Return every selected session in the schedule, whether or not it has data."""
    return sessions.grid(read_table(spark, data_dir, "event_schedule"))


def session_scan(
    spark: SparkSession, data_dir: str, sessions: SessionSelection = EXPORT_SESSIONS
) -> DataFrame:
    """Union the raw laps, car samples and weather readings of the selected sessions, tagged by source table."""
    table_names = ("session_laps", "car_samples", "weather_readings")
    filtered_tables = sessions.select(
        *read_timing_tables(spark, data_dir, "event_schedule", *table_names)
    )
    return stack_tables(dict(zip(table_names, filtered_tables))).drop(CELL, LANE)


def clean_lap_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps driven on a clear track without entering or leaving the pits."""
    return _read_laps(spark, data_dir).filter(is_clean())


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct drivers in each session."""
    return (
        _read_laps(spark, data_dir)
        .select(*SESSION, "driver_code")
        .filter("driver_code IS NOT NULL")
        .distinct()
    )


def first_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's entry list, taking every driver's car number and team from their first lap."""
    return exports.session_entries(_read_laps(spark, data_dir))


def lap_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap and sector statistics over each driver's clean laps, for all session types."""
    return features.compute_lap_time_stats(_read_laps(spark, data_dir))


def min_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap statistics for drivers with at least three clean laps in a session."""
    return features.compute_representative_pace(_read_laps(spark, data_dir))


def telemetry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean throttle, mean brake and top speed over each driver's clean laps, for all session types."""
    return features.telemetry_stats(
        _read_laps(spark, data_dir), _read_samples(spark, data_dir)
    )


def session_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: SessionSelection = EXPORT_SESSIONS,
    compression: str | None = None,
) -> DataFrame:
    """Export laps, telemetry and weather as CSV and return row counts per session."""
    inputs = read_tables(
        spark,
        data_dir,
        "event_schedule",
        "session_laps",
        "car_samples",
        "weather_readings",
    )
    return exports.export_sessions(
        *inputs, output_dir or new_folder(spark, "export"), sessions, compression
    )


def lap_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: SessionSelection = EXPORT_SESSIONS,
) -> DataFrame:
    """Save the selected sessions' laps with export column names, durations in seconds and event metadata."""
    inputs = read_tables(spark, data_dir, "event_schedule", "session_laps")
    return _save_output(exports.lap_table(*inputs, sessions), output_dir, "lap_export")


def telemetry_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: SessionSelection = EXPORT_SESSIONS,
) -> DataFrame:
    """Save each lap's samples with time and distance since the lap start, plus driver and event metadata."""
    inputs = read_tables(
        spark, data_dir, "event_schedule", "session_laps", "car_samples"
    )
    return _save_output(
        exports.telemetry_table(*inputs, sessions), output_dir, "telemetry_export"
    )


def weather_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: SessionSelection = EXPORT_SESSIONS,
) -> DataFrame:
    """Save the selected sessions' weather readings with times in seconds and event metadata."""
    inputs = read_tables(spark, data_dir, "event_schedule", "weather_readings")
    return _save_output(
        exports.weather_table(*inputs, sessions), output_dir, "weather_export"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all laps with the driver, tyre and speed trap columns renamed for export."""
    return _read_laps(spark, data_dir).withColumnsRenamed(exports.LAP_NAMES)


def interval_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lap, sector and pit times of all laps to seconds."""
    durations = _read_laps(spark, data_dir).select(
        "row_id", *LAP, *exports.LAP_DURATIONS
    )
    return convert_durations_to_seconds(durations, exports.LAP_DURATIONS)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the car key, session time and exported channels from all car samples."""
    return select_existing(
        _read_samples(spark, data_dir), [*CAR, TIME, *exports.CHANNELS]
    )


def attach_metadata(
    spark: SparkSession, data_dir: str, sessions: SessionSelection = EXPORT_SESSIONS
) -> DataFrame:
    """Add the event name, location and date to every lap of the selected sessions."""
    laps = _read_laps(spark, data_dir).select("row_id", *LAP)
    return sessions.with_event(laps, read_table(spark, data_dir, "event_schedule"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored laps, car samples and weather readings per session."""
    laps, samples, readings = read_tables(
        spark, data_dir, "session_laps", "car_samples", "weather_readings"
    )
    return exports.count_rows_per_session(
        lap_rows=laps, sample_rows=samples, weather_rows=readings
    )


def lap_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert a batch of laps into the stored lap table, keeping each lap's latest version, and return the table.

    Recent laps are merged first so they are available while the backlog loads. Each batch ID (``delivery``) is
    applied only once, so an interrupted job is safe to rerun. The ID defaults to a content fingerprint of the rows.
    """
    laps = _read_laps(spark, data_dir)
    delivery = delivery or compute_content_fingerprint(laps)
    table = open_lap_table(
        spark, f"{output_dir or new_folder(spark, 'timing')}/lap_store"
    )
    table.merge(laps.filter(~received_before(BACKLOG_END)), f"{delivery}-recent")
    table.merge(laps.filter(received_before(BACKLOG_END)), f"{delivery}-backlog")
    return table.read()


def samples_to_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lap row to its car samples."""
    laps = _read_laps(spark, data_dir).select("row_id", *LAP, *BOUNDS)
    lap_samples = telemetry.samples_to_laps(_read_samples(spark, data_dir), laps)
    return lap_samples.select("row_id", *LAP, TIME, *DRIVING_CHANNELS)


def lap_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds elapsed and metres travelled since the lap start for every sample of every lap row."""
    laps = _read_laps(spark, data_dir).select("row_id", *LAP, *BOUNDS)
    lap_traces = distance.trace_laps(
        laps, _read_samples(spark, data_dir).select(*CAR, TIME, "speed")
    )
    return lap_traces.select("row_id", *LAP, "time_s", "speed", "distance_m")


def lap_telemetry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample count, mean throttle, mean brake and top speed per lap."""
    return telemetry.lap_figures(
        telemetry.aggregate_samples_by_lap(
            _read_laps(spark, data_dir), _read_samples(spark, data_dir)
        )
    )


def telemetry_lap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each car sample with its lap's number, time, tyre and track status."""
    return telemetry.join_samples_to_laps(
        _read_samples(spark, data_dir), _read_laps(spark, data_dir)
    )


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report telemetry coverage per car: duplicates, gaps, samples outside laps and laps without samples."""
    return telemetry_profile.telemetry_coverage(
        _read_laps(spark, data_dir), _read_samples(spark, data_dir)
    )


def braking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous braking interval with its entry speed and minimum speed."""
    return telemetry.braking_zones(_read_samples(spark, data_dir))


def speed_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cars' fastest laps along the track, in segments of 200 metres."""
    return distance.speed_trace(
        _read_laps(spark, data_dir), _read_samples(spark, data_dir)
    )


def approx_describe_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with approximate quartiles for speed, throttle and RPM."""
    return telemetry_profile.describe_channels(_read_samples(spark, data_dir))


def approx_distinct_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of telemetry sessions, car runs and readings per season."""
    return telemetry_profile.estimate_volume(_read_samples(spark, data_dir))


def lap_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each lap to the latest weather reading at its start."""
    laps = _read_laps(spark, data_dir).select("row_id", *LAP, "lap_start_us")
    return weather.with_weather(
        laps, _read_weather(spark, data_dir), "lap_start_us"
    ).drop("lap_start_us")


def sample_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each car sample to the latest weather reading in its session."""
    samples = _read_samples(spark, data_dir).select(*CAR, TIME, "speed")
    return weather.with_weather(samples, _read_weather(spark, data_dir), TIME)


def weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pit entry with its in-lap tyre compound and the weather as of that time."""
    pit_entries = _read_laps(spark, data_dir).select(
        "row_id", *LAP, "compound", "pit_in_us"
    )
    return weather.with_weather(
        pit_entries.filter("pit_in_us IS NOT NULL"),
        _read_weather(spark, data_dir),
        "pit_in_us",
    )


def wet_dry_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median lap time per session and tyre compound, split by wet or dry conditions."""
    return weather.compute_wet_dry_pace(
        _read_laps(spark, data_dir), _read_weather(spark, data_dir)
    )


def tyre_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each car's tyre stints, including lap time degradation within each stint."""
    return lap_reports.summarize_tyre_stints(_read_laps(spark, data_dir))


def ideal_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's ideal lap from its best sectors, the gap to its best lap and its rank in the session."""
    return lap_reports.compute_ideal_laps(_read_laps(spark, data_dir))


def race_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions gained, positions lost and laps led per car and race."""
    return lap_reports.compute_position_changes(_read_laps(spark, data_dir))


def race_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's gap to the leader, the car ahead and on-track traffic for every race lap."""
    return comparisons.race_gaps(_read_laps(spark, data_dir))


def lap_time_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean lap's time delta to the session's fastest lap at points along the track."""
    return comparisons.lap_time_delta(
        _read_laps(spark, data_dir), _read_samples(spark, data_dir)
    )


def track_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each session's track map with speed, braking, most common gear and fastest car per grid cell."""
    return build_track_maps(_read_samples(spark, data_dir))
