"""Raw export of laps, telemetry and weather for selected sessions, with times in seconds and event metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lapforge.functions.values import sum_or_zero
from lapforge.keys import CAR, LAP, SESSION, TIME
from lapforge.operators.columns import (
    convert_durations_to_seconds,
    select_existing,
    stack_tables,
    union_by_name,
)
from lapforge.operators.dedup import keep_first
from lapforge.operators.joins import lookup
from lapforge.paths import escape_glob, ensure_directory
from lapforge.plans.timing.distance import trace_laps
from lapforge.plans.timing.sessions import (
    EVENT_CONTEXT,
    EXPORT_SESSIONS,
    SessionSelection,
)
from lapforge.plans.timing.telemetry import BOUNDS, aggregate_samples_by_lap
from lapforge.runtime import (
    IterationCheckpointer,
    materialize,
    run_concurrently,
    scratch_space,
)
from lapforge.sources.csv_files import read_csv_by_name, write_csv
from lapforge.sources.publishing import published_together
from lapforge.sources.session_store import SessionStore

# Telemetry channels to export, if present in the samples.
CHANNELS = ["speed", "throttle", "brake", "n_gear", "rpm", "drs", "x", "y", "z"]

# Source-to-export name mappings for lap columns. Durations are also converted to seconds.
LAP_NAMES = {
    "driver_code": "driver_id",
    "compound": "tyre_compound",
    "speed_i1": "speed_trap_i1",
    "speed_i2": "speed_trap_i2",
    "speed_fl": "speed_trap_fl",
    "speed_st": "speed_trap_st",
}
LAP_DURATIONS = {
    "lap_time_us": "lap_time",
    "sector1_us": "sector1_time",
    "sector2_us": "sector2_time",
    "sector3_us": "sector3_time",
    "pit_in_us": "pit_in_time",
    "pit_out_us": "pit_out_time",
}

# Spreadsheet row limit.
MAX_PLAIN_ROWS = 2**20

_CONTEXT = [*SESSION, *EVENT_CONTEXT]
_ENTRY_KEY = [*SESSION, "driver_code"]


def session_entries(laps: DataFrame) -> DataFrame:
    """Return each driver's car number and team per session, taken from their first lap row even if null."""
    driver_laps = laps.filter("driver_code IS NOT NULL").select(
        *_ENTRY_KEY, "driver_number", "team", "row_id"
    )
    return keep_first(driver_laps, _ENTRY_KEY, ["row_id"]).drop("row_id")


def lap_table(
    schedule: DataFrame, laps: DataFrame, sessions: SessionSelection = EXPORT_SESSIONS
) -> DataFrame:
    """Return all lap rows for the selected sessions, using the export column names."""
    export_laps = convert_durations_to_seconds(laps, LAP_DURATIONS).withColumnsRenamed(
        LAP_NAMES
    )
    return _move_context_columns_last(sessions.with_event(export_laps, schedule))


def weather_table(
    schedule: DataFrame,
    weather: DataFrame,
    sessions: SessionSelection = EXPORT_SESSIONS,
) -> DataFrame:
    """Return all weather readings for the selected sessions."""
    return _move_context_columns_last(
        sessions.with_event(
            convert_durations_to_seconds(weather, {"time_us": "time_s"}), schedule
        )
    )


def telemetry_table(
    schedule: DataFrame,
    laps: DataFrame,
    samples: DataFrame,
    sessions: SessionSelection = EXPORT_SESSIONS,
) -> DataFrame:
    """Return the samples of every lap row that has a driver, with time and distance since the start of the lap."""
    laps, samples = sessions.select(schedule, laps, samples)
    entries = session_entries(laps).withColumnRenamed("driver_number", "entry_number")
    driver_laps = lookup(
        laps.select("row_id", *LAP, *BOUNDS, "driver_code"),
        entries,
        _ENTRY_KEY,
        "inner",
    )
    samples = select_existing(samples, [*CAR, TIME, *CHANNELS])
    return trace_laps(
        materialize(sessions.with_event(driver_laps, schedule)), samples
    ).selectExpr(
        "row_id AS lap_row_id",
        "time_s",
        "distance_m",
        *(channel for channel in CHANNELS if channel in samples.columns),
        "driver_code AS driver_id",
        "entry_number AS driver_number",
        "team",
        "lap_number",
        *_CONTEXT,
    )


def count_rows_per_session(**tables: DataFrame) -> DataFrame:
    """Return one row per session found in any table, with one row count column per table."""
    session_keys = stack_tables(
        {name: table.select(*SESSION) for name, table in tables.items()}
    )
    counts = (count_if(col("source_table") == name).alias(name) for name in tables)
    return session_keys.groupBy(*SESSION).agg(*counts)


def summarize_stored_sessions(store: SessionStore) -> DataFrame:
    """Summarize each stored session: latest load, row counts, and the count and top speed of its lap-sample pairs."""
    tables = {
        "lap_rows": "session_laps",
        "sample_rows": "car_samples",
        "weather_rows": "weather_readings",
    }
    dfs = {count_col: store.read(name) for count_col, name in tables.items()}
    row_indicators = (
        df.select(*SESSION, "load_no", lit(1).alias(count_col))
        for count_col, df in dfs.items()
    )
    lap_stats = aggregate_samples_by_lap(dfs["lap_rows"], dfs["sample_rows"]).select(
        *SESSION, "sample_count", "max_speed"
    )
    return (
        union_by_name([*row_indicators, lap_stats])
        .groupBy(*SESSION)
        .agg(
            F.max("load_no").alias("load_no"),
            *(count(count_col).alias(count_col) for count_col in tables),
            sum_or_zero("sample_count").alias("paired_rows"),
            F.max("max_speed").alias("max_speed"),
        )
    )


def choose_export_compression(
    *inputs: DataFrame, sessions: SessionSelection = EXPORT_SESSIONS
) -> str:
    """Return ``gzip`` if any input exceeds ``MAX_PLAIN_ROWS`` after session pruning, otherwise ``none``.

    The export is denormalized: every row repeats its event, and every sample its driver and team, so uncompressed
    files are many times the size of their source. Small exports stay uncompressed so they can be opened directly.
    """
    return (
        "gzip"
        if any(sessions.prune(df).count() > MAX_PLAIN_ROWS for df in inputs)
        else "none"
    )


def export_sessions(
    schedule: DataFrame,
    laps: DataFrame,
    samples: DataFrame,
    weather: DataFrame,
    output_dir: str,
    sessions: SessionSelection = EXPORT_SESSIONS,
    compression: str | None = None,
) -> DataFrame:
    """Write ``laps``, ``telemetry`` and ``weather`` as CSV directories and return row counts per session.

    Empty tables are skipped. Each table is written directly and counted by reading its files back, to avoid storing
    a second copy. No table is replaced until all are written. If ``compression`` is not set,
    ``choose_export_compression`` selects one codec for all three.
    """
    # Only the row count report outlives the scratch space.
    spark = laps.sparkSession
    report_checkpointer = IterationCheckpointer()
    compression = compression or choose_export_compression(
        samples, laps, weather, sessions=sessions
    )
    ensure_directory(spark, output_dir)
    with scratch_space(spark):
        tables = {
            "laps": lap_table(schedule, laps, sessions),
            "telemetry": telemetry_table(schedule, laps, samples, sessions),
            "weather": weather_table(schedule, weather, sessions),
        }

        def write_table(name: str) -> int:
            return write_csv(
                tables[name],
                f"{output_dir}/{name}",
                unless_empty=True,
                compression=compression,
            )

        with published_together(spark):
            written_counts = dict(
                zip(tables, run_concurrently(spark, write_table, tables))
            )

        def read_session_keys(name: str) -> DataFrame:
            paths = (
                [escape_glob(f"{output_dir}/{name}")] if written_counts[name] else []
            )
            # The session type is never null, but an empty string is read back from CSV as null.
            return read_csv_by_name(
                spark, paths, tables[name].select(*SESSION).schema
            ).na.fill("")

        exported_keys = dict(
            zip(
                ("lap_rows", "telemetry_rows", "weather_rows"),
                run_concurrently(spark, read_session_keys, tables),
            )
        )
        return report_checkpointer.advance(count_rows_per_session(**exported_keys))


def _move_context_columns_last(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(name for name in df.columns if name not in _CONTEXT), *_CONTEXT
    )
