"""Lap filters, deduplication, and the stored lap table that merges in corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from lapforge.keys import LAP
from lapforge.operators.dedup import keep_last
from lapforge.sources.partitioned import LOAD_COLUMN
from lapforge.sources.race_tables import MergedRaceTable
from lapforge.sources.schemas import SESSION_SCHEMA

ARRIVAL_ORDER = ["received_at", "row_id"]
SECTORS = ["sector1_us", "sector2_us", "sector3_us"]

_LAP_VERSION_SCHEMA = f"""{SESSION_SCHEMA}, driver_number string, lap_number int, row_id bigint,
    driver_code string, lap_time_us bigint, sector1_us bigint, sector2_us bigint, sector3_us bigint,
    track_status string, received_at timestamp_ntz"""


def is_clean() -> Column:
    """Return a predicate for laps driven on a clear track with no pit entry or exit."""
    return expr("track_status = '1' AND pit_in_us IS NULL AND pit_out_us IS NULL")


def received_before(cutoff: str) -> Column:
    """Return a predicate for lap rows received before ``cutoff``, a UTC timestamp string."""
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def get_latest_lap_versions(laps: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate to one row per lap, selecting ``columns`` from the most recently received version."""
    return keep_last(laps.select(*LAP, *ARRIVAL_ORDER, *columns), LAP, ARRIVAL_ORDER)


def open_lap_table(spark: SparkSession, path: str) -> MergedRaceTable:
    """Open the table that stores each lap's latest version and its version count (``versions``)."""

    def deduplicate_laps(lap_versions: DataFrame) -> DataFrame:
        return keep_last(lap_versions, LAP, ARRIVAL_ORDER, versions=count("*"))

    return MergedRaceTable(
        spark,
        path,
        f"{_LAP_VERSION_SCHEMA}, versions bigint",
        deduplicate_laps,
        f"{_LAP_VERSION_SCHEMA}, {LOAD_COLUMN} string",
    )
