"""Join timing feed laps with results feed tables. None of these joins fans out rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapforge.functions.text import to_number, to_seconds
from lapforge.functions.values import micros_to_seconds
from lapforge.keys import CONSTRUCTOR, DRIVER, ENTRY, RACE, SESSION
from lapforge.operators.dedup import keep_first, keep_last
from lapforge.operators.joins import lookup
from lapforge.plans.results.cleaning import (
    deduplicate_entries,
    pit_stop_summary,
    qualifying_values,
)
from lapforge.plans.results.driver_codes import with_slug
from lapforge.plans.timing.laps import ARRIVAL_ORDER
from lapforge.sources.feed import RECORD_ORDER, read_records

_DRIVER_LAP_KEY = [*ENTRY, "lap_number"]


def laps_with_slug(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return laps that have a mapped driver code, with the driver slug and the lap time in seconds."""
    lap_time = micros_to_seconds("lap_time_us").alias("lap_time_s")
    return with_slug(laps, drivers).select(
        "row_id", *SESSION, DRIVER, "lap_number", lap_time
    )


def race_laps_with_slug(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return ``laps_with_slug`` for race sessions, the only sessions whose laps the results feed reports."""
    return laps_with_slug(laps.filter("session_type = 'R'"), drivers).drop(
        "session_type"
    )


def with_race_facts(
    laps: DataFrame, results: DataFrame, qualifying: DataFrame, stops: DataFrame
) -> DataFrame:
    """Enrich laps keyed by driver slug with the driver's result, qualifying times and pit summary for that weekend.

    The three small tables are combined first, so the laps are joined only once.
    """
    finishes = deduplicate_entries(
        results,
        CONSTRUCTOR,
        to_number("pos").alias("finish_pos"),
        to_number("points").alias("points"),
        "status",
    )
    facts = finishes.join(
        deduplicate_entries(qualifying, *qualifying_values()), ENTRY, "full"
    ).join(
        pit_stop_summary(stops).select(*ENTRY, "pitstop_count", "pit_duration_total_s"),
        ENTRY,
        "full",
    )
    return laps.join(facts, ENTRY, "left").selectExpr(
        *laps.columns, *facts.drop(*ENTRY).columns
    )


def first_feed_timings(current_pages: DataFrame) -> DataFrame:
    """Return the first ``timing`` in the results feed for each race, driver and numeric ``lap_number``."""
    timings = (
        read_records(current_pages, "laps")
        .withColumn("lap_number", to_number("record.number"))
        .selectExpr(
            *RACE,
            "lap_number",
            *RECORD_ORDER,
            "posexplode(record.Timings) AS (timing_no, timing)",
        )
        .withColumn(DRIVER, col("timing.driverId"))
    )
    return keep_first(timings, _DRIVER_LAP_KEY, [*RECORD_ORDER, "timing_no"])


def with_feed_timings(race_laps: DataFrame, current_pages: DataFrame) -> DataFrame:
    """Enrich race laps keyed by driver slug with the results feed's first position and time for the same lap."""
    feed_timings = first_feed_timings(current_pages).select(
        *_DRIVER_LAP_KEY,
        lit(True).alias("is_matched"),
        to_number("timing.position").alias("feed_pos"),
        to_seconds("timing.time").alias("feed_time_s"),
    )
    return lookup(race_laps, feed_timings, _DRIVER_LAP_KEY).selectExpr(
        *race_laps.columns,
        "is_matched IS TRUE AS is_matched",
        "feed_pos",
        "feed_time_s",
        "try_cast(rint((feed_time_s - lap_time_s) * 1000) AS bigint) AS difference_ms",
    )


def pit_stop_laps(stops: DataFrame, laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Join each pit stop to the tyre compound and time from the latest versions of its in-lap and out-lap."""
    race_laps = with_slug(laps.filter("session_type = 'R'"), drivers)
    lap_versions = race_laps.select(
        *_DRIVER_LAP_KEY, *ARRIVAL_ORDER, "compound", "lap_time_us"
    )
    latest_laps = keep_last(lap_versions, _DRIVER_LAP_KEY, ARRIVAL_ORDER)
    in_laps = latest_laps.selectExpr(
        *ENTRY,
        "double(lap_number) AS pit_lap",
        "compound AS compound_before",
        "lap_time_us AS in_lap_us",
    )
    out_laps = latest_laps.selectExpr(
        *ENTRY,
        "double(lap_number) - 1 AS pit_lap",
        "compound AS compound_after",
        "lap_time_us AS out_lap_us",
    )
    join_keys = [*ENTRY, "pit_lap"]
    stops = stops.select(
        "row_id",
        *RACE,
        col("driverid").alias(DRIVER),
        to_number("lap").alias("pit_lap"),
    )
    return stops.join(
        in_laps.join(out_laps, join_keys, "full"), join_keys, "left"
    ).selectExpr(
        *stops.columns, "compound_before", "in_lap_us", "compound_after", "out_lap_us"
    )
