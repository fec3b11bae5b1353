"""Training features derived from the feed's sprint results and lap timings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lapforge.functions.text import to_number, to_seconds
from lapforge.keys import DRIVER, ENTRY, RACE
from lapforge.operators.dedup import keep_first
from lapforge.operators.joins import lookup
from lapforge.operators.ordered import OrderedScan, preceding_last
from lapforge.operators.statistics import exact_quantiles
from lapforge.plans.results.lap_links import first_feed_timings
from lapforge.runtime import materialize
from lapforge.sources.feed import RECORD_ORDER, read_records

INPUT_DATASETS = ["results", "sprint", "laps"]

_RACE_LAP_KEY = [*RACE, "lap_number"]


def sprint_and_race_pace(current_pages: DataFrame) -> DataFrame:
    """Return the sprint result, ``race_pace`` and most recent prior race pace for each driver with a race result.

    Pace is the median of a driver's lap times, each divided by the field's median on that lap, which normalizes for
    safety cars and track length. Only ``race_pace_pre`` and the sprint columns are known before the race.
    """
    sprints = keep_first(
        _read_entries(current_pages, "sprint"), ENTRY, RECORD_ORDER
    ).select(
        *ENTRY,
        to_number("position").alias("sprint_pos"),
        to_number("points").alias("sprint_points"),
    )
    entries = _read_entries(current_pages, "results").select(*ENTRY).distinct()
    features = materialize(
        entries.join(sprints, ENTRY, "left").join(
            _race_pace(current_pages), ENTRY, "left"
        )
    )
    driver_scan = OrderedScan.fit(features, [DRIVER], RACE)
    return driver_scan.apply(
        features.na.fill(0, ["timed_laps"]), race_pace_pre=preceding_last("race_pace")
    )


def _read_entries(current_pages: DataFrame, dataset: str) -> DataFrame:
    columns = [
        *RACE,
        f"record.Driver.driverId AS {DRIVER}",
        "record.position",
        "record.points",
        *RECORD_ORDER,
    ]
    return (
        read_records(current_pages, dataset).selectExpr(*columns).na.drop(subset=ENTRY)
    )


def _race_pace(current_pages: DataFrame) -> DataFrame:
    timings = first_feed_timings(current_pages).select(
        *ENTRY, "lap_number", to_seconds("timing.time").alias("seconds")
    )
    laps = materialize(timings.na.drop().filter("seconds > 0"))
    laps_with_median = lookup(
        laps, _median_by_key(laps, _RACE_LAP_KEY, "seconds"), _RACE_LAP_KEY
    )
    median_ratios = _median_by_key(
        laps_with_median.withColumn("ratio", expr("seconds / median")), ENTRY, "ratio"
    )
    return median_ratios.selectExpr(*ENTRY, "size AS timed_laps", "median AS race_pace")


def _median_by_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    frequencies = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    return exact_quantiles(
        frequencies, keys, value_col, {"median": 0.5}, size=F.sum("frequency")
    )
