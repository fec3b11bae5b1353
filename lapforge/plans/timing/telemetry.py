"""Join car samples to laps and aggregate them.

A sample matches a lap of the same car if it falls between the lap's start and end, inclusive, so a sample on a
shared boundary matches both laps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, min_by, try_divide

from lapforge.functions.values import micros_to_seconds
from lapforge.keys import CAR, LAP, TIME
from lapforge.operators.columns import select_existing
from lapforge.operators.joins import lookup
from lapforge.operators.ordered import OrderedScan, preceding_max
from lapforge.operators.temporal import (
    CELL,
    LANE,
    cell_join,
    repartition_by_key,
    interval_join,
)
from lapforge.plans.timing.laps import get_latest_lap_versions

BOUNDS = ["lap_start_us", "lap_end_us"]
SPAN = [*CAR, *BOUNDS]
DRIVING_CHANNELS = ["speed", "throttle", "brake"]


def samples_to_laps(
    samples: DataFrame, laps: DataFrame, how: str = "inner", tasks: int | None = None
) -> DataFrame:
    """Join each sample to every lap that contains it. Samples from a session store are joined without a shuffle.

    If ``tasks`` is set, the result is partitioned by car, as with ``repartition_by_key``.
    """
    if CELL in samples.columns:
        lap_samples = cell_join(samples, laps, CAR, TIME, *BOUNDS, how)
        return repartition_by_key(lap_samples, CAR, tasks) if tasks else lap_samples
    return interval_join(samples, laps, CAR, TIME, *BOUNDS, how, tasks)


def aggregate_samples_by_interval(
    intervals: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute counts, sums and top speed for each of the distinct ``intervals`` that contains samples.

    Callers pass each car's distinct lap bounds rather than its laps, so duplicate laps are aggregated only once.
    """
    return (
        samples_to_laps(
            select_existing(samples, [*CAR, TIME, *DRIVING_CHANNELS, CELL, LANE]),
            intervals,
        )
        .groupBy(*intervals.columns)
        .agg(
            count("*").alias("sample_count"),
            F.sum("throttle").alias("throttle_sum"),
            count("throttle").alias("throttle_count"),
            count_if("brake").alias("brake_sum"),
            count("brake").alias("brake_count"),
            F.max("speed").alias("max_speed"),
        )
    )


def with_channel_means(totals: DataFrame) -> DataFrame:
    """Add ``mean_throttle`` and ``mean_brake`` to the output of ``aggregate_samples_by_interval``.

    A mean is null if its channel has no values.
    """
    return totals.withColumns(
        {
            f"mean_{channel}": try_divide(f"{channel}_sum", f"{channel}_count")
            for channel in ("throttle", "brake")
        }
    )


def aggregate_samples_by_lap(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the ``aggregate_samples_by_interval`` totals for every lap row that has samples."""
    totals = aggregate_samples_by_interval(laps.select(*SPAN).distinct(), samples)
    return lookup(laps.select("row_id", *LAP, *BOUNDS), totals, SPAN, "inner").drop(
        *BOUNDS
    )


def lap_figures(totals: DataFrame) -> DataFrame:
    """Return sample count, mean throttle, mean brake and top speed from ``aggregate_samples_by_lap`` output."""
    return with_channel_means(totals).select(
        "row_id", *LAP, "sample_count", "mean_throttle", "mean_brake", "max_speed"
    )


def join_samples_to_laps(samples: DataFrame, laps: DataFrame) -> DataFrame:
    """Left join each sample to the latest version of every lap that contains it. Unmatched samples get nulls."""
    lap_time = micros_to_seconds("lap_time_us").alias("lap_time_s")
    condition_columns = ["compound", "tyre_life", "track_status"]
    latest_laps = get_latest_lap_versions(
        laps, *BOUNDS, "driver_code", lap_time, *condition_columns
    )
    return samples_to_laps(samples, latest_laps, "left").selectExpr(
        *CAR,
        TIME,
        *DRIVING_CHANNELS,
        "driver_code",
        "lap_number",
        "lap_time_s",
        *condition_columns,
    )


def braking_zones(samples: DataFrame) -> DataFrame:
    """Aggregate consecutive braking samples into zones, counting duplicate samples once.

    Samples are grouped by the time of the last preceding non-braking sample (gaps and islands).
    """
    samples = samples.select(*CAR, TIME, "brake", "speed")
    ordered_scan = OrderedScan.fit(samples, CAR, [TIME])
    scanned = ordered_scan.apply(
        samples.distinct() if ordered_scan.has_piles else samples,
        previous_us=preceding_max(TIME),
        released_us=preceding_max(expr(f"if(brake, NULL, {TIME})")),
    )
    return (
        scanned.filter(f"brake AND previous_us IS DISTINCT FROM {TIME}")
        .groupBy(*CAR, "released_us")
        .agg(
            F.min(TIME).alias("start_us"),
            F.max(TIME).alias("end_us"),
            count("*").alias("sample_count"),
            min_by("speed", TIME).alias("entry_speed"),
            F.min("speed").alias("min_speed"),
        )
        .drop("released_us")
    )
