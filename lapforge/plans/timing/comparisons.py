"""Timing comparisons: time deltas to the session's fastest lap, and per-lap gaps between cars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from lapforge.functions.values import zero_if_tiny
from lapforge.keys import LAP, SESSION
from lapforge.operators.joins import lookup, with_group_aggregates
from lapforge.operators.ordered import (
    OrderedScan,
    preceding_last,
    preceding_min,
    row_number,
)
from lapforge.plans.timing.distance import lap_steps
from lapforge.plans.timing.laps import is_clean, get_latest_lap_versions
from lapforge.plans.timing.telemetry import BOUNDS
from lapforge.runtime import materialize

CHECKPOINTS_PER_LAP = 25

_MICROMETRE = 1e-6
_MICROSECOND = 1e-6


def lap_time_delta(
    laps: DataFrame, samples: DataFrame, marks: int = CHECKPOINTS_PER_LAP
) -> DataFrame:
    """Compute each timed clean lap's checkpoint times and their deltas to the session's fastest lap.

    Integrated distances vary slightly between laps, so the ``marks`` checkpoints are spaced evenly over each lap's
    own length. Laps that cover no distance are excluded and never used as the reference. Checkpoint times are
    exploded only after the join to the reference lap.
    """
    latest_laps = get_latest_lap_versions(
        laps, *BOUNDS, "lap_time_us", is_clean().alias("is_clean")
    )
    timed_laps = materialize(latest_laps.filter("is_clean AND lap_time_us IS NOT NULL"))
    checkpoint_times = _interpolate_checkpoint_times(
        lap_steps(timed_laps, samples), marks
    )
    checkpoint_times = checkpoint_times.join(
        timed_laps.select("row_id", *LAP, "lap_time_us"), "row_id"
    )
    fastest_lap = F.min(struct("lap_time_us", "row_id", "times_s"))
    with_reference = with_group_aggregates(
        checkpoint_times, SESSION, reference=fastest_lap
    )
    checkpoint_no = col("place") + 1
    return with_reference.select(
        "*", posexplode("times_s").alias("place", "elapsed_s")
    ).select(
        "row_id",
        *LAP,
        checkpoint_no.alias("mark_no"),
        (col("length_m") * checkpoint_no / marks).alias("distance_m"),
        "elapsed_s",
        col("reference.row_id").alias("reference_row_id"),
        zero_if_tiny(
            col("elapsed_s") - expr("reference.times_s[place]"), _MICROSECOND
        ).alias("delta_s"),
    )


def race_gaps(laps: DataFrame) -> DataFrame:
    """Compute each car's position and gaps to the leader and the car ahead after every race and sprint lap.

    ``track_gap_us`` is the gap to the last other car to cross the line before it, regardless of lap number.
    """
    latest_laps = get_latest_lap_versions(
        laps.filter("session_type IN ('R', 'S')"), *BOUNDS
    )
    lap_ends = materialize(
        latest_laps.filter("lap_end_us >= coalesce(lap_start_us, lap_end_us)").select(
            *LAP, "lap_end_us"
        )
    )
    ranked_laps = OrderedScan.fit(
        lap_ends, [*SESSION, "lap_number"], ["lap_end_us", "driver_number"]
    ).apply(
        lap_ends,
        place=row_number(),
        leader_us=preceding_min("lap_end_us"),
        ahead=preceding_last(struct("driver_number", "lap_end_us")),
    )
    return lookup(
        ranked_laps, _previous_crossings(lap_ends), [*SESSION, "lap_end_us"]
    ).selectExpr(
        *LAP,
        "int(place) AS running_pos",
        "lap_end_us - coalesce(leader_us, lap_end_us) AS leader_gap_us",
        "ahead.driver_number AS car_ahead",
        "lap_end_us - ahead.lap_end_us AS interval_us",
        "lap_end_us - if(previous.lone_car <=> driver_number, run.after_us, previous.lap_end_us) AS track_gap_us",
    )


def _interpolate_checkpoint_times(steps: DataFrame, marks: int) -> DataFrame:
    """Return each lap's length and ``times_s``, the linearly interpolated times it first reaches each checkpoint."""
    steps = steps.filter("length_m > 0")
    start_s, start_m = (coalesce(name, lit(0.0)) for name in ("since_s", "since_m"))

    def count_checkpoints_reached(metres: Column) -> Column:
        lap_fraction = try_divide(metres + _MICROMETRE, "length_m")
        return floor(least(greatest(lap_fraction, lit(0)), lit(1)) * marks)

    first = when(col("since_s").isNull(), 1).otherwise(
        count_checkpoints_reached(start_m) + 1
    )
    last = count_checkpoints_reached(col("distance_m"))
    crossings = steps.filter(first <= last).withColumn(
        "mark_no", explode(sequence(first, last).cast("array<int>"))
    )
    checkpoint_m = col("length_m") * col("mark_no") / marks
    step_fraction = when(
        checkpoint_m < col("distance_m"),
        (checkpoint_m - start_m) / (col("distance_m") - start_m),
    ).otherwise(1)
    elapsed_s = start_s + step_fraction * (col("time_s") - start_s)
    earliest_times = (
        expr(f"min(elapsed_s) FILTER (WHERE mark_no = {mark_no})")
        for mark_no in range(1, marks + 1)
    )
    times_s = array(*earliest_times).cast("array<double>").alias("times_s")
    return (
        crossings.withColumn("elapsed_s", elapsed_s)
        .groupBy("row_id", "length_m")
        .agg(times_s)
    )


def _previous_crossings(lap_ends: DataFrame) -> DataFrame:
    """For each distinct lap end time, return the ``previous`` line crossing and the ``run`` that crossing is part of.

    A run is a sequence of consecutive timestamps at which the same car, and no other, crossed the line.
    ``after_us`` is the time of the last crossing before the run.
    """
    single_car = expr(
        "if(min(driver_number) = max(driver_number), min(driver_number), NULL) AS lone_car"
    )
    time_scan = OrderedScan.fit(lap_ends, SESSION, ["lap_end_us"])
    crossings = lap_ends.groupBy(*SESSION, "lap_end_us").agg(single_car)
    crossings = time_scan.apply(
        crossings, previous=preceding_last(struct("lap_end_us", "lone_car"))
    )
    run_start = expr(
        "if(lone_car = previous.lone_car, NULL, struct(previous.lap_end_us AS after_us))"
    )
    return time_scan.apply(crossings, run=preceding_last(run_start)).drop("lone_car")
