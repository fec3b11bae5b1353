"""Build a track map for each session from car positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, try_divide, when

from lapforge.keys import CAR, SESSION, TIME
from lapforge.operators.joins import with_group_aggregates
from lapforge.runtime import materialize

CELL_SIZE = 500

_CELL_KEY = [*SESSION, "cell_x", "cell_y"]
_MEAN_CHANNELS = {
    "mean_speed": "speed",
    "mean_throttle": "throttle",
    "brake_share": "brake",
    "mean_z": "z",
}
_TOTAL_COLUMNS = [
    "sample_count",
    *(
        f"{channel}_{suffix}"
        for channel in _MEAN_CHANNELS.values()
        for suffix in ("sum", "count")
    ),
]
# Mean speeds within this tolerance are tied: the difference is floating-point error from summation order.
_TIE_TOLERANCE = 1e-9


def build_track_maps(samples: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """Compute speed, throttle, braking, elevation, the most common gear and the fastest car per session and grid cell.

    Only deduplicated samples from moving cars with a position are included. Ties go to the lowest gear and the driver
    number that sorts first. All metrics are derived from totals pre-aggregated by cell, car and gear.
    """
    moving_samples = samples.filter(
        "x IS NOT NULL AND y IS NOT NULL AND speed > 0"
    ).select(
        *(*CAR, TIME, "speed", "throttle", "z", "n_gear"),
        *(floor(col(axis) / cell_size).alias(f"cell_{axis}") for axis in "xy"),
        col("brake").cast("int"),
    )
    partial_aggs = [
        agg_func(channel)
        for channel in _MEAN_CHANNELS.values()
        for agg_func in (F.sum, count)
    ]
    group_keys = [*_CELL_KEY, "driver_number", "n_gear"]
    totals = materialize(
        moving_samples.distinct()
        .groupBy(*group_keys)
        .agg(count("*"), *partial_aggs)
        .toDF(*group_keys, *_TOTAL_COLUMNS)
    )

    car_totals = totals.groupBy(*_CELL_KEY, "driver_number").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        _mean("speed").alias("own_speed"),
    )
    is_fastest = col("best_speed") - col("own_speed") <= _TIE_TOLERANCE
    cell_stats = (
        with_group_aggregates(car_totals, _CELL_KEY, best_speed=F.max("own_speed"))
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("sample_count").alias("sample_count"),
            count("*").alias("car_count"),
            *(_mean(channel).alias(name) for name, channel in _MEAN_CHANNELS.items()),
            F.min(when(is_fastest, col("driver_number"))).alias("fastest_car"),
        )
    )
    gear_counts = (
        totals.filter("n_gear IS NOT NULL")
        .groupBy(*_CELL_KEY, "n_gear")
        .agg(F.sum("sample_count").alias("uses"))
    )
    most_common_gears = gear_counts.groupBy(*_CELL_KEY).agg(
        expr("min_by(n_gear, (-uses, n_gear)) AS usual_gear")
    )
    return cell_stats.join(most_common_gears, _CELL_KEY, "left").selectExpr(
        "* EXCEPT (fastest_car)", "fastest_car"
    )


def _mean(channel: str) -> Column:
    return try_divide(F.sum(f"{channel}_sum"), F.sum(f"{channel}_count"))
