"""Telemetry profiling: volume, completeness and channel distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from lapforge.functions.values import sum_or_zero
from lapforge.keys import CAR, SESSION, TIME
from lapforge.operators.columns import union_by_name
from lapforge.operators.ordered import OrderedScan, preceding_max, running_sum
from lapforge.operators.statistics import QUARTILES
from lapforge.plans.timing.telemetry import TIME

QUANTILE_ACCURACY = 1000
SKETCH_BITS = 14

_LAP_START, _SAMPLE, _LAP_END = range(3)


def telemetry_coverage(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute empty laps, samples outside laps, distinct timestamps and the longest gap per car and session.

    Uses a sweep line to avoid a range join between laps and samples. Events are sorted by time, with ties ordered
    as lap start, sample, lap end. A sample counts as stray if no lap is in progress, and a lap has samples if the
    last sample before its end is at or after its start.
    """
    lap_events = laps.withColumn(
        "opens", expr("if(lap_start_us <= lap_end_us, 1, 0)")
    ).selectExpr(
        *CAR,
        f"""stack(2, lap_start_us, {_LAP_START}, opens, bigint(NULL), lap_end_us, {_LAP_END}, -opens, lap_start_us)
            AS ({TIME}, kind, opened, started_us)""",
    )
    events = union_by_name(
        [lap_events, samples.selectExpr(*CAR, TIME, f"{_SAMPLE} AS kind")]
    )
    ordered_scan = OrderedScan.fit(events, CAR, [TIME, "kind"])
    if ordered_scan.has_piles:
        events = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    else:
        events = events.withColumn("copies", lit(1))
    scanned_events = ordered_scan.apply(
        events,
        open_laps=running_sum(expr("opened * copies")),
        last_sample_us=preceding_max(expr(f"if(kind = {_SAMPLE}, {TIME}, NULL)")),
    )

    def count_events(kind: int, condition: str = "true") -> Column:
        return sum_or_zero(expr(f"if(kind = {kind} AND {condition}, copies, 0)"))

    return scanned_events.groupBy(*CAR).agg(
        count_events(_LAP_END).alias("lap_rows"),
        count_events(_LAP_END, "(last_sample_us >= started_us) IS NOT TRUE").alias(
            "empty_laps"
        ),
        count_events(_SAMPLE).alias("sample_rows"),
        count_events(_SAMPLE, "open_laps = 0").alias("stray_samples"),
        expr(
            f"count_if(kind = {_SAMPLE} AND last_sample_us IS DISTINCT FROM {TIME}) AS instants"
        ),
        expr(
            f"nullif(max(if(kind = {_SAMPLE}, {TIME} - last_sample_us, NULL)), 0) AS longest_gap_us"
        ),
    )


def describe_channels(
    samples: DataFrame, channels: Sequence[str] = ("speed", "throttle", "rpm")
) -> DataFrame:
    """Compute the exact count, mean, min and max and approximate quartiles per season, session type and channel.

    Each task shuffles one small sketch per group. A quartile's relative rank error is at most ``1 / QUANTILE_ACCURACY``.
    """
    summaries = [
        struct(
            lit(channel).alias("channel"),
            count(channel).alias("value_count"),
            avg(channel).alias("mean_value"),
            F.min(channel).alias("min_value"),
            percentile_approx(
                channel, list(QUARTILES.values()), QUANTILE_ACCURACY
            ).alias("quartiles"),
            F.max(channel).alias("max_value"),
        )
        for channel in channels
    ]
    group_keys = ["season", "session_type"]
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return (
        samples.groupBy(*group_keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*group_keys, inline("summaries"))
        .filter("value_count > 0")
        .selectExpr(
            *group_keys,
            "channel",
            "value_count",
            "mean_value",
            "min_value",
            *quartile_exprs,
            "max_value",
        )
    )


def estimate_volume(samples: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct counts of sessions, car runs and readings per season.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimates.
    It is exact up to ``2 ** SKETCH_BITS`` distinct values and has a standard error of 0.8 percent above that.
    """
    distinct_keys = {
        "session_count": SESSION,
        "car_count": CAR,
        "reading_count": [*CAR, TIME],
    }
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), SKETCH_BITS)).alias(
            name
        )
        for name, columns in distinct_keys.items()
    )
    return samples.groupBy("season").agg(count("*").alias("sample_rows"), *estimates)
