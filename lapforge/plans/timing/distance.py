"""Distance along a lap, integrated from the speed channel."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    min_by,
    rint,
    try_subtract,
    when,
)

from lapforge.functions.values import micros_to_seconds
from lapforge.keys import CAR, SESSION, TIME
from lapforge.operators.dedup import keep_first
from lapforge.operators.joins import lookup, with_group_aggregates
from lapforge.operators.ordered import OrderedScan, preceding_frame, cumulative_frame
from lapforge.operators.temporal import TASK, repartition_by_key
from lapforge.plans.timing.laps import is_clean
from lapforge.plans.timing.telemetry import BOUNDS, SPAN, samples_to_laps
from lapforge.runtime import materialize

KMH_PER_METRE_PER_SECOND = 3.6
SEGMENT_METRES = 200

_LAP_TASK_KEY = ["row_id", TASK]
_LAP_SLICE_KEY = ["row_id", "_slice"]
_INSTANT_KEY = [*_LAP_SLICE_KEY, "elapsed_us"]


def trace_laps(
    laps: DataFrame, samples: DataFrame, keep_repeats: bool = True
) -> DataFrame:
    """Join each lap row to its samples and add ``time_s`` and ``distance_m`` since the start of the lap.

    A sample's speed is assumed constant since the previous sample, so duplicates get the same distance. A sample
    with a null speed contributes nothing and has a null distance.

    Laps are normally summed in a single window partition; densely sampled laps are split into parallel slices.
    Samples are shuffled with only their lap ID. The other lap columns are joined after the sum, on the same
    partitioning, to avoid shuffling and sorting them once per sample. Each sample is matched to the laps only once:
    samples of densely sampled cars are needed twice, so they are joined separately and materialized. Cars with a
    large share of the laps also take this skew-handling path, which distributes their laps across tasks.
    """
    time_scan = OrderedScan.fit(samples, CAR, [TIME])
    channels = samples.drop(*CAR, TIME).columns
    lap_scan = OrderedScan.fit(laps, CAR, ["row_id"])
    is_skewed = time_scan.is_cut() | lap_scan.is_cut()
    traces = _trace_by_car(
        laps.filter(~is_skewed),
        samples.filter(~is_skewed),
        time_scan.tasks,
        keep_repeats,
    )
    if time_scan.cuts or lap_scan.cuts:
        skewed_traces = _trace_by_slice(
            laps.filter(is_skewed), samples.filter(is_skewed), time_scan, keep_repeats
        )
        traces = traces.unionByName(skewed_traces)
    return traces.select(
        *laps.columns,
        *channels,
        micros_to_seconds("elapsed_us").alias("time_s"),
        expr("if(speed IS NULL, NULL, coalesce(offset_m, 0) + within_m) AS distance_m"),
    )


def lap_steps(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Return time-distance steps per lap ``row_id``, from (``since_s``, ``since_m``) to (``time_s``, ``distance_m``).

    Steps connect the ``trace_laps`` points with a non-null distance, and ``length_m`` is the lap's maximum distance.
    The first step has a null start, and a duplicate sample may produce a zero-length step. All columns reuse the sort
    for the cumulative distance; slices of a densely sampled lap get cross-slice values from one summary row per slice.
    """
    time_scan = OrderedScan.fit(samples, CAR, [TIME])
    points, dense_speeds = _sliced_points(
        laps, samples.select(*CAR, TIME, "speed"), time_scan
    )
    steps = _sum_within_slices(
        points.distinct() if time_scan.has_piles else points, time_scan
    ).select(
        *_INSTANT_KEY,
        _null_if_speed_missing("within_m").alias("within_m"),
        F.max(_null_if_speed_missing("elapsed_us"))
        .over(preceding_frame(_slice_window()))
        .alias("since_us"),
        lag("within_m").over(_slice_window()).alias("since_m"),
        F.max(_null_if_speed_missing("within_m"))
        .over(_unbounded_frame(_slice_window()))
        .alias("reach_m"),
    )
    steps = steps.filter("within_m IS NOT NULL").join(
        _slice_boundaries(dense_speeds, time_scan), _LAP_SLICE_KEY, "left"
    )
    return steps.na.fill(0.0, "offset_m").select(
        "row_id",
        micros_to_seconds(coalesce("since_us", "carried_us")).alias("since_s"),
        expr("if(since_us IS NULL, carried_m, offset_m + since_m) AS since_m"),
        micros_to_seconds("elapsed_us").alias("time_s"),
        expr("offset_m + within_m AS distance_m"),
        coalesce("lap_reach_m", "reach_m").alias("length_m"),
    )


def speed_trace(
    laps: DataFrame, samples: DataFrame, segment_metres: float = SEGMENT_METRES
) -> DataFrame:
    """Compute mean speed per segment of each car's fastest clean lap, and its ratio to the segment's session best."""
    timed_laps = (
        laps.filter(is_clean())
        .filter("lap_time_us IS NOT NULL")
        .select(*SPAN, "lap_time_us", "row_id")
    )
    fastest_laps = keep_first(timed_laps, CAR, ["lap_time_us", "row_id"]).drop(
        "lap_time_us"
    )
    # Round so that a sample exactly on a boundary gets the same segment regardless of summation order.
    segment_no = (rint(col("distance_m") * 1e8) / 1e8 / segment_metres).try_cast(
        "bigint"
    )
    segments = (
        trace_laps(
            fastest_laps, samples.select(*CAR, TIME, "speed"), keep_repeats=False
        )
        .filter("speed IS NOT NULL")
        .groupBy(*CAR, segment_no.alias("segment_no"))
        .agg(count("*").alias("sample_count"), avg("speed").alias("mean_speed"))
    )
    with_best_speed = with_group_aggregates(
        segments, [*SESSION, "segment_no"], best_speed=F.max("mean_speed")
    )
    return with_best_speed.selectExpr(
        *segments.columns, "try_divide(mean_speed, best_speed) AS speed_ratio"
    )


def _metres_since(start_us: Column) -> Column:
    metres = (
        col("speed")
        / KMH_PER_METRE_PER_SECOND
        * micros_to_seconds(col("elapsed_us") - start_us)
    )
    return coalesce(metres, lit(0.0))


def _null_if_speed_missing(column_name: str) -> Column:
    return when(col("speed").isNotNull(), col(column_name))


def _slice_window() -> WindowSpec:
    return Window.partitionBy(*_LAP_SLICE_KEY).orderBy("elapsed_us")


def _lap_window() -> WindowSpec:
    return Window.partitionBy("row_id").orderBy("_slice")


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _join_lap_samples(
    laps: DataFrame, samples: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    lap_samples = samples_to_laps(
        samples, laps.select("row_id", *SPAN), tasks=num_partitions
    )
    return lap_samples.withColumn("elapsed_us", try_subtract(TIME, "lap_start_us"))


def _trace_by_car(
    laps: DataFrame, samples: DataFrame, num_partitions: int | None, keep_repeats: bool
) -> DataFrame:
    """Like ``_trace_by_slice``, for cars that fit in one task. Both joins and the cumulative sum share one shuffle."""
    num_partitions = num_partitions or laps.sparkSession.sparkContext.defaultParallelism
    points = _join_lap_samples(laps, samples, num_partitions).select(
        *_LAP_TASK_KEY, "elapsed_us", *samples.drop(*CAR, TIME).columns
    )
    lap_window = Window.partitionBy(*_LAP_TASK_KEY).orderBy("elapsed_us")
    distances = _with_cumulative_distance(
        points if keep_repeats else points.distinct(), lap_window, lit(0)
    )
    traces = distances.join(
        repartition_by_key(laps, CAR, num_partitions).hint("merge"), _LAP_TASK_KEY
    )
    return traces.drop(TASK).withColumn("offset_m", lit(0.0))


def _trace_by_slice(
    laps: DataFrame, samples: DataFrame, time_scan: OrderedScan, keep_repeats: bool
) -> DataFrame:
    """Join each lap row to its samples, adding the slice's ``offset_m`` and the in-slice distance ``within_m``."""
    points = _dense_points(laps, samples, time_scan)
    speeds = _select_speeds(points, time_scan)
    lap_slices = _lap_slices(laps, speeds.filter("_slice > 0"), time_scan)
    if keep_repeats and time_scan.has_piles:
        # Slicing cannot split a large group of duplicates, so sum the deduplicated rows and join the result back.
        distances = _sum_within_slices(speeds, time_scan).drop("speed")
        return lookup(
            points, distances.join(lap_slices, _LAP_SLICE_KEY), _INSTANT_KEY
        ).drop("_slice")
    distances = _sum_within_slices(
        points if keep_repeats else points.distinct(), time_scan
    )
    return distances.join(lap_slices, _LAP_SLICE_KEY).drop("_slice")


def _dense_points(
    laps: DataFrame, samples: DataFrame, time_scan: OrderedScan
) -> DataFrame:
    """Return sample channels keyed by lap, slice and elapsed time, materialized for reuse."""
    lap_samples = time_scan.with_slice(_join_lap_samples(laps, samples))
    return materialize(
        lap_samples.select(*_INSTANT_KEY, *samples.drop(*CAR, TIME).columns)
    )


def _select_speeds(points: DataFrame, time_scan: OrderedScan) -> DataFrame:
    speeds = points.select(*_INSTANT_KEY, "speed")
    return speeds.distinct() if time_scan.has_piles else speeds


def _sliced_points(
    laps: DataFrame, samples: DataFrame, time_scan: OrderedScan
) -> tuple[DataFrame, DataFrame]:
    """Return all sample channels keyed by lap, slice and elapsed time, and separately the speeds of sliced laps."""
    is_skewed = time_scan.is_cut()
    unsliced_samples = _join_lap_samples(
        laps.filter(~is_skewed), samples.filter(~is_skewed), time_scan.tasks
    )
    points = unsliced_samples.withColumn("_slice", lit(0)).select(
        *_INSTANT_KEY, *samples.drop(*CAR, TIME).columns
    )
    dense_points = points.limit(0)
    if time_scan.cuts:
        dense_points = _dense_points(
            laps.filter(is_skewed), samples.filter(is_skewed), time_scan
        )
        points = points.union(dense_points)
    return points, _select_speeds(dense_points, time_scan)


def _lap_slices(
    laps: DataFrame, dense_speeds: DataFrame, time_scan: OrderedScan
) -> DataFrame:
    """Return one row per lap and overlapping slice, with the slice's ``offset_m`` for sliced laps."""
    slice_ranges = laps.filter("lap_start_us <= lap_end_us")
    for bound, name in zip(BOUNDS, ("_first", "_last")):
        slice_ranges = time_scan.with_slice(
            slice_ranges.withColumn(TIME, col(bound)), name
        )
    slices = slice_ranges.selectExpr(
        *laps.columns, "explode(sequence(_first, _last)) AS _slice"
    )
    return slices.join(
        _slice_offsets(dense_speeds, time_scan).select(*_LAP_SLICE_KEY, "offset_m"),
        _LAP_SLICE_KEY,
        "left",
    )


def _sum_within_slices(points: DataFrame, time_scan: OrderedScan) -> DataFrame:
    """Add ``within_m``, the cumulative distance from the start of an unsliced lap or the first sample of a slice."""
    # Spark sizes tasks by compressed bytes, which would leave each task sorting millions of these narrow rows.
    # Without slicing, _slice is a constant that Spark drops from the window key; including it would add a shuffle.
    if time_scan.tasks:
        points = points.repartition(
            time_scan.tasks, *(_LAP_SLICE_KEY if time_scan.cuts else ["row_id"])
        )
    return _with_cumulative_distance(
        points, _slice_window(), expr("if(_slice = 0, 0, elapsed_us)")
    )


def _with_cumulative_distance(
    points: DataFrame, window: WindowSpec, start_us: Column
) -> DataFrame:
    steps = points.withColumn(
        "within_m", _metres_since(coalesce(lag("elapsed_us").over(window), start_us))
    )
    return steps.withColumn(
        "within_m", F.sum("within_m").over(cumulative_frame(window))
    )


def _slice_offsets(points: DataFrame, time_scan: OrderedScan) -> DataFrame:
    """Summarize each lap slice and add ``offset_m``, the distance from the lap start to the slice's first sample."""
    slices = (
        _sum_within_slices(points, time_scan)
        .groupBy(*_LAP_SLICE_KEY)
        .agg(
            F.min("elapsed_us").alias("elapsed_us"),
            min_by("speed", "elapsed_us").alias("speed"),
            F.max("elapsed_us").alias("last_us"),
            max_by("within_m", "elapsed_us").alias("length_m"),
            F.max(_null_if_speed_missing("elapsed_us")).alias("last_measured_us"),
            F.max(_null_if_speed_missing("within_m")).alias("reach_m"),
        )
    )
    increment_m = lag("length_m", 1, 0.0).over(_lap_window()) + _metres_since(
        lag("last_us", 1, 0).over(_lap_window())
    )
    return slices.withColumn("advance_m", increment_m).withColumn(
        "offset_m", F.sum("advance_m").over(cumulative_frame(_lap_window()))
    )


def _slice_boundaries(points: DataFrame, time_scan: OrderedScan) -> DataFrame:
    """Return each lap slice's offset, the last preceding point with a distance, and the lap's maximum distance."""
    return _slice_offsets(points, time_scan).select(
        *_LAP_SLICE_KEY,
        "offset_m",
        F.max("last_measured_us")
        .over(preceding_frame(_lap_window()))
        .alias("carried_us"),
        last(expr("if(reach_m IS NULL, NULL, offset_m + length_m)"), True)
        .over(preceding_frame(_lap_window()))
        .alias("carried_m"),
        F.max(expr("offset_m + reach_m"))
        .over(_unbounded_frame(_lap_window()))
        .alias("lap_reach_m"),
    )
