"""Interval and as-of joins on times in microseconds, both implemented as equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lapforge.functions.values import MICROS_PER_SECOND
from lapforge.operators.ordered import OrderedScan, preceding_min
from lapforge.runtime import materialize

BUCKET_WIDTH = 60 * MICROS_PER_SECOND
BUCKETS_PER_TURN = 64
END_OF_TIME = 2**63 - 1

CELL, LANE = "time_cell", "time_lane"
CELL_SCHEMA = f"{CELL} bigint, {LANE} int"
MAX_CELL_ROWS = 2_000_000

TASK = "_task"


def time_bucket(time: str) -> Column:
    """Return the bucket number for ``time``, modulo ``BUCKETS_PER_TURN``."""
    return pmod(floor(col(time) / BUCKET_WIDTH), lit(BUCKETS_PER_TURN)).cast("int")


def explode_time_buckets(
    intervals: DataFrame, start: str, end: str, name: str
) -> DataFrame:
    """Explode each interval into one row per overlapping time bucket, dropping intervals with null or reversed bounds.

    Bucket numbers wrap around, so an interval of any length produces at most ``BUCKETS_PER_TURN`` rows.
    """
    bucket_span = floor(col(end) / BUCKET_WIDTH) - floor(col(start) / BUCKET_WIDTH)
    offsets = sequence(
        lit(0), least(bucket_span, lit(BUCKETS_PER_TURN - 1)).cast("int")
    )
    exploded = intervals.filter(col(start) <= col(end)).withColumn(
        name, explode(offsets)
    )
    return exploded.withColumn(
        name, (time_bucket(start) + col(name)) % BUCKETS_PER_TURN
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``tasks`` partitions, adding the partition ID as ``TASK``.

    Windows, aggregations and joins on co-partitioned DataFrames need no further shuffle if their keys include ``TASK``.
    """
    return df.withColumn(TASK, pmod(F.hash(*keys), lit(tasks))).repartitionById(
        tasks, col(TASK)
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join each point to the intervals with the same key that contain its ``time``. Both bounds are inclusive.

    Intervals with null or reversed bounds never match. With ``how="left"``, an unmatched point appears once.

    The time bucket is part of the join key, so each point is compared only with nearby intervals and a hot key is
    distributed across many tasks. Spark's skew handling splits any bucket that is still too large. Only intervals are
    replicated across buckets, never points. If ``tasks`` is set, the output is partitioned by ``repartition_by_key``.
    A key is then never split across tasks, so set it only when the points have no hot keys.
    """
    # Combining the key hash with the bucket gives the join a high-cardinality leading sort key.
    cell = F.hash(*keys).bitwiseXOR(col("_cell"))
    if tasks:
        points, intervals, keys = (
            repartition_by_key(points, keys, tasks),
            repartition_by_key(intervals, keys, tasks),
            [*keys, TASK],
        )
    aliases = {key: f"_interval_{key}" for key in ["_cell", *keys]}
    bucketed = points.withColumn("_cell", time_bucket(time)).withColumn("_cell", cell)
    exploded = (
        explode_time_buckets(intervals, start, end, "_cell")
        .withColumn("_cell", cell)
        .withColumnsRenamed(aliases)
    )
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could broadcast far too much data.
    joined = bucketed.join(
        exploded.hint("merge"),
        [*key_conditions, col(time).between(col(start), col(end))],
        how,
    )
    return joined.drop("_cell", *aliases.values())


def with_cells(points: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Add the columns required by ``cell_join`` to ``points``. Store the result bucketed by ``CELL``.

    A cell is a hash of the key and time bucket. Spark cannot split a skewed storage bucket, so cells with more than
    ``MAX_CELL_ROWS`` rows are salted by ``time`` into as many separate cells as needed. ``LANE`` holds the salt.
    """
    bucketed = points.withColumn(CELL, xxhash64(*keys, time_bucket(time)))
    salt_counts = bucketed.groupBy(CELL).agg(
        ceil(count("*") / MAX_CELL_ROWS).alias("_lanes")
    )
    bucketed = bucketed.join(
        materialize(salt_counts.filter("_lanes > 1")), CELL, "left"
    )
    salted = bucketed.withColumn(
        LANE, pmod(xxhash64(time), coalesce("_lanes", lit(1))).cast("int")
    )
    return salted.withColumn(CELL, expr(f"{CELL} ^ {LANE}")).drop("_lanes")


def cell_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Interval-join points prepared by ``with_cells``. If they are stored bucketed, only the intervals are shuffled.

    The key columns must have the same data types as when the cells were computed.
    """
    max_salts = (
        points.filter(f"{LANE} > 0")
        .groupBy(expr(f"{CELL} ^ {LANE} AS _cell"))
        .agg(F.max(LANE).alias("_lane"))
    )
    aliases = {key: f"_interval_{key}" for key in keys}
    exploded = (
        explode_time_buckets(intervals, start, end, "_cell")
        .withColumn("_cell", xxhash64(*keys, "_cell"))
        .join(materialize(max_salts), "_cell", "left")
        .withColumn("_lane", expr("explode(sequence(0, coalesce(_lane, 0)))"))
        .withColumnsRenamed(aliases)
    )
    # Equality predicates would become join keys, and Spark uses bucketing only if it covers all join keys.
    key_conditions = [
        col(key).between(col(alias), col(alias)) for key, alias in aliases.items()
    ]
    in_interval = col(time).between(col(start), col(end))
    joined = points.join(
        exploded.hint("merge"),
        [expr(f"{CELL} = _cell ^ _lane"), in_interval, *key_conditions],
        how,
    )
    return joined.drop(CELL, LANE, "_cell", "_lane", *aliases.values())


def asof_join(
    df: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    reading_time: str,
) -> DataFrame:
    """Join each row to the latest reading for its key at or before its ``time``, with nulls if there is none.

    All values come from that one reading. Readings with the same key and time are treated as duplicates. Each reading
    is valid until the next, so only the readings need ordering and ``df`` is matched with an interval join.
    """
    descending_scan = OrderedScan.fit(readings, keys, [bitwise_not(reading_time)])
    deduplicated = readings.dropDuplicates([*keys, reading_time])
    validity_intervals = descending_scan.apply(
        deduplicated, _until=preceding_min(reading_time)
    ).withColumn("_until", coalesce(col("_until") - 1, lit(END_OF_TIME)))
    return interval_join(
        df, validity_intervals, keys, time, reading_time, "_until", "left"
    ).drop("_until")
