"""Column profiles, exact quantiles, distributions and rankings."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from lapforge.functions.values import sum_or_zero, zero_if_tiny
from lapforge.operators.columns import nan_to_null, quoted
from lapforge.operators.joins import join_with_null_keys
from lapforge.operators.ordered import OrderedScan, rank, row_number, running_sum
from lapforge.runtime import create_literal_df, materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
NEGLIGIBLE_DENSITY = 1e-12


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's data type, non-null count and null count in one pass. NaN is treated as null."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            expr(f"count({quoted(name)}) AS non_null_count"),
            expr(f"count(*) - count({quoted(name)}) AS null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        nan_to_null(df)
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )


def exact_quantiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    **extra_aggs: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles per key from a table with a ``frequency`` for each non-null value.

    ``probabilities`` maps output names to quantiles, and ``extra_aggs`` adds aggregates over the same table. Spark's
    ``percentile`` holds all distinct values of a group in one task, so this instead uses a cumulative count from
    ``OrderedScan`` to find the values at the target ranks.
    """
    frequencies = materialize(frequencies)
    cumulative_counts = OrderedScan.fit(frequencies, keys, [value]).apply(
        frequencies, _seen=running_sum("frequency")
    )
    group_sizes = frequencies.groupBy(*keys).agg(F.sum("frequency").alias("_size"))

    def interpolate_quantile(probability: float) -> Column:
        index = (col("_size") - 1) * probability
        lower = F.min(when(col("_seen") > floor(index), col(value)))
        upper = F.min(when(col("_seen") > ceil(index), col(value)))
        return lower + (upper - lower) * F.max(index % 1)

    aggregates = {
        name: interpolate_quantile(probability)
        for name, probability in probabilities.items()
    } | extra_aggs
    return (
        join_with_null_keys(cumulative_counts, group_sizes, keys, "inner")
        .groupBy(*keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each given column."""
    numeric_df = nan_to_null(
        df.selectExpr(
            *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
        )
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
        )
        for name in columns
    ]
    moments = numeric_df.agg(array(*column_stats).alias("moments")).select(
        inline("moments")
    )
    values = numeric_df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    quantiles = exact_quantiles(
        frequency_table(values, ["column_name", "value"]),
        ["column_name"],
        "value",
        {"min_value": 0.0, **QUARTILES, "max_value": 1.0},
    )
    return moments.join(quantiles, "column_name", "left")


def frequency_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key as ``frequency``."""
    return df.groupBy(*keys).agg(F.count("*").alias("frequency"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins between the column's min and max, including empty bins.

    A value on an inner edge goes to the upper bin. A constant column gets a range of width 1 centered on its value,
    and a column without values produces no rows.
    """
    values = df.select(col(column).cast("double").alias("value")).na.drop()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    bin_numbers = df.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    if low is None:
        low = 0.0
        high = 1.0
        bin_numbers = bin_numbers.limit(0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_no = least(
        floor(bins * (col("value") - low) / (high - low)) + 1, lit(bins)
    ).cast("int")
    counts = frequency_table(values.select(bin_no.alias("bin_no")), ["bin_no"])
    return bin_numbers.join(counts, "bin_no", "left").select(
        "bin_no",
        (low + (col("bin_no") - 1) * (high - low) / bins).alias("bin_low"),
        (low + col("bin_no") * (high - low) / bins).alias("bin_high"),
        coalesce("frequency", lit(0)).alias("frequency"),
    )


def density_curve(
    df: DataFrame, column: str, points: int = 200, bins: int = 30
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate (Scott's bandwidth) at evenly spaced points over the column's range.

    ``scaled_count`` scales the curve to overlay a histogram with ``bins`` bins. Values are counted first, so the
    kernel is evaluated per distinct value. Returns no rows if there are fewer than two distinct values.
    """
    values = df.select(col(column).cast("double").alias("value")).na.drop()
    count, low, high, stddev = values.selectExpr(
        "count(*)", "min(value)", "max(value)", "stddev(value)"
    ).first()
    if low == high:
        return create_literal_df(
            df.sparkSession,
            "point_no int, x double, density double, scaled_count double",
        )
    bandwidth = stddev * count**-0.2
    distance = (col("x") - col("value")) / bandwidth
    density = F.sum(col("frequency") * exp(-distance * distance / 2)) / (
        count * bandwidth * math.sqrt(math.tau)
    )
    return (
        frequency_table(values, ["value"])
        .withColumn("point_no", explode(sequence(lit(1), lit(points))))
        .withColumn("x", low + (col("point_no") - 1) * (high - low) / (points - 1))
        .groupBy("point_no", "x")
        .agg(zero_if_tiny(density, NEGLIGIBLE_DENSITY).alias("density"))
        .withColumn("scaled_count", col("density") * count * (high - low) / bins)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value's ``frequency`` and its rank (``place``) by descending frequency, then value."""
    counts = materialize(frequency_table(df.na.drop(subset=[column]), [column]))
    return OrderedScan.fit(counts, [], [-col("frequency"), column]).apply(
        counts, place=row_number()
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's rank within its group as an ``int``. Ties share a rank."""
    df = materialize(df)
    ranked = OrderedScan.fit(df, keys, order).apply(df, **{output_col: rank()})
    return ranked.withColumn(output_col, col(output_col).cast("int"))


def sum_by_key(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Sum ``value`` per key, returning 0 if all values are null. Rows with a null key are dropped."""
    return (
        df.na.drop(subset=list(keys))
        .groupBy(*keys)
        .agg(sum_or_zero(value).alias(output_col))
    )


def top_k(df: DataFrame, key: str, score_col: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring keys with their 1-based rank (``place``), breaking ties by ascending key."""
    top_rows = df.orderBy(desc(score_col), key).limit(k)
    sorted_entries = sort_array(
        collect_list(struct((-col(score_col)).alias("_order"), key, score_col))
    )
    return (
        top_rows.agg(sorted_entries.alias("podium"))
        .select(posexplode("podium").alias("index", "entry"))
        .select((col("index") + 1).alias("place"), f"entry.{key}", f"entry.{score_col}")
    )
