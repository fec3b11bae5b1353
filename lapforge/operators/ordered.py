"""Skew-tolerant running totals, lagged values and ranks.

A window sorts each group in a single task, which fails when one group holds a large share of the table.
``OrderedScan`` uses a fixed-size sample to split such groups into consecutive ranges, called slices. The window then
runs per slice, and one partial aggregate row per slice propagates state to later slices. Normal-sized groups are
not split; without a large group, the plan is a plain window.

Slice boundaries are literals in the plan, so slicing is deterministic across task retries. The sample only affects
load balancing: any boundaries give the same result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from lapforge.functions.values import as_column
from lapforge.operators.joins import join_with_null_keys

SLICES_PER_PARTITION = 4
MAX_SLICES = 8192
SAMPLE_ROWS_PER_SLICE = 32
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per slice and then merged."""

    within: Callable[[WindowSpec], Column]
    """Computes the running value within a single slice."""
    summary: Callable[[Column], Column]
    """Computes the partial aggregate for a whole slice, given the rows' sort key."""
    fold: Callable[[Column], Column]
    """Merges the partial aggregates of the preceding slices."""
    combine: Callable[[Column, Column], Column]
    """Combines the within-slice value with the merged partial aggregates (null if there are none)."""


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a row-based frame up to and including the current row. Tied rows enter the frame one at a time."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _zero_if_null(value: Column) -> Column:
    return coalesce(value, lit(0))


def _add_offset(own: Column, carried: Column) -> Column:
    return own + _zero_if_null(carried)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the sum up to and including the current row, starting from 0. Nulls count as 0."""
    return RunningAggregate(
        lambda window: _zero_if_null(F.sum(value).over(cumulative_frame(window))),
        lambda _: F.sum(value),
        F.sum,
        _add_offset,
    )


def preceding_sum(value: Column | str) -> RunningAggregate:
    """Return the sum of the preceding rows, starting from 0. Nulls count as 0."""
    return RunningAggregate(
        lambda window: _zero_if_null(F.sum(value).over(preceding_frame(window))),
        lambda _: F.sum(value),
        F.sum,
        _add_offset,
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group as a ``bigint``."""
    return running_sum(lit(1))


def rank() -> RunningAggregate:
    """Return the 1-based rank within the group. Ties share a rank and leave gaps."""
    return RunningAggregate(
        lambda window: F.rank().over(window).cast("bigint"),
        lambda _: count("*"),
        F.sum,
        _add_offset,
    )


def preceding_last(value: Column | str) -> RunningAggregate:
    """Return the last non-null value in the preceding rows. Pass a struct to get the previous row, including nulls."""
    value = as_column(value)
    return RunningAggregate(
        lambda window: last(value, ignorenulls=True).over(preceding_frame(window)),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary: last(summary, ignorenulls=True),
        coalesce,
    )


def preceding_min(value: Column | str) -> RunningAggregate:
    """Return the minimum value in the preceding rows."""
    return RunningAggregate(
        lambda window: F.min(value).over(preceding_frame(window)),
        lambda _: F.min(value),
        F.min,
        least,
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Return the maximum value in the preceding rows."""
    return RunningAggregate(
        lambda window: F.max(value).over(preceding_frame(window)),
        lambda _: F.max(value),
        F.max,
        greatest,
    )


def nulls_last(name: str) -> list[Column]:
    """Return expressions that sort a column in ascending order with nulls last."""
    return [col(name).isNull(), col(name)]


def _group_hash(keys: Sequence[str], order: Sequence[Column]) -> Column:
    # Always 0 without keys. A literal would trigger Spark's unpartitioned-window warning on the few slice summaries.
    return xxhash64(*keys) if keys else xxhash64(order[0]) % 1


@dataclass(frozen=True)
class OrderedScan:
    """Computes running aggregates partitioned by ``keys`` in ascending ``order``. Create instances with ``fit``."""

    keys: Sequence[str]
    order: Sequence[Column]
    cuts: Sequence[str]
    """JSON-encoded boundaries at which a new slice starts. Limited to roughly ``MAX_SLICES``."""
    position_type: DataType
    cut_values: Mapping[str, set]
    """Maps each integer or string key column to its values in the split groups."""
    tasks: int | None = None
    """Number of sort tasks for at most roughly ``ROWS_PER_TASK`` rows each, or None if one per core is enough."""

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedScan:
        """Estimate slice boundaries from a sample of the key and sort columns of ``df``.

        The scan can be applied to any DataFrame with those columns, so fit it on the cheapest one with the same
        key skew. If ``keys`` is empty, all rows form one group. Nulls sort first.
        """
        order = [as_column(sort_expr) for sort_expr in order]
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        row_count = df.count()
        min_tasks = math.ceil(row_count / ROWS_PER_TASK)
        tasks = (
            max(min_tasks, partitions)
            if min_tasks > df.sparkSession.sparkContext.defaultParallelism
            else None
        )
        sample_size = (
            min(max(partitions * SLICES_PER_PARTITION, min_tasks), MAX_SLICES)
            * SAMPLE_ROWS_PER_SLICE
        )
        order_cols = [f"term_{index}" for index in range(len(order))]
        sample = df.sample(sample_size / max(row_count, sample_size), seed=17)
        pushdown_keys = [
            name
            for name, dtype in df.dtypes
            if name in keys and dtype in ("int", "bigint", "string")
        ]
        sort_cols = ["group_hash", *order_cols]
        sort_keys = sample.select(
            _group_hash(keys, order), *order, *pushdown_keys
        ).toDF(*sort_cols, *pushdown_keys)
        boundaries = (
            sort_keys.withColumn(
                "_place",
                F.row_number().over(
                    Window.partitionBy("group_hash").orderBy(*order_cols)
                ),
            )
            .filter(col("_place") % SAMPLE_ROWS_PER_SLICE == 0)
            .select(to_json(struct(*sort_cols)), *pushdown_keys)
            .collect()
        )
        key_values = {name: {row[name] for row in boundaries} for name in pushdown_keys}
        return cls(
            keys,
            order,
            [row[0] for row in boundaries],
            sort_keys.schema[: len(sort_cols)],
            key_values,
            tasks,
        )

    @property
    def has_piles(self) -> bool:
        """Whether more rows tie on one sort key than fit in a slice. No boundary can separate tied rows."""
        return len(set(self.cuts)) < len(self.cuts)

    def is_cut(self) -> Column:
        """Return a non-null predicate for rows in split groups. Its key filters are pushed down to the table scan."""
        condition = self._group().isin(
            sorted({json.loads(boundary)["group_hash"] for boundary in self.cuts})
        )
        for name, values in self.cut_values.items():
            matches_key = col(name).isNotNull() & col(name).isin(
                sorted(values - {None})
            )
            condition &= (
                matches_key | col(name).isNull() if None in values else matches_key
            )
        return condition

    def with_slice(self, df: DataFrame, name: str = "_slice") -> DataFrame:
        """Add a slice ID column: 0 for unsplit groups, otherwise a positive number that increases in sort order."""
        if not self.cuts:
            return df.withColumn(name, lit(0))
        boundaries = sort_array(
            from_json(lit(f"[{','.join(self.cuts)}]"), ArrayType(self.position_type))
        )
        sort_key = when(self.is_cut(), struct(self._group(), *self.order))
        df = df.withColumn("_position", sort_key).withColumn(name, lit(0))
        # Count boundaries up to the row by binary search. One projection per step compiles to straight-line code.
        for step in (1 << bit for bit in reversed(range(len(self.cuts).bit_length()))):
            reached_boundary = col("_position") >= get(
                boundaries, col(name) + (step - 1)
            )
            df = df.withColumn(
                name, col(name) + when(reached_boundary, step).otherwise(0)
            )
        # The explode blocks predicate pushdown through the steps, which would double the filter's size at each one.
        return df.withColumn(
            name, expr(f"explode(array({name} + int(_position IS NOT NULL)))")
        ).drop("_position")

    def apply(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column to ``df`` for each named running aggregate."""
        # The hash comes first because Spark sorts fastest when the leading sort key has high cardinality.
        sliced = self.with_slice(df).withColumn("_group", self._group())
        window = Window.partitionBy("_group", "_slice", *self.keys).orderBy(*self.order)
        result = sliced.withColumns(
            {name: agg.within(window) for name, agg in aggregates.items()}
        )
        if self.cuts:
            prefixes = broadcast(self._carried(sliced, aggregates))
            result = join_with_null_keys(
                result, prefixes, [*self.keys, "_slice"], "left"
            ).withColumns(
                {
                    name: agg.combine(col(name), col(f"_carried_{name}"))
                    for name, agg in aggregates.items()
                }
            )
        return result.drop(
            "_group", "_slice", *(f"_carried_{name}" for name in aggregates)
        )

    def _group(self) -> Column:
        return _group_hash(self.keys, self.order)

    def _carried(
        self, sliced: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the slices preceding each slice of a split group. Safe to broadcast: max two rows per boundary."""
        prefix_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        summaries = (
            sliced.filter(self.is_cut())
            .groupBy("_group", *self.keys, "_slice")
            .agg(
                *(
                    agg.summary(struct(*self.order)).alias(name)
                    for name, agg in prefix_aggs.items()
                )
            )
        )
        preceding_slices = preceding_frame(
            Window.partitionBy("_group", *self.keys).orderBy("_slice")
        )
        prefix_cols = {
            name: agg.fold(col(name)).over(preceding_slices)
            for name, agg in prefix_aggs.items()
        }
        return summaries.withColumns(prefix_cols).drop("_group")
