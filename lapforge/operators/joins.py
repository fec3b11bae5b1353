"""Equi-joins that handle skewed keys and large inputs on both sides."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, greatest, lit

from lapforge.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_LISTED_KEYS = 10_000

_BYTES_PER_FIELD = 12
_MAX_ALTERNATIVES = 100


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per key, without sending a skewed key to a single task.

    Spark broadcasts the table if it is small. Otherwise its skew join optimisation splits hot keys across tasks, but
    only if the join does not share a shuffle with an upstream or downstream aggregate. An extra join key, a copy that
    is opaque to the optimiser, prevents that sharing. Filters on the original keys can still be pushed down.
    """
    key_copy = greatest(keys[-1], keys[-1])
    return (
        facts.withColumn("_copy", key_copy)
        .join(table.withColumn("_copy", key_copy), [*keys, "_copy"], how)
        .drop("_copy")
    )


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join a dimension table. Fact columns come first, and conflicting names get ``_x`` and ``_y`` suffixes."""
    conflicts = (set(facts.columns) & set(dimension.columns)) - {key}
    facts = facts.withColumnsRenamed({name: f"{name}_x" for name in conflicts})
    dimension = dimension.withColumnsRenamed(
        {name: f"{name}_y" for name in conflicts} | {key: "_dimension_key"}
    )
    return facts.join(dimension, col(key) == col("_dimension_key"), "left").drop(
        "_dimension_key"
    )


def join_with_null_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Skewed keys are split as in ``lookup``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class KeySet:
    """A set of distinct keys with cached statistics, used to filter much larger tables.

    Jobs use it to read only the rows relevant to a selection or batch. It pushes down a range filter per key column
    and, for up to ``MAX_LISTED_KEYS`` values, an ``IN`` filter on the first one or two integer columns, such as season
    and round. The keys are broadcast if their estimated size allows; otherwise it falls back to a shuffle join.
    """

    def __init__(self, keys: DataFrame):
        self._source = keys
        self._names = keys.columns
        self._few = _collect_if_small(keys)
        self._many = materialize(keys.distinct()) if self._few is None else None
        self._pair = [
            name for name, data_type in keys.dtypes if data_type in ("int", "bigint")
        ][:2]
        self._listing = None
        if self._pair:
            int_keys = (
                _collect_if_small(self._many.select(self._pair))
                if self._few is None
                else self._few.select(self._pair)
            )
            self._listing = _listing(int_keys)

    def is_empty(self) -> bool:
        """Return whether there are no keys."""
        return self._few is not None and not len(self._few)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows that match one of the keys, using null-safe equality."""
        if self._listing:
            df = df.filter(self._listing)
            if self._names == self._pair:
                return df
        size_bytes, *ranges = self._measures
        for (name, data_type), bounds in zip(self._keys.dtypes, ranges):
            if bounds:
                df = df.filter(
                    col(name).between(*(lit(bound).cast(data_type) for bound in bounds))
                )
        keys = (
            broadcast(self._keys) if size_bytes <= MAX_BROADCAST_BYTES else self._keys
        )
        # Only columns without nulls have a range. If all have one, a cheaper plain equi-join is enough.
        if all(ranges):
            return lookup(df, keys, self._names, "left_semi").selectExpr(*df.columns)
        return join_with_null_keys(df, keys, self._names, "left_semi")

    @cached_property
    def _keys(self) -> DataFrame:
        if self._few is None:
            return self._many
        return self._source.sparkSession.createDataFrame(self._few, self._source.schema)

    @cached_property
    def _measures(self) -> Row:
        names = self._names
        row_bytes = f"{_BYTES_PER_FIELD * len(names)} + octet_length(concat_ws('', {', '.join(names)}))"
        return self._keys.selectExpr(
            f"coalesce(sum({row_bytes}), 0)",
            *(
                f"if(count({name}) = count(*), array(string(min({name})), string(max({name}))), NULL)"
                for name in names
            ),
        ).first()


def _collect_if_small(df: DataFrame) -> pa.Table | None:
    first_rows = df.distinct().limit(MAX_LISTED_KEYS + 1).toArrow()
    return first_rows if len(first_rows) <= MAX_LISTED_KEYS else None


def _listing(int_keys: pa.Table | None) -> str | None:
    """Build a SQL predicate matching exactly these integers or pairs, or None if they have nulls or it is too long."""
    if int_keys is None or any(column.null_count for column in int_keys.columns):
        return None
    if int_keys.num_columns == 1 and len(int_keys):
        return f"{int_keys.column_names[0]} IN ({', '.join(map(str, sorted(set(int_keys[0].to_pylist()))))})"
    first_col = int_keys.column_names[0]
    second_col = int_keys.column_names[-1]
    groups = defaultdict(set)
    for row in int_keys.to_pylist():
        groups[row[first_col]].add(str(row[second_col]))
    clauses = [
        f"({first_col} = {key} AND {second_col} IN ({', '.join(sorted(values))}))"
        for key, values in groups.items()
    ]
    return (
        " OR ".join(sorted(clauses) or ["false"])
        if len(clauses) <= _MAX_ALTERNATIVES
        else None
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add named group aggregates to each row. Unlike a window, this never moves a whole group into one task."""
    df = materialize(df)
    return lookup(
        df,
        df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in aggregates.items())),
        keys,
    )
