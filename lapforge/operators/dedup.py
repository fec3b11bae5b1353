"""Deduplicate by key, keeping one complete row per key.

Both operators use aggregation, so rows are partially aggregated before the shuffle and heavily duplicated keys
do not cause skew. Null is treated as a regular key value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

from lapforge.operators.columns import quoted


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the first row per key by ``order``, appending the ``extras`` aggregated over all rows for that key."""
    return _deduplicate(df, keys, order, min_by, extras)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the last row per key by ``order``, appending the ``extras`` aggregated over all rows for that key."""
    return _deduplicate(df, keys, order, max_by, extras)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column | str], Column],
    extras: dict[str, Column],
) -> DataFrame:
    columns = [name for name in df.columns if name not in extras]
    values = F.expr(
        f"struct({', '.join(quoted(name) for name in columns if name not in keys)})"
    )
    selected_row = agg_func(values, order[0] if len(order) == 1 else struct(*order))
    grouped = df.groupBy(*keys).agg(
        selected_row.alias("_kept"),
        *(expr.alias(name) for name, expr in extras.items()),
    )
    return grouped.selectExpr(
        *(
            quoted(name) if name in keys else f"_kept.{quoted(name)}"
            for name in columns
        ),
        *extras,
    )
