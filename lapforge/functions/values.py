"""Helpers for numeric and time column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_part, lit, make_dt_interval, when

MICROS_PER_SECOND = 1_000_000


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to fractional seconds."""
    return as_column(micros) / MICROS_PER_SECOND


def truncate_to_minute(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute. Unlike ``date_trunc``, this never converts via the session time zone."""
    timestamp = as_column(timestamp)
    return timestamp - make_dt_interval(secs=date_part(lit("SECOND"), timestamp))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def zero_if_tiny(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace near-zero floating-point noise with 0, as its sign would otherwise depend on summation order."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
