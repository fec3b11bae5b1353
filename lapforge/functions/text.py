"""Parse numbers, dates and durations from manually entered text. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    element_at,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from lapforge.functions.values import as_column

# Spark's casts also accept "7d", "inf" and "2024-3", so validate against these patterns first.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMBER = rf"\A\s*{_DECIMAL}\s*\z"
_DURATION = rf"\A\s*+\+?((?:\s*[+-]?[0-9]+\s*:){{0,2}}\s*{_DECIMAL})\s*\z"
_DATE = r"\A\s*((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\s*\z"
_DAYS_PREFIX = r"\A\s*(-?[0-9]+) days?,? "

_MAX_DIGITS_BY_TYPE = {"int": 9, "bigint": 18}


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _null_if_infinite(number: Column) -> Column:
    return nullif(nullif(number, lit(float("inf"))), lit(float("-inf")))


def to_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal, with optional sign, fraction, exponent and surrounding whitespace."""
    text = as_column(text)
    return _null_if_infinite(when(text.rlike(_NUMBER), text.try_cast("double")))


def to_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse a string of only ASCII digits as an ``int`` (up to 9 digits) or a ``bigint`` (up to 18)."""
    return _extract_or_null(
        text, rf"\A([0-9]{{1,{_MAX_DIGITS_BY_TYPE[data_type]}}})\z"
    ).cast(data_type)


def to_date(text: Column | str, strict: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd`` date, with optional surrounding whitespace.

    If ``strict``, a value flagged by ``is_invalid_date`` fails the job with an error that includes the value.
    """
    date = _extract_or_null(text, _DATE).try_cast("date")
    if not strict:
        return date
    error_message = concat(lit("Not a date of the form yyyy-MM-dd: '"), text, lit("'"))
    return coalesce(date, when(~is_blank(text), raise_error(error_message)))


def is_invalid_date(text: Column | str) -> Column:
    """Return true for an unparseable date. Null, empty and whitespace-only values count as missing, not invalid."""
    return ~is_blank(text) & to_date(text).isNull()


def to_seconds(text: Column | str) -> Column:
    """Parse a duration formatted as ``s``, ``m:s`` or ``h:m:s`` into seconds.

    One leading ``+`` denotes a time gap and is ignored. Hours and minutes are integers. Each component has its own
    sign and no upper bound, so ``1:75`` is 135 and ``-1:30`` is -30.
    """
    parts = split(concat(lit("0:0:"), regexp_extract(text, _DURATION, 1)), ":")
    hours, minutes, seconds = (
        element_at(parts, index).try_cast("double") for index in (-3, -2, -1)
    )
    return _null_if_infinite(hours * 3600 + minutes * 60 + seconds)


def interval_text_to_seconds(text: Column | str) -> Column:
    """Parse a duration with an optional whole-days prefix, such as ``0 days 00:01:29.374``, into seconds."""
    days = coalesce(_extract_or_null(text, _DAYS_PREFIX).cast("double"), lit(0))
    return days * 86_400 + to_seconds(regexp_replace(text, _DAYS_PREFIX, ""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(r"\S")
