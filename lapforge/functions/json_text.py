"""Strict validation of JSON strings."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit

from lapforge.functions.values import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated per process, so input cannot collide with it, accidentally or deliberately.
_SENTINEL = f"marker_{uuid.uuid4().hex}"


def is_json_object(text: Column | str) -> Column:
    """Return true if the text is exactly one complete, well-formed JSON object, and false otherwise or for null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is parsed as the
    first element of an array whose second element is a sentinel. The schema ignores all other keys, so only a single
    valid object parses to the same result as ``{}``.
    """
    return _parse_with_sentinel(as_column(text)).eqNullSafe(
        _parse_with_sentinel(lit("{}"))
    )


def _parse_with_sentinel(text: Column) -> Column:
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{_SENTINEL}: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
