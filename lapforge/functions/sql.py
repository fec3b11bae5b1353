"""DuckDB equivalents of the text parsers, used in the reference SQL that tests compare job output against."""

_SPACE = r"[ \t\n\v\f\r]*"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def number(text: str) -> str:
    """Return SQL that parses decimal text as a finite double."""
    value = f"TRY_CAST({trim_whitespace(text)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({trim_whitespace(text)}, '{_DECIMAL}') AND isfinite({value}) THEN {value} END)"


def parse_integer(text: str, max_digits: int = 9, data_type: str = "INTEGER") -> str:
    """Return SQL that parses digit-only text as an integer of at most ``max_digits`` digits."""
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,{max_digits}}}') THEN TRY_CAST({text} AS {data_type}) END)"


def date(text: str) -> str:
    """Return SQL that parses the text as a ``yyyy-MM-dd`` date."""
    return f"""(CASE WHEN regexp_full_match({trim_whitespace(text)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {trim_whitespace(text)} >= '0001' THEN TRY_CAST({trim_whitespace(text)} AS DATE) END)"""


def seconds(text: str) -> str:
    """Return SQL that parses the text as a duration in seconds."""
    duration_text = rf"regexp_replace({trim_whitespace(text)}, '^\+', '')"
    hours, minutes, secs = (
        f"""TRY_CAST({trim_whitespace(f"string_split({duration_text}, ':')[{index}]")} AS DOUBLE)"""
        for index in (-3, -2, -1)
    )
    value = f"coalesce({hours}, 0) * 3600 + coalesce({minutes}, 0) * 60 + {secs}"
    pattern = f"({_SPACE}[+-]?[0-9]+{_SPACE}:){{0,2}}{_SPACE}{_DECIMAL}"
    return f"(CASE WHEN regexp_full_match({duration_text}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def replace_nan_with_null(table: str, *columns: str) -> str:
    """Return a subquery over the table that replaces NaN with null in the given columns.

    NaN is detected by casting to a string, because DuckDB may optimize away ``isnan`` when file statistics are finite.
    """
    replacements = ", ".join(
        f"if(contains({name}::VARCHAR, 'nan'), NULL, {name}) AS {name}"
        for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"
