"""Detect which lines of a CSV file are inside a quoted field while reading its splits in parallel.

A line starts outside quotes (state 0) or inside them (state 1), and its text determines the end state for each case.
This state transition takes two bits per line, so a *run* of 64 lines fits in two bitmasks. Only the bitmasks are
shuffled and sorted: first within each split, for both possible start states, and then across splits.

A quote only opens a quoted field at the start of that field. Elsewhere, as in ``5" disk``, it is a literal character.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    last,
    lit,
    octet_length,
    substring_index,
    when,
)

from lapforge.operators.ordered import preceding_frame
from lapforge.runtime import materialize

_QUOTED_TEXT = '"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
_SPLIT_KEY = ["file", "offset"]
_RUN_KEY = [*_SPLIT_KEY, "run"]


def ends_inside_quotes(line: Column, starts_inside: bool = False) -> Column:
    """Return whether the line break after ``line`` is inside a quoted field."""
    normalized_line = concat(lit('"'), line) if starts_inside else line
    # Skip the regex for most lines: a final quote that follows plain text either closes a field or is a literal.
    before_last_quote = substring_index(substring_index(line, '"', -2), '"', 1)
    may_be_open = (before_last_quote == "") | before_last_quote.endswith(",")
    return when(
        line.contains('"'), may_be_open & normalized_line.rlike(_ENDS_INSIDE_QUOTES)
    ).otherwise(starts_inside)


def is_blank_line(line: Column) -> Column:
    """Return whether ``line`` is empty or contains only whitespace."""
    return (line < "!") & ~line.rlike(r"[^\x00-\x20]")


def with_record_boundaries(lines: DataFrame) -> DataFrame:
    """Return each line's ``value``, ``origin`` and ``size`` along with its record boundary columns.

    ``is_whole`` flags single-line records and ``is_heading`` flags header lines. The lines of a multiline record or
    header share a ``file`` and a ``record`` number. All lines are materialized once, since a second scan could split
    the files differently. They are only shuffled if there are many multiline records.
    """
    value = col("value")
    line_attributes = {
        "opens": ends_inside_quotes(value),
        "closes": ~ends_inside_quotes(value, starts_inside=True),
        "is_filled": ~is_blank_line(value),
        "size": octet_length(value),
    }
    lines = materialize(lines.withColumns(line_attributes)).selectExpr(
        "*",
        "origin.file",
        "origin.offset",
        "origin.line div 64 AS run",
        "int(origin.line % 64) AS bit",
    )
    return lines.join(
        materialize(_find_header_or_multiline_runs(lines)), _RUN_KEY, "left"
    ).selectExpr(
        *("value", "origin", "size", "file"),
        "earlier + bit_count(shiftleft(~inside, 63 - bit)) AS record",
        "NOT opens AND getbit(coalesce(inside, 0L), bit) = 0 AS is_whole",
        "offset = 0 AND first_ends IS NOT NULL AND (first_ends & ~shiftleft(-1L, bit)) = 0 AS is_heading",
    )


def _find_header_or_multiline_runs(lines: DataFrame) -> DataFrame:
    """Return the runs that contain a header or part of a multiline record.

    ``inside`` is a bitmask of the lines that start inside quotes, and ``earlier`` counts the records started before
    the run. For runs up to the end of the header, ``first_ends`` is a bitmask of the lines that end a non-blank record.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("run")
    file_window = Window.partitionBy("file").orderBy("offset")
    runs = _with_entry_states(_compute_run_transitions(lines), split_window)
    inside_masks = _map_quote_states(
        lambda state: expr(f"shiftleft(afters[entries[{state}]], 1) | entries[{state}]")
    )
    record_start_counts = _map_quote_states(
        lambda state: expr(f"bit_count(~inside[{state}])")
    )
    runs = runs.withColumn("inside", inside_masks).withColumn(
        "begun", record_start_counts
    )
    record_end_mask = expr("filled & ~afters[entries[0]]")
    records_before_run = _map_quote_states(
        lambda state: _exclusive_prefix_sum(col("begun")[state], split_window)
    )
    first_ends_mask = when(
        (col("offset") == 0)
        & (_exclusive_prefix_sum(record_end_mask != 0, split_window) == 0),
        record_end_mask,
    )
    runs = materialize(
        runs.withColumns({"earlier": records_before_run, "first_ends": first_ends_mask})
    )

    splits = runs.groupBy(*_SPLIT_KEY).agg(
        _map_quote_states(
            lambda state: expr(f"max_by(exits[entries[{state}]], run)")
        ).alias("exits"),
        _map_quote_states(lambda state: F.sum(col("begun")[state])).alias("begun"),
    )
    records_before_split = _exclusive_prefix_sum(
        expr("begun[entries[0]]"), file_window
    ).alias("before_split")
    split_states = _with_entry_states(splits, file_window).select(
        *_SPLIT_KEY, expr("entries[0] AS state"), records_before_split
    )
    return (
        runs.join(split_states, _SPLIT_KEY)
        .filter(
            "inside[state] != 0 OR exits[entries[state]] = 1 OR first_ends IS NOT NULL"
        )
        .selectExpr(
            *_RUN_KEY,
            "inside[state] AS inside",
            "before_split + earlier[state] AS earlier",
            "first_ends",
        )
    )


def _compute_run_transitions(lines: DataFrame) -> DataFrame:
    """Compute each run's bitmask of line end states (``afters``) and its exit state (``exits``) for both start states.

    A line's two bits encode a state transition function. Each step of a parallel prefix scan composes it with the
    transition ``stride`` lines earlier, doubling the number of lines covered. Unused bits leave the state unchanged.
    """
    runs = lines.groupBy(*_RUN_KEY).agg(
        expr("bit_or(shiftleft(bigint(opens), bit)) AS if_outside"),
        expr("~bit_or(shiftleft(bigint(closes), bit)) AS if_inside"),
        expr("bit_or(shiftleft(bigint(is_filled), bit)) AS filled"),
    )
    for stride in (1, 2, 4, 8, 16, 32):
        shifted_masks = {
            "if_outside": f"shiftleft(if_outside, {stride})",
            "if_inside": f"(~shiftleft(~if_inside, {stride}))",
        }
        composed_masks = {
            name: expr(f"({mask} & if_inside) | (~{mask} & if_outside)")
            for name, mask in shifted_masks.items()
        }
        runs = runs.withColumns(composed_masks)
    exit_states = _map_quote_states(
        lambda state: expr(f"int(getbit(afters[{state}], 63))")
    )
    return runs.select(
        *_RUN_KEY, "filled", array("if_outside", "if_inside").alias("afters")
    ).withColumn("exits", exit_states)


def _with_entry_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``entries``: the entry state of each run or split, indexed by the initial state of its window partition.

    ``exits`` holds the exit state for each entry state. A transition preserves the state, toggles it, or resets it to
    a constant, so the entry state is determined by the last reset and the number of toggles since.
    """
    transitions = transitions.withColumn(
        "swaps", _exclusive_prefix_sum(expr("exits[0] > exits[1]"), window)
    )
    last_reset = last(
        expr("if(exits[0] = exits[1], exits[0] + swaps, NULL)"), True
    ).over(preceding_frame(window))
    entry_states = _map_quote_states(
        lambda state: expr(f"int((coalesce(last_set, {state}) + swaps) % 2)")
    )
    return (
        transitions.withColumn("last_set", last_reset)
        .withColumn("entries", entry_states)
        .drop("swaps", "last_set")
    )


def _map_quote_states(func: Callable[[int], Column]) -> Column:
    return array(func(0), func(1))


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value.cast("long")).over(preceding_frame(window)), lit(0))
