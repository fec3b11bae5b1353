"""Detect faults in chat transcripts and repair their structure with minimum-cost edits.

A repaired conversation is either empty or an optional system turn followed by complete user/assistant exchanges.

Rows are parsed in blocks of bounded size. A conversation that fits in one block is grouped with a single shuffle and
repaired in place. For longer conversations, faults are detected on row digests and each block is parsed from every
possible initial stack top. The minimum-cost path through the blocks is then selected using only their costs, so a
conversation of any length can be distributed across all tasks.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    rpad,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lapforge.llm.frames import column, prepare_workers, with_fields
from lapforge.llm.role_grammar import (
    FORCED_DELETE,
    START,
    STACK_TOPS,
    EditCosts,
    Repair,
    cheapest_ending,
    cheapest_repairs,
)
from lapforge.operators.joins import join_with_null_keys
from lapforge.operators.ordered import OrderedScan, preceding_last, row_number
from lapforge.runtime import materialize

BLOCK_ROWS = 512
BLOCK_BYTES = 256 * 1024
FAULTS = ["blank", "duplicate", "truncated", "illegal"]

_WHITE_SPACE = " \t\n\v\f\r"
_TURN_KEY = ["conv_id", "turn", "role"]
_OPTIONS_SCHEMA = "options array<struct<entry: int, exit: int, cost: bigint, size: bigint>>, audits array<string>"
_PATH_SCHEMA = "route array<struct<choice: int, cost: bigint, ending: string, turns_before: bigint, turns_in_all: bigint>>"
_EDITS_SCHEMA = "edits array<struct<edit: string, row: int>>"
_EDITS_TYPE = pa.list_(pa.struct({"edit": pa.string(), "row": pa.int32()}))
_DIGESTS_PER_BATCH = 4096


class RepairedConversations(NamedTuple):
    """The results of ``repair_conversations``."""

    report: DataFrame
    """One row per ``conv_id`` with its turn ``gaps``, ``FAULTS`` counts, and repair ``cost`` and ``audit``."""
    turns: DataFrame
    """One row per repaired turn: ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``source_turn``."""
    stretches: DataFrame
    """Arrays of consecutive repaired ``turns`` per ``conv_id``; ``is_whole`` marks a complete conversation."""


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> RepairedConversations:
    """Repair each conversation, recording the edits in its audit as K (keep), R (re-role), D (delete) or I (insert).

    Only a row's first matching fault is counted: *blank*, *duplicate* (same role and text as an earlier row) or
    *truncated* (not ending in ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted. Roles are identified
    by their first letter. Role transitions other than system to user, user to assistant and assistant to user are
    *illegal*.

    Rows are ordered by turn (nulls first), role and text. Cost ties go to the lexicographically smallest audit.
    A null role or text is treated as empty, rows with a null id form one conversation, and repeated rows are duplicates.
    Other columns are ignored, and empty input produces empty results. ``block_rows`` does not affect the results.
    """
    rows = conversations.select(
        column(id_col).alias("conv_id"),
        column(turn_col).cast("long").alias("turn"),
        coalesce(column(role_col).cast("string"), lit("")).alias("role"),
        coalesce(column(text_col).cast("string"), lit("")).alias("text"),
    )
    is_long = (count("*") > block_rows) | (
        F.sum(octet_length("role") + octet_length("text")) > BLOCK_BYTES
    )
    long_conv_ids = materialize(
        rows.groupBy("conv_id")
        .agg(is_long.alias("is_long"))
        .where("is_long")
        .select("conv_id")
    )
    report, segments = _repair_single_block(
        join_with_null_keys(rows, long_conv_ids, ["conv_id"], "left_anti"), costs
    )
    if not long_conv_ids.isEmpty():
        long_rows = join_with_null_keys(rows, long_conv_ids, ["conv_id"], "left_semi")
        long_report, long_segments = _repair_multi_block(long_rows, costs, block_rows)
        report = report.unionByName(long_report)
        segments = segments.unionByName(long_segments)
    return RepairedConversations(
        report, segments.select("conv_id", inline("turns")), segments
    )


def compute_transcript_digests(segments: DataFrame) -> DataFrame:
    """Return the ``sha256`` of the ``role:text`` lines for each ``conv_id`` that has repaired turns.

    SHA-256 cannot be merged from partial results, so long conversations are streamed in turn order, batch by batch.
    """
    transcript = array_join(
        expr("transform(turns, own -> concat(own.role, ':', own.text))"), "\n"
    )
    short_digests = segments.where("is_whole AND size(turns) > 0").select(
        "conv_id", sha2(transcript, 256).alias("sha256")
    )
    return short_digests.union(
        _compute_streaming_digests(
            segments.where("NOT is_whole").select("conv_id", inline("turns"))
        )
    )


def _compute_streaming_digests(turns: DataFrame) -> DataFrame:
    prepare_workers(turns.sparkSession)
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    lines = lines.select(
        "conv_id",
        expr("binary(concat(if(turn = 0, '', '\\n'), role, ':', text)) AS line"),
    )
    schema = lines.select("conv_id", lit(None).cast("string").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        for conv_id, group in groupby(pairs, itemgetter(0)):
            digest = hashlib.sha256()
            for _, line in group:
                digest.update(line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    return lines.mapInArrow(hash_partition, schema)


def _repair_single_block(
    rows: DataFrame, costs: EditCosts
) -> tuple[DataFrame, DataFrame]:
    """Return the report and turn segments for single-block conversations. Only their tokens leave the JVM."""

    def encode_row(row: Column, index: Column) -> Column:
        is_duplicate = exists(
            F.slice("rows", 1, index),
            lambda prev: (prev.text == row.text) & (prev.role == row.role),
        )
        last_char = _last_character(row.text)
        return when(
            last_char != "",
            when(is_duplicate, FORCED_DELETE).otherwise(
                _encode_token(row.role, last_char)
            ),
        )

    def build_turn(edit: Column, index: Column) -> Column:
        source = get("rows", edit.row)
        return _build_repaired_turn(
            index.cast("long"),
            size("edits"),
            edit.edit,
            source.turn,
            source.role,
            source.text,
        )

    grouped = rows.groupBy("conv_id").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("rows")
    )
    grouped = grouped.withColumn("tokens", transform("rows", encode_row))
    result_schema = f"cost bigint, audit string, {_EDITS_SCHEMA}"
    tokens = array_join("tokens", "", FORCED_DELETE)
    parsed = with_fields(
        grouped, partial(_parse_single_block, costs), result_schema, tokens
    )
    role_symbols = array_join(transform("rows.role", _encode_role), "")
    fault_counts = {
        "blank": size("rows") - length(array_join("tokens", "")),
        "duplicate": regexp_count(array_join("tokens", ""), lit(FORCED_DELETE)),
        "truncated": regexp_count(array_join("tokens", ""), lit("[A-Z]")),
        "illegal": size("rows") - 1 - regexp_count(role_symbols, lit("(?=su|ua|au).")),
    }
    num_distinct_turns = size(array_distinct(array_compact("rows.turn")))
    repaired = materialize(
        parsed.select(
            "conv_id",
            _count_missing_turns(
                array_min("rows.turn"), array_max("rows.turn"), num_distinct_turns
            ),
            *(fault_counts[name].cast("long").alias(name) for name in FAULTS),
            *("cost", "audit"),
            transform("edits", build_turn).alias("turns"),
        )
    )
    return repaired.drop("turns"), repaired.select(
        "conv_id", "turns", lit(True).alias("is_whole")
    )


def _parse_single_block(costs: EditCosts, tokens: pa.Array) -> list[pa.Array]:
    """Return each conversation's cost, audit and retained edits. Identical token sequences are parsed only once."""
    encoded = tokens.dictionary_encode()
    repairs = (
        min(
            repair.then(cheapest_ending(top, costs))
            for top, repair in cheapest_repairs(START, sequence, costs).items()
        )
        for sequence in encoded.dictionary.to_pylist()
    )
    repair_costs, audits = map(pa.array, zip(*repairs))
    [edits] = _get_retained_edits(audits, encoded.dictionary)
    return [
        values.take(encoded.indices)
        for values in (repair_costs, audits, pa.array(edits, _EDITS_TYPE))
    ]


def _repair_multi_block(
    rows: DataFrame, costs: EditCosts, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the report and turn segments for conversations of any length."""
    content = concat(to_json(struct("conv_id", "role")), "text")
    rows = rows.withColumn("digest", unhex(substring(sha2(content, 256), 1, 32)))
    blocks = _group_into_blocks(_with_faults(_deduplicate_rows(rows)), block_rows)
    parse = partial(_parse_blocks, costs)
    parsed = materialize(
        with_fields(
            blocks, parse, _OPTIONS_SCHEMA, array_join("rows.tokens", ""), col("block")
        )
    )
    repaired = materialize(_apply_min_cost_path(parsed, costs))
    return _build_repair_report(repaired), _build_repaired_turns(repaired, rows)


def _last_character(text: Column) -> Column:
    return substring(rtrim(text, lit(_WHITE_SPACE)), -1, 1)


def _encode_role(role: Column) -> Column:
    initial = left(role, lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("o")


def _encode_token(role: Column, last_char: Column) -> Column:
    return when(last_char.isin(*".!?"), _encode_role(role)).otherwise(
        translate(_encode_role(role), "suao", "SUAO")
    )


def _count_missing_turns(
    first_turn: Column, last_turn: Column, num_distinct_turns: Column
) -> Column:
    num_missing = (
        last_turn.cast("decimal(20, 0)") - first_turn + 1 - num_distinct_turns
    ).try_cast("long")
    return when(num_distinct_turns == 0, 0).otherwise(num_missing).alias("gaps")


def _build_repaired_turn(
    turn: Column,
    num_turns: Column,
    edit: Column,
    source_turn: Column,
    role: Column,
    text: Column,
) -> Column:
    expected_role = when((num_turns - turn) % 2 == 1, "assistant").otherwise("user")
    return struct(
        turn.alias("turn"),
        when(edit == "K", role).otherwise(expected_role).alias("role"),
        coalesce(text, lit("")).alias("text"),
        edit.alias("edit"),
        when(edit != "I", source_turn).alias("source_turn"),
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their ``copies`` count. Text is kept, as ``tie``, only where needed as a sort tiebreaker."""
    is_tied = F.min(xxhash64("text")) != F.max(xxhash64("text"))
    tied_keys = materialize(
        rows.groupBy(*_TURN_KEY).agg(is_tied.alias("is_tied")).where("is_tied")
    )
    last_char = _last_character(col("text")).alias("last_character")
    return materialize(
        join_with_null_keys(rows, tied_keys, _TURN_KEY, "left")
        .groupBy(
            *_TURN_KEY, "digest", expr("if(is_tied, text, NULL) AS tie"), last_char
        )
        .agg(count("*").alias("copies"))
    )


def _with_faults(distinct_rows: DataFrame) -> DataFrame:
    """Add each row's position (``place``), plus the ``FAULTS`` counts and parser ``tokens`` for all its copies."""
    occurrences = distinct_rows.groupBy("digest").agg(
        count("*").alias("sights"), F.min(struct("turn")).alias("first")
    )
    joined = distinct_rows.join(occurrences.where("sights > 1"), "digest", "left")
    ordered = OrderedScan.fit(
        distinct_rows, ["conv_id"], ["turn", "role", "tie"]
    ).apply(
        joined.withColumn("initial", left("role", lit(1))),
        place=row_number(),
        previous=preceding_last(struct("turn", "initial")),
    )
    is_blank = col("last_character") == ""
    initial = col("initial")
    can_keep = ~is_blank & expr("first IS NULL OR first.turn <=> turn")
    is_truncated = can_keep & ~col("last_character").isin(*".!?")
    token = when(can_keep, _encode_token(initial, col("last_character"))).otherwise(
        FORCED_DELETE
    )
    is_illegal_transition = ~concat("previous.initial", "initial").isin(
        "su", "ua", "au"
    )
    return ordered.withColumns(
        {
            "blank": when(is_blank, col("copies")).otherwise(0),
            "duplicate": when(is_blank, 0).otherwise(
                col("copies") - can_keep.cast("long")
            ),
            "truncated": is_truncated.cast("long"),
            "illegal": col("copies") - when(is_illegal_transition, 0).otherwise(1),
            "tokens": rpad(token, col("copies").cast("int"), lit(FORCED_DELETE)),
        }
    )


def _group_into_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    row = struct("place", "tokens", struct("digest", "turn").alias("source"))
    return rows.groupBy("conv_id", expr(f"(place - 1) div {block_rows} AS block")).agg(
        sort_array(collect_list(row)).alias("rows"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        expr(
            "count_if(turn IS NOT NULL AND turn IS DISTINCT FROM previous.turn) AS new_turns"
        ),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
    )


def _parse_blocks(
    costs: EditCosts, tokens: pa.Array, numbers: pa.Array
) -> tuple[list, list]:
    """Return each block's minimum-cost repair for every pair of entry and exit stack tops, sorted by audit."""
    options, audits = [], []
    for block_tokens, block_number in zip(tokens.to_pylist(), numbers.to_pylist()):
        candidates = sorted(
            (audit, (entry_top, exit_top, cost, len(audit) - audit.count("D")))
            for entry_top in (STACK_TOPS if block_number else [START])
            for exit_top, (cost, audit) in cheapest_repairs(
                entry_top, block_tokens, costs
            ).items()
        )
        audits.append([audit for audit, _ in candidates])
        options.append([option for _, option in candidates])
    return options, audits


def _find_min_cost_path(blocks: list[list[dict]], costs: EditCosts) -> list[tuple]:
    """Select one option per block to minimize the total cost.

    No option's audit is a prefix of another's, so taking the first option on a tie gives the smallest overall audit.
    """
    remaining_costs = [{top: cheapest_ending(top, costs).cost for top in STACK_TOPS}]

    def find_best_option(
        options: list[dict], top: int, exit_costs: dict[int, int]
    ) -> tuple[int, int]:
        candidates = (
            (index, option)
            for index, option in enumerate(options)
            if option["entry"] == top
        )
        return min(
            (option["cost"] + exit_costs[option["exit"]], index)
            for index, option in candidates
        )

    for options in blocks[:0:-1]:
        remaining_costs.append(
            {
                top: find_best_option(options, top, remaining_costs[-1])[0]
                for top in STACK_TOPS
            }
        )
    path, sizes, top = [], [], START
    for options in blocks:
        _, choice = find_best_option(options, top, remaining_costs.pop())
        top = options[choice]["exit"]
        ending = Repair() if remaining_costs else cheapest_ending(top, costs)
        path.append((choice, options[choice]["cost"] + ending.cost, ending.audit))
        sizes.append(options[choice]["size"] + len(ending.audit))
    *offsets, num_turns = accumulate(sizes, initial=0)
    return [(*step, offset, num_turns) for step, offset in zip(path, offsets)]


def _apply_min_cost_path(parsed: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each block's ``cost`` and ``audit`` from its conversation's minimum-cost path."""

    def find_paths(conversations: pa.Array) -> list[list]:
        return [
            [_find_min_cost_path(blocks, costs) for blocks in conversations.to_pylist()]
        ]

    conv_options = parsed.groupBy("conv_id").agg(
        sort_array(collect_list(struct("block", "options"))).alias("blocks")
    )
    paths = with_fields(conv_options, find_paths, _PATH_SCHEMA, col("blocks.options"))
    paths = paths.selectExpr("conv_id", "posexplode(route) AS (block, leg)").select(
        "conv_id", "block", "leg.*"
    )
    joined = join_with_null_keys(parsed, paths, ["conv_id", "block"], "inner")
    return joined.withColumn("audit", expr("audits[choice] || ending")).drop(
        "options", "audits", "choice", "ending"
    )


def _build_repair_report(repaired: DataFrame) -> DataFrame:
    return repaired.groupBy("conv_id").agg(
        _count_missing_turns(
            F.min("first_turn"), F.max("last_turn"), F.sum("new_turns")
        ),
        *(F.sum(name).alias(name) for name in [*FAULTS, "cost"]),
        array_join(
            sort_array(collect_list(struct("block", "audit")))["audit"], ""
        ).alias("audit"),
    )


def _get_retained_edits(audits: pa.Array, tokens: pa.Array) -> list[list]:
    """Return each block's non-delete edits with their source row index, or ``None`` for insertions."""
    retained_edits = []
    for audit, block_tokens in zip(audits.to_pylist(), tokens.to_pylist()):
        row_indices = (
            index for index, row_tokens in enumerate(block_tokens) for _ in row_tokens
        )
        edits = ((edit, None if edit == "I" else next(row_indices)) for edit in audit)
        retained_edits.append([(edit, index) for edit, index in edits if edit != "D"])
    return [retained_edits]


def _build_repaired_turns(repaired: DataFrame, rows: DataFrame) -> DataFrame:
    blocks = with_fields(
        repaired, _get_retained_edits, _EDITS_SCHEMA, col("audit"), col("rows.tokens")
    )
    # Inserted turns have no source row. Give them a join key that matches nothing, salted per block to avoid skew.
    turns = blocks.selectExpr(
        "conv_id",
        "turns_in_all",
        """inline(transform(edits, (own, place) -> struct(
            turns_before + place AS turn,
            own.edit,
            coalesce(rows[own.row].source, struct(binary(NULL) AS digest, xxhash64(conv_id, block) AS turn)) AS source
        )))""",
    )
    texts = rows.select(
        struct("digest", "turn").alias("source"), "role", "text"
    ).dropDuplicates(["source"])
    turn = _build_repaired_turn(
        *map(col, ["turn", "turns_in_all", "edit", "source.turn", "role", "text"])
    )
    turns_with_text = turns.join(texts, "source", "left")
    return turns_with_text.select(
        "conv_id", array(turn).alias("turns"), lit(False).alias("is_whole")
    )
