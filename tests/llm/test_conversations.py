"""Tests for conversation repair against a brute-force search over edits. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from lapforge.llm.conversations import repair_conversations, compute_transcript_digests
from lapforge.llm.role_grammar import (
    START,
    EditCosts,
    cheapest_ending,
    cheapest_repairs,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_df, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE_SPACE = " \t\n\v\f\r"


def find_min_cost_edits(
    rows: list[tuple[str, str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Search edits of (role, text, defect) rows, ordered by cost then audit string, until the role sequence is valid."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, row_index, turns = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if row_index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        transitions = [
            (costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, defect in rows[row_index : row_index + 1]:
            transitions.append((costs.delete, "D", 1, []))
            if defect not in ("blank", "duplicate"):
                penalty = costs.truncated * (defect == "truncated")
                transitions.append((penalty, "K", 1, [(role, text)]))
                transitions += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, rows_consumed, new_turns in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    row_index + rows_consumed,
                    (*turns, *new_turns),
                ),
            )


def reference_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> dict[int, tuple]:
    """Return (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns) for each conversation."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        classified_rows = []
        for *_, role, text in sorted(conv_rows):
            if not text.strip(WHITE_SPACE):
                defect = "blank"
            elif any(earlier[:2] == (role, text) for earlier in classified_rows):
                defect = "duplicate"
            else:
                defect = "none" if text.strip(WHITE_SPACE)[-1] in ".!?" else "truncated"
            classified_rows.append((role, text, defect))
        turn_numbers = {
            turn for has_turn_number, turn, *_ in conv_rows if has_turn_number
        }
        results[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(
                [defect for *_, defect in classified_rows].count(kind)
                for kind in ("blank", "duplicate", "truncated")
            ),
            sum(
                prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
                for prev, curr in pairwise(classified_rows)
            ),
            *find_min_cost_edits(classified_rows, costs),
        )
    return results


def hash_turns(turns: tuple) -> str:
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()


def random_rows(rng: random.Random, num_conversations: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        "Yes.",
        "Why? \n",
        "Go!",
        "and then",
        "é😀",
        "a.\N{NO-BREAK SPACE}",
        "",
        " \t",
        None,
        "Two\nlines.",
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(num_conversations)]
        for _ in range(rng.randint(1, 7))
    ]


def test_parser_finds_min_cost_repair_for_all_short_sequences():
    costs = EditCosts()
    for tokens in (
        sequence for length in range(5) for sequence in product("suaoAx", repeat=length)
    ):
        rows = [
            (token.lower(), "", {"x": "blank", "A": "truncated"}.get(token, "none"))
            for token in tokens
        ]
        repairs = cheapest_repairs(START, "".join(tokens), costs)
        assert (
            min(
                repair.then(cheapest_ending(state, costs))
                for state, repair in repairs.items()
            )
            == find_min_cost_edits(rows)[:2]
        )


@pytest.mark.parametrize(
    ("block_rows", "costs"),
    [(512, EditCosts()), (2, EditCosts()), (1, EditCosts(5, 1, 3, 2))],
)
def test_malformed_conversation_repair_matches_reference_for_any_block_size(
    spark, block_rows, costs
):
    rows = random_rows(random.Random(block_rows), 150)
    rows += rows[::9]
    expected = reference_repair(rows, costs)
    chats = with_conflicting_columns(
        make_df(spark, SCHEMA, rows).repartition(3),
        "digest place block cost audit edit",
    )
    report, turns, segments = repair_conversations(chats, costs, block_rows=block_rows)
    assert_rows(
        report, [(conv_id, *result[:-1]) for conv_id, result in expected.items()]
    )
    expected_turns = [
        (conv_id, position, *turn)
        for conv_id, result in expected.items()
        for position, turn in enumerate(result[-1])
    ]
    assert_rows(turns.drop("edit", "source_turn"), expected_turns)
    assert_rows(
        compute_transcript_digests(segments),
        [
            (conv_id, hash_turns(result[-1]))
            for conv_id, result in expected.items()
            if result[-1]
        ],
    )


@pytest.mark.parametrize("sentences", [2, 200_000])
def test_repairs_example_with_custom_column_names(spark, sentences):
    long_answer = "So it goes. " * sentences
    rows = [
        ("a", 0, "system", "Be brief."),
        ("a", 1, "user", "Why?"),
        ("a", 1, "user", "Why?"),
        ("a", 2, "user", long_answer),
        ("a", 5, "assistant", " "),
        ("a", 6, "user", "Thanks!"),
    ]
    chats = make_df(spark, "`chat.id` string, step int, who string, body string", rows)
    report, turns, _ = repair_conversations(
        chats, EditCosts(), "chat.id", "step", "who", "body"
    )
    assert collect_sorted_rows(report) == [("a", 2, 1, 1, 0, 2, 10, "KKDIKDR")]
    assert collect_sorted_rows(turns.drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Why?", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", long_answer, "K", 2),
        (4, "assistant", "Thanks!", "R", 6),
    ]


def test_repairs_skewed_conversation_in_blocks(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"Line {turn}.")
        for turn in range(6000)
        if turn != 3001
    ]
    rows += [(1, 6000, "user", "Line 0.")] * 2000 + [(2, 0, "assistant", "Hello.")]
    report, turns, _ = repair_conversations(make_df(spark, SCHEMA, rows).repartition(4))
    expected_audit = "K" * 3001 + "I" + "K" * 2998 + "D" * 2000
    assert_rows(
        report,
        [(1, 1, 0, 2000, 0, 2000, 6002, expected_audit), (2, 0, 0, 0, 0, 0, 2, "IK")],
    )
    assert_rows(
        turns.filter("conv_id = 1").drop("edit", "source_turn"),
        [*rows[:5999], (1, 3001, "assistant", "")],
    )


def test_empty_input_returns_empty_results_and_zero_insert_cost_raises(spark):
    report, turns, segments = repair_conversations(make_df(spark, SCHEMA, []))
    assert (
        collect_sorted_rows(report)
        == collect_sorted_rows(turns)
        == collect_sorted_rows(compute_transcript_digests(segments))
        == []
    )
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
