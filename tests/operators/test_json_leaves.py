"""Test JSON flattening against a recursive reference implementation, using synthetic records."""

import json
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from lapforge.operators.columns import NAME_RULES
from lapforge.operators.json_leaves import (
    OTHER_LEAVES,
    unpivot_leaves,
    parse_documents,
    pivot_leaves,
    with_leaves,
)
from lapforge.runtime import materialize
from lapforge.sources.tables import read_saved_table, write_parquet
from tests.support import assert_rows, make_df, collect_sorted_rows

KEYS = [
    "a",
    "A",
    "b",
    "a.b",
    "a_b",
    "",
    "Time",
    "time",
    "id",
    "leaves",
    'it\'s "x" `y`',
    "$[0]?",
    "é 車",
]
VALUES = [
    None,
    "",
    "x",
    '{"a":1}',
    "[1]",
    "null",
    'say "-1"\\',
    "é\n😀",
    True,
    7,
    -2.5,
    [],
    [1, "2", {"k": None}],
    {},
]


def extract_leaves(spark, json_strings: list[str]) -> DataFrame:
    parsed_df = parse_documents(
        make_df(spark, "id int, record string", enumerate(json_strings)), "record"
    )
    return with_leaves(parsed_df, "record", NAME_RULES)


def iter_leaves(record: dict, prefix: str = "") -> Iterator[tuple[str, str, bool]]:
    for key, value in record.items():
        if isinstance(value, dict):
            yield from iter_leaves(value, f"{prefix}{key}.")
        elif value is not None:
            text = (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
            yield prefix + key, text, isinstance(value, list)


def reference_leaves(record: dict) -> list[tuple]:
    leaves_by_name = {}
    for name, *value in sorted(iter_leaves(record)):
        for old, new in NAME_RULES:
            name = name.replace(old, new)
        leaves_by_name.setdefault(name, (name, *value))
    return list(leaves_by_name.values())


def random_record(rng: random.Random, depth: int) -> dict:
    keys = rng.sample(KEYS, rng.randint(0, 5))
    return {
        key: (
            random_record(rng, depth - 1)
            if rng.random() < depth / 4
            else rng.choice(VALUES)
        )
        for key in keys
    }


@pytest.mark.parametrize("max_columns", [2000, 6])
def test_leaves_round_trip_through_wide_parquet_table(spark, tmp_path, max_columns):
    rng = random.Random(1)
    nested_record = {"end": 1.5, "list": [2]}
    for _ in range(12):
        nested_record = {"in": nested_record}
    records = [nested_record, *(random_record(rng, 1) for _ in range(150))]
    json_strings = [json.dumps(record, indent=1) for record in records]
    wide_df = pivot_leaves(extract_leaves(spark, json_strings), max_columns=max_columns)
    assert (
        (OTHER_LEAVES in wide_df.columns)
        == (len(wide_df.columns) == 8)
        == (max_columns == 6)
    )
    write_parquet(wide_df, f"{tmp_path}/wide")
    unpivoted_df = unpivot_leaves(
        read_saved_table(spark, f"{tmp_path}/wide")
    ).selectExpr("id", "inline(leaves)")
    assert_rows(
        unpivoted_df,
        [
            (key, *leaf)
            for key, record in enumerate(records)
            for leaf in reference_leaves(record)
        ],
    )


def test_preserves_numeric_literals_and_keeps_last_value_for_duplicate_keys(spark):
    text = '{"a": 1.50, "b": 1E3, "c": -0, "d": 123456789012345678901234567890123456789012, "e": "x", "e": [0.10]}'
    leaves_df = extract_leaves(spark, [text, "7", "[{}]", "null", "{}", '{"cut'])
    assert collect_sorted_rows(
        leaves_df.selectExpr("leaves.text").filter("id = 0")
    ) == [
        (["1.50", "1E3", "-0", "123456789012345678901234567890123456789012", "[0.10]"],)
    ]
    assert (
        collect_sorted_rows(leaves_df.selectExpr("size(leaves)").filter("id > 0"))
        == [(0,)] * 5
    )


def test_pivot_puts_declared_columns_first_and_resolves_name_collisions(spark):
    json_strings = [
        '{"z": {"y": "1"}, "ID": "2", "Z_Y": "3"}',
        '{"m": []}',
        '{"m": ""}',
    ]
    wide_df = pivot_leaves(extract_leaves(spark, json_strings), ["z_y", "k"])
    assert wide_df.columns == ["id", "z_y", "k", "ID~2", "Z_Y~2", "m"]
    assert collect_sorted_rows(materialize(wide_df)) == [
        (0, "1", None, "2", "3", None),
        (1, None, None, None, None, {"text": "[]", "is_list": True}),
        (2, None, None, None, None, {"text": "", "is_list": False}),
    ]
