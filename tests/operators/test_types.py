from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.types import DataType

from lapforge.operators.columns import union_by_name
from lapforge.operators.types import common_type
from lapforge.sources.tables import read_saved_table, union_saved_tables, write_parquet
from tests.support import assert_rows, make_df


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        ("void; int", "int"),
        ("tinyint; bigint; int", "bigint"),
        ("int; float", "double"),
        ("int; double; string", "string"),
        ("bigint; decimal(5, 2)", "decimal(21,2)"),
        ("bigint; decimal(38, 30)", "string"),
        ("boolean; int", "string"),
        ("date; timestamp_ntz", "timestamp_ntz"),
        ("date; timestamp_ntz; timestamp", "string"),
        ("interval day; interval second", "interval day to second"),
        ("array<int>; array<string>", "array<string>"),
        ("array<int>; int", "string"),
        ("map<bigint, int>; map<double, bigint>", "map<string,bigint>"),
        ("struct<a: int>; struct<a: date>", "struct<a:string>"),
    ],
)
def test_common_type_is_order_independent(spark, types, expected):
    parsed = [DataType.fromDDL(ddl) for ddl in types.split(";")]
    assert {common_type(order).simpleString() for order in permutations(parsed)} == {
        expected
    }


def test_union_by_name_preserves_values_in_any_order(spark):
    dfs = [
        make_df(
            spark,
            "pos int, key bigint, day date, fee int",
            [(1, 2**63 - 1, date(1950, 5, 13), 3)],
        ),
        make_df(
            spark,
            "POS double, day timestamp_ntz",
            [(2.5, datetime(2024, 3, 10, 2, 30))],
        ),
        make_df(
            spark,
            "pos string, key string, fee decimal(3, 2)",
            [("R", "01", Decimal("0.25"))],
        ),
    ]
    for order in permutations(dfs):
        assert_rows(
            union_by_name(order).select("pos", "key", "day", "fee"),
            [
                ("1", "9223372036854775807", datetime(1950, 5, 13), Decimal("3.00")),
                ("2.5", None, datetime(2024, 3, 10, 2, 30), None),
                ("R", "01", None, Decimal("0.25")),
            ],
        )


def test_union_by_name_widens_nested_types_or_falls_back_to_json(spark):
    old_schema = (
        "laps array<struct<pos: int, n: int>>, extra array<int>, tags map<int, int>"
    )
    new_schema = "laps array<struct<time: string, pos: string>>, extra string, tags map<string, double>"
    union_df = union_by_name(
        [
            make_df(spark, old_schema, [([(1, 2), None], [7], {1: 2})]),
            make_df(spark, new_schema, [([("1:30", "R")], "x", None)]),
        ]
    )
    assert_rows(
        union_df.selectExpr("to_json(laps)", "extra", "to_json(tags)"),
        [
            ('[{"pos":"1","n":2},null]', "[7]", '{"1":2.0}'),
            ('[{"pos":"R","time":"1:30"}]', "x", None),
        ],
    )


def test_saved_union_can_be_extended_with_new_tables(spark, tmp_path):
    union_path = f"{tmp_path}/whole"
    for name, df in {
        "old": make_df(spark, "pos int", [(1,)]),
        "new": make_df(spark, "pos string", [("R",)]),
    }.items():
        write_parquet(df, f"{tmp_path}/{name}")
    union_saved_tables(spark, {"old": f"{tmp_path}/old"}, union_path)
    assert (
        union_saved_tables(
            spark, {"so far": union_path, "new": f"{tmp_path}/new"}, union_path
        )
        == 2
    )
    assert_rows(read_saved_table(spark, union_path), [("old", "1"), ("new", "R")])
