from datetime import timedelta

import pytest
from pyspark.sql.functions import count

from lapforge.operators import columns
from lapforge.operators.dedup import keep_first, keep_last
from tests.support import assert_rows, make_df

NAN = float("nan")


def test_flattening_applies_naming_rules_and_preserves_arrays(spark):
    nested_df = make_df(
        spark,
        """Driver struct<driverId: string>, Location struct<`lat.deg`: string>, Constructors array<string>,
           FastestLap struct<Time: struct<time: string>, AverageSpeed: struct<speed: string>>""",
        [({"driverId": "ana"}, None, ["a", "b"], {"Time": {"time": "1:20"}})],
    )
    flat_df = columns.normalize_names(columns.flatten_structs(nested_df))
    assert flat_df.first().asDict() == {
        "driver_driverId": "ana",
        "Location_lat_deg": None,
        "Constructors": ["a", "b"],
        "FastestLap_time_time": "1:20",
        "FastestLap_avgSpeed_speed": None,
    }


def test_flattening_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="time_millis"):
        columns.flatten_structs(
            make_df(spark, "Time struct<millis: string>, time_millis string", [])
        )


def test_select_existing_skips_missing_columns_and_preserves_requested_order(spark):
    assert columns.select_existing(
        make_df(spark, "a int, b int, c int", []), ["c", "x", "a"]
    ).columns == ["c", "a"]


def test_stack_tables_unions_by_name_and_keeps_duplicates(spark):
    upper_df = make_df(spark, "a int, b string", [(1, "x"), (1, "x")])
    lower_df = make_df(spark, "c int, a int", [(3, 2)])
    assert_rows(
        columns.stack_tables({"upper": upper_df, "lower": lower_df}),
        [("upper", 1, "x", None), ("upper", 1, "x", None), ("lower", 2, None, 3)],
    )


def test_nan_counts_as_missing(spark):
    df = make_df(
        spark,
        "n int, d double, s string",
        [(None, NAN, None), (1, None, "x"), (2, 2.5, "")],
    )
    assert_rows(
        columns.nan_to_null(df), [(None, None, None), (1, None, "x"), (2, 2.5, "")]
    )
    assert_rows(
        columns.fill_with_zero(df), [(0, 0.0, "0"), (1, 0.0, "x"), (2, 2.5, "")]
    )


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    df = make_df(
        spark,
        "id int, key string, a string, b string",
        [
            (2, "k", "late", None),
            (1, "k", None, "early"),
            (3, None, "x", "x"),
            (4, None, "y", "y"),
        ],
    )
    assert_rows(
        keep_first(df, ["key"], ["id"]), [(1, "k", None, "early"), (3, None, "x", "x")]
    )
    assert_rows(
        keep_last(df, ["key"], ["id"], copies=count("*")),
        [(2, "k", "late", None, 2), (4, None, "y", "y", 2)],
    )


def test_converts_all_duration_types_to_seconds(spark):
    # The unparseable string is synthetic test data.
    rows = [
        (89_374_000, timedelta(seconds=89.374), "0 days 00:01:29.374000"),
        (-1, timedelta(days=1), "-1 days +23:59:59"),
        (None, None, "NaT"),
    ]
    durations_df = make_df(
        spark, "micros bigint, span interval day to second, text string", rows
    )
    result_df = columns.convert_durations_to_seconds(
        durations_df, {"micros": "a", "span": "b", "text": "c", "absent": "d"}
    )
    assert result_df.columns == ["a", "b", "c"]
    assert_rows(
        result_df,
        [(89.374, 89.374, 89.374), (-1e-6, 86_400.0, -1.0), (None, None, None)],
    )
