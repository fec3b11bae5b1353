from datetime import datetime

from pyspark.sql.functions import col

from lapforge.functions.values import clamp, flag, truncate_to_minute, zero_if_tiny
from tests.support import assert_rows, make_df


def test_truncate_to_minute_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    df = make_df(
        spark,
        "at timestamp_ntz",
        [(dst_gap_timestamp,), (datetime(1969, 12, 31, 23, 59, 1),)],
    )
    assert_rows(
        df.select(truncate_to_minute("at")),
        [(datetime(2024, 3, 10, 2, 30),), (datetime(1969, 12, 31, 23, 59),)],
    )


def test_nulls_propagate_except_in_flag(spark):
    df = make_df(spark, "v double", [(None,), (1e-12,), (5.0,), (-5.0,)])
    value = col("v")
    assert_rows(
        df.select(flag(value > 1), zero_if_tiny(value), clamp(value, -1.0, 1.0)),
        [(0, None, None), (0, 0.0, 1e-12), (1, 5.0, 1.0), (0, -5.0, -1.0)],
    )
