from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapforge.operators import joins
from lapforge.operators.temporal import interval_join
from lapforge.runtime import materialize
from tests.support import assert_rows, get_final_plan, make_df, settings

# Lower the thresholds so Spark plans small test tables as if they were large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def hot_facts(spark):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 999) AS key"
    )


@pytest.mark.parametrize("join", [joins.lookup, joins.join_with_null_keys])
def test_join_between_aggregations_splits_skewed_partition(spark, hot_facts, join):
    facts_df = materialize(hot_facts)
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = join(facts_df, facts_df.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
        )


def test_interval_join_splits_skewed_partition(spark, hot_facts):
    intervals_df = (
        hot_facts.select("key")
        .distinct()
        .selectExpr("key", "key AS since", "key + 10 AS until")
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = interval_join(
            hot_facts.withColumn("at", col("key")),
            intervals_df,
            ["key"],
            "at",
            "since",
            "until",
        )
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key", "since").agg(F.max("id"))
        )


def test_join_dimension_suffixes_conflicting_columns_and_keeps_unmatched_rows(spark):
    facts_df = make_df(
        spark, "id int, key int, url string", [(1, 7, "f"), (2, None, "g"), (3, 8, "h")]
    )
    enriched_df = joins.join_dimension(
        facts_df, make_df(spark, "key int, url string", [(7, "d"), (None, "n")]), "key"
    )
    assert enriched_df.columns == ["id", "key", "url_x", "url_y"]
    assert_rows(
        enriched_df, [(1, 7, "f", "d"), (2, None, "g", None), (3, 8, "h", None)]
    )


@pytest.mark.parametrize("wanted", [[0, 2], [1, 3], []])
def test_key_set_filters_to_matching_rows(spark, wanted):
    ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(1, "a", ts), (None, "a", ts), (3, "é", ts), (2, None, None), (1, "é", ts)]
    schema = "number int, name string, at timestamp_ntz"
    keys = joins.KeySet(make_df(spark, schema, [rows[i] for i in wanted] * 2))
    assert keys.is_empty() == (not wanted)
    assert_rows(keys.narrow(make_df(spark, schema, rows)), [rows[i] for i in wanted])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (100, False)])
def test_key_set_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = joins.KeySet(spark.range(0, 100, 2)).narrow(spark.range(1000))
        assert ("BroadcastHashJoin" in get_final_plan(filtered_df)) == is_broadcast
        assert filtered_df.count() == 50


@pytest.mark.parametrize("max_listed", [10, 3, 1])
@pytest.mark.parametrize("columns", [["season", "round"], ["season", "round", "car"]])
def test_key_set_result_is_independent_of_max_listed_keys(
    spark, monkeypatch, max_listed, columns
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", max_listed)
    schema = "season int, round bigint, car string"
    expected = [(2022, 5, "a"), (2022, 5, "b"), (2023, -1, "a"), (2023, 2**40, "a")]
    df = make_df(
        spark, schema, [*expected, (2022, -1, "a"), (2023, 5, "a"), (None, 5, "a")]
    )
    assert_rows(
        joins.KeySet(make_df(spark, schema, expected).select(columns)).narrow(df),
        expected,
    )


@pytest.mark.parametrize("wanted", [[], [7], [-1, 3, 3]])
def test_small_single_column_integer_key_set_uses_filter_instead_of_join(spark, wanted):
    filtered_df = joins.KeySet(make_df(spark, "id bigint", zip(wanted))).narrow(
        spark.range(-5, 9)
    )
    assert "Join" not in get_final_plan(filtered_df)
    assert_rows(filtered_df, set(zip(wanted)))
