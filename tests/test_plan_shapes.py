"""Check that jobs on the largest tables have scalable physical plans."""

import re

import pytest

from lapforge.catalog import QUERIES
from lapforge.plans.results.training import read_inputs, training_table
from lapforge.plans.timing.exports import telemetry_table
from lapforge.plans.timing.features import read_session_features
from lapforge.sources.tables import read_tables
from tests.support import settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
NON_SCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition"
)

UNSAVED_PLANS = {
    "training_table": lambda spark, data_dir: training_table(
        read_inputs(spark, data_dir)
    ),
    "session_features": read_session_features,
    "telemetry_export": lambda spark, data_dir: telemetry_table(
        *read_tables(spark, data_dir, "event_schedule", "session_laps", "car_samples")
    ),
}


def get_physical_plan(spark, data_dir: str, name: str) -> str:
    with settings(spark, LARGE_TABLE_CONF):
        return (
            (QUERIES | UNSAVED_PLANS)[name](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize(
    "name",
    [
        *UNSAVED_PLANS,
        "braking_zones",
        "constructor_value_counts",
        "cumulative_points",
        "feed_results",
        "lap_telemetry_stats",
        "points_density",
        "sample_weather_asof",
        "sort_nulls_last",
        "telemetry_coverage",
        "telemetry_lap_join",
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition(
    spark, data_dir, name
):
    assert not NON_SCALABLE_PLAN_PATTERN.search(
        get_physical_plan(spark, data_dir, name)
    )


def test_session_features_push_down_filters_and_prune_columns(spark, data_dir):
    [scan] = [
        line
        for line in get_physical_plan(spark, data_dir, "session_features").splitlines()
        if "car_samples" in line
    ]
    assert "GreaterThanOrEqual(season,2018)" in scan
    assert "In(session_type, [FP2,FP3,Q])" in scan
    assert scan.endswith(
        "session_time_us:bigint,speed:double,throttle:double,brake:boolean>"
    )


def test_feed_table_pushes_down_dataset_filter(spark, data_dir):
    scans = [
        line
        for line in get_physical_plan(spark, data_dir, "feed_results").splitlines()
        if "FileScan" in line
    ]
    assert sorted(
        re.search(r"EqualTo\(dataset,(\w+)\)", scan)[1] for scan in scans
    ) == ["calendar", "results"]


def test_training_table_does_not_force_broadcast(spark, data_dir):
    assert "Broadcast" not in get_physical_plan(spark, data_dir, "training_table")


@pytest.mark.parametrize(
    ("name", "table"),
    [("session_scan", "car_samples"), ("feed_results", "dataset,results")],
)
def test_race_filter_is_pushed_down_to_scan(spark, data_dir, name, table):
    with settings(spark, LARGE_TABLE_CONF):
        race_df = QUERIES[name](spark, data_dir).filter("season = 2023 AND round = 1")
        plan = race_df._jdf.queryExecution().executedPlan().toString()
    [scan] = [
        line for line in plan.splitlines() if "FileScan" in line and table in line
    ]
    assert "EqualTo(season,2023)" in scan
    assert ", EqualTo(round,1)" in scan


@pytest.mark.parametrize("name", ["braking_zones", "telemetry_coverage"])
def test_hot_key_rescan_pushes_down_driver_number_filter(spark, data_dir, name):
    scans = [
        line
        for line in get_physical_plan(spark, data_dir, name).splitlines()
        if "car_samples" in line
    ]
    hot_key_filter = re.compile(
        r"EqualTo\(driver_number,98\)|In\(driver_number, \[[^]]*98"
    )
    assert sorted(bool(hot_key_filter.search(scan)) for scan in scans) == [False, True]


def test_race_facts_do_not_rescan_feed_pages(spark, data_dir):
    assert "feed_pages" not in get_physical_plan(spark, data_dir, "race_facts_unnest")
