import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from lapforge.catalog import QUERIES
from lapforge.operators import temporal
from lapforge.plans.timing.exports import summarize_stored_sessions
from lapforge.plans.timing.telemetry import samples_to_laps
from lapforge.sources import session_store
from lapforge.sources.session_store import LAYOUTS, SessionStore
from lapforge.sources.tables import read_table
from tests.sessions import make_lap, make_weather_reading, sample, make_stint
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    collect_sorted_rows,
    settings,
    get_reference_sql,
    table,
)


@pytest.fixture(scope="module")
def sample_store(spark, data_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store"))
    with patch.object(temporal, "MAX_CELL_ROWS", 50):
        SessionStore(spark, store_dir, 4).load(
            1, **{name: read_table(spark, data_dir, name) for name in LAYOUTS}
        )
    return store_dir


def get_plan_nodes_between_scan_and_join(df: DataFrame) -> list[str]:
    """Return the plan nodes from the lap join down to the samples scan on its left side, inclusive."""
    lines = get_final_plan(df).splitlines()
    [scan_index] = [
        i
        for i, line in enumerate(lines)
        if re.search("FileScan .*session_time_us", line)
    ]
    return lines[
        max(i for i in range(scan_index) if "SortMergeJoin" in lines[i]) : scan_index
        + 1
    ]


def get_file_mtimes(directory: Path, pattern: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in directory.glob(f"*/{pattern}/*.parquet")
    }


@pytest.mark.parametrize(
    "name",
    [
        "session_scan",
        "samples_to_laps",
        "telemetry_lap_join",
        "session_features",
        "lap_distance",
    ],
)
def test_queries_on_store_match_reference_sql(spark, data_dir, sample_store, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_store), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize("name", ["samples_to_laps", "telemetry_stats"])
def test_only_bucketed_samples_join_laps_without_shuffle(
    spark, data_dir, sample_store, name
):
    def has_exchange(input_dir: str) -> bool:
        return any(
            "Exchange" in node
            for node in get_plan_nodes_between_scan_and_join(
                QUERIES[name](spark, input_dir)
            )
        )

    assert has_exchange(data_dir)
    assert not has_exchange(sample_store)


def test_session_selection_is_pushed_down_as_partition_filters(spark, sample_store):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = (
            QUERIES["session_scan"](spark, sample_store)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^]]*season#\d+ >= 2018[^]]*session_type", plan
            )
        )
        == 3
    )


def test_skewed_car_minute_is_distributed_across_buckets(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path), 8)
    samples_df = table(
        spark, "car_samples", [sample(120 + i / 100) for i in range(4000)]
    )
    with patch.object(temporal, "MAX_CELL_ROWS", 100):
        store.load(1, car_samples=samples_df)
    laps_df = table(
        spark,
        "session_laps",
        [
            make_lap(1, 0, 130),
            make_lap(2, 130, 10**6),
            make_lap(1, 0, 200, driver_number="8"),
        ],
    )
    joined_df = samples_to_laps(store.read("car_samples"), laps_df)
    assert_rows(joined_df.groupBy("row_id").count(), [(1, 1001), (2, 3000)])
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1200
    )


def test_writes_one_file_per_bucket_and_partition_with_more_tasks_than_buckets(
    spark, tmp_path
):
    samples = [
        sample(60 * minute, season=season)
        for season in range(2020, 2025)
        for minute in range(64)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        SessionStore(spark, str(tmp_path), 2).load(
            1, car_samples=table(spark, "car_samples", samples)
        )
    task_ids = [file.name.split("-")[1] for file in get_file_mtimes(tmp_path, "*/*")]
    assert len(task_ids) == 5 * 2
    assert len(set(task_ids)) > 2


def test_load_overwrites_only_affected_partitions_and_reads_prune_others(
    spark, tmp_path
):
    store_dir = tmp_path / "it's a [store] 100%"

    def load_sessions(
        load_number: int, lap_count: int, *sessions: tuple[int, str]
    ) -> None:
        keys = [
            {"season": season, "session_type": session_type}
            for season, session_type in sessions
        ]
        SessionStore(spark, str(store_dir)).load(
            load_number,
            session_laps=table(
                spark,
                "session_laps",
                [row for key in keys for row in make_stint(lap_count, **key)],
            ),
            car_samples=table(
                spark,
                "car_samples",
                [sample(200, 10 * load_number, **key) for key in keys],
            ),
            weather_readings=table(
                spark,
                "weather_readings",
                [make_weather_reading(0, **key) for key in keys if load_number == 1],
            ),
        )

    load_sessions(1, 1, (2022, "Q"), (2023, "q"), (2023, ""), (2023, "Q"))
    unaffected_mtimes = get_file_mtimes(store_dir, "season=2022/*") | get_file_mtimes(
        store_dir, "*/session_type=q"
    )
    for _ in range(2):
        load_sessions(2, 2, (2023, "Q"))
    assert (
        get_file_mtimes(store_dir, "season=2022/*")
        | get_file_mtimes(store_dir, "*/session_type=q")
        == unaffected_mtimes
        != {}
    )

    # Drop this session's catalog entries: a new process must be able to open the store without them.
    for catalog_table in spark.catalog.listTables(pattern="lapforge_samples_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    store = SessionStore(spark, str(store_dir))
    first_load = [
        (season, session_type, 1, 1, 1, 1, 1, 10.0)
        for season, session_type in [(2022, "Q"), (2023, "q"), (2023, "")]
    ]
    assert_rows(
        summarize_stored_sessions(store).drop("round"),
        [*first_load, (2023, "Q", 2, 2, 1, 1, 2, 20.0)],
    )
    # Corrupt the unaffected partitions so the read fails unless they are pruned.
    for file in unaffected_mtimes:
        file.write_text("spoiled")
    filtered_dfs = (
        store.read(name).filter("season = 2023 AND session_type = 'Q'")
        for name in list(LAYOUTS)[1:]
    )
    assert [len(df.collect()) for df in filtered_dfs] == [2, 1, 1]


def test_failed_load_leaves_store_unchanged(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path), 2)
    samples_df = table(spark, "car_samples", [sample(1), sample(2, 7)])
    store.load(1, car_samples=samples_df)
    failing_df = samples_df.withColumn(
        "x", expr("if(speed = 7, raise_error('stopped by the test'), x)")
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        store.load(2, car_samples=failing_df)
    assert collect_sorted_rows(store.read("car_samples"), "load_no") == [(1,), (1,)]


def test_store_persists_bucket_count_and_rejects_directory_with_plain_tables(
    spark, sample_store, tmp_path
):
    assert SessionStore(spark, sample_store).buckets == 4
    with pytest.raises(ValueError, match="has 4 buckets"):
        SessionStore(spark, sample_store, 5)
    (tmp_path / "car_samples.parquet").mkdir()
    with pytest.raises(FileExistsError, match="car_samples"):
        SessionStore(spark, str(tmp_path))


def test_large_initial_load_scales_bucket_count_above_default_parallelism(
    spark, tmp_path
):
    num_buckets = 3 * spark.sparkContext.defaultParallelism
    samples_df = table(
        spark,
        "car_samples",
        [sample(150, driver_number=str(car)) for car in range(20 * num_buckets)],
    )
    with patch.object(session_store, "SAMPLES_PER_BUCKET", 20):
        SessionStore(spark, str(tmp_path)).load(1, car_samples=samples_df)
    store = SessionStore(spark, str(tmp_path))
    store.load(2, session_laps=table(spark, "session_laps", make_stint(1)))
    assert store.buckets == num_buckets
    assert_rows(
        summarize_stored_sessions(store).select("sample_rows", "paired_rows"),
        [(20 * num_buckets, 1)],
    )
