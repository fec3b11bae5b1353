"""Compare every query that has a SQL equivalent against DuckDB on sample, dirty and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lapforge.catalog import QUERIES
from tests.odd_tables import write_empty_tables, write_dirty_tables
from tests.support import assert_matches_sql, collect_sorted_rows, get_reference_sql

# These queries have no unique correct result or no SQL equivalent. They are tested elsewhere for accuracy or
# against an iterative reference implementation. Here we only check that the named column holds finite numbers.
QUERIES_WITHOUT_SQL = {
    "approx_describe_telemetry": "q50",
    "approx_distinct_telemetry": "reading_count",
    "driver_elo": "rating_after",
    "driving_style_clusters": "cluster_no",
    "fastest_lap_model": "probability",
    "finish_position_model": "predicted_pos",
    "lap_time_model": "predicted_s",
    "podium_model": "probability",
    "upcoming_race_forecast": "probability",
}


def check(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    if name in QUERIES_WITHOUT_SQL:
        assert all(
            abs(value) < float("inf")
            for (value,) in collect_sorted_rows(result_df, QUERIES_WITHOUT_SQL[name])
        )
    else:
        assert_matches_sql(result_df, get_reference_sql(name), folder)


@pytest.fixture(scope="module")
def checks(
    request, spark, data_dir, small_data_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a single small query leaves most cores idle."""
    data_dirs = {
        "sample": data_dir,
        "odd": write_dirty_tables(small_data_dir, tmp_path_factory.mktemp("odd")),
        "empty": write_empty_tables(small_data_dir, tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], data_dirs[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query(checks, tables, name):
    checks[name, tables].result()
