"""Tests for the query plan that incrementally refreshes the seasons in an incoming batch."""

from unittest.mock import patch

from lapforge.plans.results.queries import training_table_refresh
from lapforge.sources.partitioned import PartitionedTable
from tests.pages import make_page, result
from tests.support import assert_rows, write_tables


def test_incremental_refresh_has_no_dynamic_pruning_subqueries(spark, tmp_path):
    entries = [
        {"season": season, "round": 1, "driver_driverid": "ana"}
        for season in (2023, 2024)
    ]
    existing_tables = dict.fromkeys(
        ["race_results", "qualifying_results", "driver_standings"], entries
    )
    input_dir = write_tables(
        tmp_path / "in",
        feed_pages=[make_page("results", [result("ana")], season=2024)],
        **existing_tables,
    )
    original_overwrite = PartitionedTable.overwrite
    plans = []

    def capture_plan(table, df, **constants):
        if table.path.endswith("training_table"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_overwrite(table, df, **constants)

    with patch.object(PartitionedTable, "overwrite", capture_plan):
        refreshed_df = training_table_refresh(spark, input_dir, f"{tmp_path}/out")
    assert_rows(
        refreshed_df.select("season", "merge_action"),
        [(2023, "kept"), (2024, "replaced")],
    )
    assert [plan.count("dynamicpruning") for plan in plans] == [0, 0]
