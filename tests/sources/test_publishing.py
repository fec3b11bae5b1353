from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from lapforge.plans.feed.ingest import ingest_feed
from lapforge.runtime import run_concurrently
from lapforge.sources import publishing
from lapforge.sources.csv_files import find_csv, read_csv, write_csv
from lapforge.sources.publishing import list_previous_versions, published_together
from lapforge.sources.tables import read_saved_table, write_parquet
from tests.pages import make_page, result
from tests.support import collect_sorted_rows, table


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_failed_overwrite_leaves_files_unchanged(spark, tmp_path, write):
    write(spark.range(2), f"{tmp_path}/table")
    before = read_file_contents(tmp_path)
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('stopped by the test'), id) AS id"
    )
    with pytest.raises(PySparkException, match="stopped by the test"):
        write(failing_df, f"{tmp_path}/table")
    assert read_file_contents(tmp_path) == before


def test_overwrite_runs_single_spark_job(spark, tmp_path):
    write_parquet(spark.range(2), f"{tmp_path}/table")
    spark.sparkContext.setJobGroup("replacement", "")
    try:
        assert (
            write_parquet(spark.range(5), f"{tmp_path}/table", unless_empty=True) == 5
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("replacement")) == 1


def test_table_can_be_overwritten_from_itself_and_retains_previous_versions(
    spark, tmp_path
):
    path = f"{tmp_path}/a [table] 100%"
    write_parquet(spark.range(1), path)
    for _ in range(2):
        write_parquet(read_saved_table(spark, path).selectExpr("id + 1 AS id"), path)
    versions = [*list_previous_versions(spark, path), path]
    assert [
        collect_sorted_rows(read_saved_table(spark, version)) for version in versions
    ] == [[(0,)], [(1,)], [(2,)]]


@pytest.mark.parametrize(("renames_done", "rows"), [(0, 2), (1, 2), (2, 3)])
def test_complete_version_is_readable_after_failure_at_any_rename(
    spark, tmp_path, renames_done, rows
):
    path = f"{tmp_path}/table"
    original_rename = publishing._rename
    calls = []

    def rename_or_fail(*args):
        calls.append(args)
        if len(calls) > renames_done:
            raise OSError("stopped by the test")
        original_rename(*args)

    write_csv(spark.range(2), path)
    with patch.object(publishing, "_rename", rename_or_fail), pytest.raises(
        OSError, match="stopped"
    ):
        write_csv(spark.range(3), path)
    assert (
        read_csv(spark, find_csv(spark, str(tmp_path), "table"), "id bigint").count()
        == rows
    )
    write_csv(spark.range(0), path, unless_empty=True)
    assert read_csv(spark, path, "id bigint").count() == rows


def test_tables_published_together_appear_only_when_all_are_written(spark, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("one", "two", "left alone")]

    def get_row_counts() -> list[int]:
        return [read_saved_table(spark, path).count() for path in paths]

    run_concurrently(spark, lambda path: write_parquet(spark.range(1), path), paths)
    with published_together(spark):
        with published_together(spark):
            assert run_concurrently(
                spark, lambda path: write_parquet(spark.range(2), path), paths[:2]
            ) == [2, 2]
        write_parquet(spark.range(0), paths[2], unless_empty=True)
        assert get_row_counts() == [1, 1, 1]
    assert get_row_counts() == [2, 2, 1]
    assert not list(tmp_path.glob("_staging*"))


def test_ingestion_failure_on_last_table_leaves_all_tables_unchanged(spark, tmp_path):
    write_csv(spark.range(2), f"{tmp_path}/Results")
    (tmp_path / "skipped_requests").mkdir()
    (tmp_path / "skipped_requests" / "notes.txt").write_text("in the way")
    before = read_file_contents(tmp_path)
    with pytest.raises(FileExistsError, match="notes.txt"):
        ingest_feed(
            table(spark, "feed_pages", [make_page("results", [result("ana")])]),
            str(tmp_path),
        )
    assert read_file_contents(tmp_path) == before
