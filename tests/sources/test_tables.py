import pytest

from lapforge.sources.csv_files import write_csv
from lapforge.sources.tables import read_table, save_unless_empty, write_parquet
from tests.sessions import sample
from tests.support import read_csv_rows, collect_sorted_rows, settings, table


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_parquet(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_partitioned_table_missing_optional_columns_is_read_with_declared_schema(
    spark, tmp_path
):
    samples_df = table(spark, "car_samples", [sample(1, float("nan"))])
    samples_df.drop("x", "y", "z").write.partitionBy("season", "round").parquet(
        f"{tmp_path}/car_samples.parquet"
    )
    stored_df = read_table(spark, str(tmp_path), "car_samples")
    assert stored_df.dtypes == samples_df.dtypes
    assert collect_sorted_rows(stored_df, "season", "speed", "x") == [
        (2023, None, None)
    ]


def test_empty_table_writes_no_files_and_overwrite_preserves_row_order(spark, tmp_path):
    path = tmp_path / "a [new] table"
    assert save_unless_empty(spark.range(0), str(path), write_csv) == 0
    assert not list(tmp_path.iterdir())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for row_count in (300, 2000):
            descending_df = spark.range(row_count).orderBy("id", ascending=False)
            assert save_unless_empty(descending_df, str(path), write_csv) == row_count
            assert [int(row["id"]) for row in read_csv_rows(path)] == list(
                reversed(range(row_count))
            )
    assert sorted(tmp_path.iterdir()) == [tmp_path / "_replaced", path]
