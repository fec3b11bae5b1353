from pathlib import Path
from unittest.mock import Mock
from zipfile import ZipFile

import pytest

from lapforge.paths import exists
from lapforge.runtime import (
    IterationCheckpointer,
    create_literal_df,
    materialize,
    new_folder,
    run_concurrently,
    scratch_space,
    get_checkpoint_dir,
    ship_package,
)
from tests.support import assert_rows, settings


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_new_folder_returns_unique_paths_under_checkpoint_dir(spark):
    paths = {new_folder(spark, "job") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_scratch_space_deletes_only_dirs_created_in_its_scope(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            existing_df = materialize(spark.range(2))
            existing_paths = list(tmp_path.iterdir())
            with scratch_space(spark):
                assert run_concurrently(
                    spark,
                    lambda num_rows: materialize(spark.range(num_rows)).count(),
                    [3],
                ) == [3]
    assert list(tmp_path.iterdir()) == existing_paths != []
    assert existing_df.count() == 2


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert checkpoint_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_literal_df_has_declared_schema(spark):
    df = create_literal_df(spark, "name string, size bigint", [("a", 1), (None, 2**40)])
    assert df.dtypes == [("name", "string"), ("size", "bigint")]
    assert_rows(df, [("a", 1), (None, 2**40)])


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_checkpointer_retains_only_latest_checkpoint_even_in_scratch_space(spark):
    checkpointer = IterationCheckpointer()
    state_df = spark.range(3)
    checkpoint_files = []
    for _ in range(3):
        with scratch_space(spark):
            state_df = checkpointer.advance(
                materialize(state_df.selectExpr("id + 1 AS id"))
            )
        checkpoint_files.append(state_df.inputFiles()[0])
    assert [exists(spark, path) for path in checkpoint_files] == [False, False, True]
    assert_rows(state_df, [(3,), (4,), (5,)])


def test_ship_package_writes_single_archive_to_checkpoint_dir(spark):
    ship_package(spark)
    ship_package(spark)
    [archive] = Path(get_checkpoint_dir(spark)).glob("lapforge-*.zip")
    assert "lapforge/operators/fields.py" in ZipFile(archive).namelist()
