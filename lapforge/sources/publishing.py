"""Replace a saved table without losing the previous version to a failure or interruption.

The new table is written once, to a hidden staging directory next to the target. After the write completes, the two
are swapped by renaming, which is atomic on HDFS and local disks but a copy on object stores. The previous version is
never deleted: it is archived in the sibling directory ``_replaced/<name>/``, and retention is up to the table's owner.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lapforge.paths import exists, find_paths, resolve_hadoop_path

_WRITTEN_BY_SPARK = re.compile(
    r"part-\d.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|\w+=.*"
)

# Maps each staging directory of the active published_together block to its target path (None until it is publishable).
_staged_paths: ContextVar[dict[str, str | None] | None] = ContextVar(
    "staged", default=None
)


def publish(
    df: DataFrame,
    path: str,
    write: Callable[[DataFrame, str], None],
    unless_empty: bool = False,
) -> int:
    """Publish ``df`` to ``path`` as an all-or-nothing write and return the row count.

    ``write`` writes to a new staging directory, so ``df`` may itself be read from ``path``. Raises an error if ``path``
    contains anything other than previous Spark output, so a mistyped path cannot replace unrelated files. With
    ``unless_empty``, an empty DataFrame leaves ``path`` unchanged. Each table supports one writer at a time.
    """
    spark = df.sparkSession
    _restore_or_archive_backup(spark, path)
    _require_spark_output(spark, path)
    staging = _get_sibling_path(spark, path, f"_staging-{uuid.uuid4().hex}-")
    observation = Observation()
    with published_together(spark):
        staged = _staged_paths.get()
        staged[staging] = None
        write(df.observe(observation, count("*").alias("rows")), staging)
        if observation.get["rows"] or not unless_empty:
            staged[staging] = path
    return observation.get["rows"]


@contextmanager
def published_together(spark: SparkSession) -> Iterator[None]:
    """Defer committing the tables published in this block until it exits without an error.

    A job that fails on its last table leaves all tables unchanged and consistent with each other. Only an interruption
    during the final renames can leave a mix of complete tables from two runs. Inside the block, each path still holds
    its previous version. Nested blocks commit with the outermost block.
    """
    if _staged_paths.get() is not None:
        yield
        return
    token = _staged_paths.set(staged := {})
    try:
        yield
        for staging, path in staged.items():
            if path:
                _promote_staging(spark, staging, path)
    finally:
        _staged_paths.reset(token)
        for staging in staged:
            file_system, hadoop_path = resolve_hadoop_path(spark, staging)
            file_system.delete(hadoop_path, True)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its backup path if an in-progress or interrupted swap has left ``path`` missing."""
    backup_path = _get_backup_path(spark, path)
    return (
        backup_path if not exists(spark, path) and exists(spark, backup_path) else path
    )


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """List the directories of the archived versions of the table at ``path``, oldest first."""
    return find_paths(spark, _get_sibling_path(spark, path, "_replaced/"), "until-*")


def _promote_staging(spark: SparkSession, staging: str, path: str) -> None:
    try:
        if exists(spark, path):
            _rename(spark, path, _get_backup_path(spark, path))
        _rename(spark, staging, path)
    finally:
        _restore_or_archive_backup(spark, path)


def _restore_or_archive_backup(spark: SparkSession, path: str) -> None:
    """Restore any backup if ``path`` is missing; otherwise archive it as a previous version."""
    backup_path = _get_backup_path(spark, path)
    if exists(spark, backup_path):
        archive_path = f"{_get_sibling_path(spark, path, '_replaced/')}/until-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        _rename(spark, backup_path, archive_path if exists(spark, path) else path)


def _require_spark_output(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    ):
        if not _WRITTEN_BY_SPARK.fullmatch(name := status.getPath().getName()):
            raise FileExistsError(f"{path} is not an earlier output: it holds {name}")


def _get_backup_path(spark: SparkSession, path: str) -> str:
    return f"{_get_sibling_path(spark, path, '_replaced/')}/outgoing"


def _get_sibling_path(spark: SparkSession, path: str, prefix: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    return f"{hadoop_path.getParent().toString().rstrip('/')}/{prefix}{hadoop_path.getName()}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(resolve_hadoop_path(spark, source)[1], target_path)
    ):
        raise OSError(f"{source} could not be renamed to {target}")
