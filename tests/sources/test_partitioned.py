from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lapforge.operators.dedup import keep_last
from lapforge.sources.partitioned import (
    LOAD_COLUMN,
    MergedTable,
    PartitionedTable,
    apply_once,
    compute_content_fingerprint,
)
from tests.support import assert_rows, make_df

SCHEMA = "season int, key int, value string"


@pytest.fixture(params=[["season"], []])
def merged(request, spark, tmp_path) -> MergedTable:
    deduplicate = partial(keep_last, keys=["season", "key"], order=[LOAD_COLUMN])
    table = MergedTable(
        spark, str(tmp_path / "a [table] {1}"), SCHEMA, request.param, deduplicate
    )
    table.merge(
        make_df(
            spark,
            SCHEMA,
            [(1, 1, "old"), (2, 1, "old"), (2, 2, "old"), (None, 1, "old")],
        ),
        0,
    )
    return table


def test_missing_table_reads_as_empty_and_overwrite_replaces_only_affected_partitions(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["season"])
    assert table.read().dtypes == [
        ("season", "int"),
        ("key", "int"),
        ("value", "string"),
    ]
    for rows in ([], [(1, 1, "a"), (2, 1, "a"), (2, 2, "a")], [(2, 3, "b")], []):
        table.overwrite(make_df(spark, SCHEMA, rows))
    assert_rows(table.read(), [(1, 1, "a"), (2, 3, "b")])
    assert_rows(spark.read.parquet(table.path), [(1, "a", 1), (3, "b", 2)])


def test_merge_upserts_whole_rows_and_replaying_older_load_is_noop(spark, merged):
    merged.merge(make_df(spark, SCHEMA, [(2, 1, "between")]), 1)
    merged.merge(make_df(spark, SCHEMA, [(2, 1, None), (None, 1, "new")]), 2)
    merged.merge(make_df(spark, SCHEMA, [(2, 1, "between")]), 1)
    merged.merge(make_df(spark, SCHEMA, []), 3)
    assert_rows(
        merged.read(), [(1, 1, "old"), (2, 1, None), (2, 2, "old"), (None, 1, "new")]
    )


def test_failed_merge_leaves_table_unchanged_and_retry_repairs_corrupt_partition(
    spark, merged
):
    failing_df = spark.range(8).selectExpr(
        "2 AS season", "int(id) AS key", "if(id = 7, raise_error('stop'), '') AS value"
    )
    with pytest.raises(PySparkException):
        merged.merge(failing_df, 1)
    assert_rows(merged.read().select("value").distinct(), [("old",)])
    # Corrupt the partition to simulate a crash during its overwrite.
    for file in Path(merged.path).glob("season=2/*.parquet"):
        file.write_text("spoiled")
    merged.merge(make_df(spark, SCHEMA, [(2, 1, "new")]), 1)
    assert_rows(
        merged.read(), [(1, 1, "old"), (2, 1, "new"), (2, 2, "old"), (None, 1, "old")]
    )


def test_apply_once_is_idempotent_and_retry_reuses_load_number(spark, tmp_path):
    load_numbers = []

    def fail_load(load_number: int) -> None:
        raise RuntimeError(f"stopped at {load_number}")

    with pytest.raises(RuntimeError, match="stopped at 0"):
        apply_once(spark, str(tmp_path), "first", fail_load)
    for label in ("second", "first", "second", "first", "third"):
        apply_once(spark, str(tmp_path), label, load_numbers.append)
    assert load_numbers == [1, 0, 2]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint(*rows: tuple) -> str:
        return compute_content_fingerprint(make_df(spark, "a int, b int", rows))

    assert fingerprint((1, None), (2, 2)) == fingerprint((2, 2), (1, None))
    assert (
        len(
            {
                fingerprint(),
                fingerprint((1, None)),
                fingerprint((None, 1)),
                fingerprint((1, None), (1, None)),
            }
        )
        == 4
    )
