"""Upsert a new batch of feed pages into the stored results and drivers.

``merge_action`` records the merge outcome for each row. Upserts are idempotent: a batch is identified by a
fingerprint of its pages and applied once. Only the rows that it changes are merged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from lapforge.keys import ENTRY, RACE_GROUP, with_round_group
from lapforge.operators.columns import stack_tables
from lapforge.operators.dedup import keep_first, keep_last
from lapforge.operators.joins import KeySet
from lapforge.plans.feed.tables import ordered_feed_table, race_calendar
from lapforge.runtime import materialize
from lapforge.sources.feed import (
    FETCH_ORDER,
    RECORD_ORDER,
    REQUEST_KEY,
    get_current_pages,
)
from lapforge.sources.partitioned import (
    LOAD_COLUMN,
    MergedTable,
    apply_once,
    compute_content_fingerprint,
)
from lapforge.sources.tables import write_parquet

INITIAL_ROWS = "initial-rows"

_KEPT = "kept"


def upsert_calendar(pages: DataFrame, path: str, load: int) -> DataFrame:
    """Upsert a batch's calendar pages into the table at ``path`` and return the full race calendar.

    This lets later batches look up race names and dates without including the calendar again.
    """
    calendar_pages = get_current_pages(pages, ["calendar"])
    keep_latest = partial(
        keep_last, keys=REQUEST_KEY, order=[*FETCH_ORDER, LOAD_COLUMN]
    )
    table = MergedTable(
        pages.sparkSession, path, calendar_pages.schema.toDDL(), ["season"], keep_latest
    )
    table.merge(calendar_pages, load)
    return materialize(race_calendar(table.read()))


def upsert_results(stored: DataFrame, pages: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the results in ``pages`` into the ``result_store`` table and return its rows.

    The first call initializes the table from ``stored``. Rows are deduplicated by race and driver, keeping the first,
    and an incoming row overwrites every column of its match. This merge's null-key rows are written to ``null_keys``.
    """
    has_key = expr(" AND ".join(f"{key} IS NOT NULL" for key in ENTRY))
    initial_df = keep_first(stored.filter(has_key), ENTRY, ["row_id"]).drop("row_id")
    table = _open(
        with_round_group(initial_df), f"{output_dir}/result_store", ENTRY, RACE_GROUP
    )

    def merge_batch(load: int) -> None:
        calendar = upsert_calendar(pages, f"{output_dir}/calendar_pages", load)
        incoming = ordered_feed_table(
            get_current_pages(pages, ["results"]), "results", calendar
        )
        incoming = materialize(incoming.selectExpr(*initial_df.columns, *RECORD_ORDER))
        deduplicated_df = with_round_group(
            keep_first(incoming.filter(has_key), ENTRY, RECORD_ORDER)
        )
        _merge(table, deduplicated_df, ENTRY, load, lit("replaced"))
        combined_df = stack_tables({"stored": stored, "incoming": incoming}, "side")
        write_parquet(combined_df.filter(~has_key), f"{output_dir}/null_keys")

    apply_once(
        pages.sparkSession,
        _deliveries_path(table),
        compute_content_fingerprint(pages),
        merge_batch,
    )
    return table.read().select(*initial_df.columns, "merge_action")


def upsert_drivers(stored: DataFrame, pages: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the drivers in ``pages`` into the ``driver_store`` table and return its rows.

    The first call initializes the table from ``stored``. Rows are deduplicated by driver, keeping the last.
    Drivers are never deleted.
    """
    keys = ["driverid"]
    incoming = ordered_feed_table(
        get_current_pages(pages, ["drivers"]), "drivers"
    ).filter("driverid IS NOT NULL")
    table = _open(
        keep_last(stored, keys, ["driver_key"]).drop("driver_key"),
        f"{output_dir}/driver_store",
        keys,
        [],
    )
    deduplicated_df = keep_last(incoming, keys, ["source_order", "page_id"])
    merge_batch = partial(
        _merge,
        table,
        deduplicated_df,
        keys,
        when_matched=expr("if(is_equal, 'unchanged', 'updated')"),
    )
    apply_once(
        pages.sparkSession,
        _deliveries_path(table),
        compute_content_fingerprint(pages),
        merge_batch,
    )
    return table.read()


def _open(
    initial_df: DataFrame, path: str, keys: list[str], partition_by: list[str]
) -> MergedTable:
    df = initial_df.withColumn("merge_action", lit(_KEPT))
    spark = initial_df.sparkSession
    table = MergedTable(
        spark,
        path,
        df.schema.toDDL(),
        partition_by,
        partial(keep_last, keys=keys, order=[LOAD_COLUMN]),
    )
    apply_once(spark, _deliveries_path(table), INITIAL_ROWS, partial(table.merge, df))
    return table


def _deliveries_path(table: MergedTable) -> str:
    return f"{table.path}_deliveries"


def _merge(
    table: MergedTable,
    incoming: DataFrame,
    keys: list[str],
    load: int,
    when_matched: Column,
) -> None:
    """Upsert ``incoming``. ``when_matched`` sets ``merge_action`` for matched keys and may reference ``is_equal``."""
    previous_loads = table.loads.read().filter(col(LOAD_COLUMN) < load)
    if table.partition_by:
        previous_loads = KeySet(incoming.select(*table.partition_by)).narrow(
            previous_loads
        )
    values = expr(
        f"struct({', '.join(name for name in table.schema.names if name != 'merge_action')})"
    )
    existing_df = table.combine(previous_loads).select(
        *keys, values.alias("stored_values"), "merge_action"
    )
    joined_df = incoming.join(existing_df, keys, "left").withColumn(
        "is_equal", col("stored_values").eqNullSafe(values)
    )
    changes = joined_df.filter(~col("is_equal") | (col("merge_action") == _KEPT))
    action = when(col("merge_action").isNull(), "inserted").otherwise(when_matched)
    table.merge(changes.withColumn("merge_action", action), load)
