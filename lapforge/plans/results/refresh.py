"""Incrementally update the feed tables and the modelling table as new, late and amended rounds arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, expr, lit, struct, to_json
from pyspark.sql.types import StructType

from lapforge.keys import CONSTRUCTOR, ENTRY, RACE
from lapforge.operators.columns import stack_tables, union_by_name
from lapforge.operators.joins import lookup
from lapforge.plans.feed.tables import ordered_feed_table
from lapforge.plans.feed.upserts import INITIAL_ROWS, upsert_calendar
from lapforge.plans.results.end_to_end import FEED_INPUTS
from lapforge.plans.results.training import TrainingInputs, training_table
from lapforge.plans.timing.features import FEATURE_SCHEMA, read_session_features
from lapforge.runtime import materialize, run_concurrently, scratch_space
from lapforge.sources.feed import get_current_pages
from lapforge.sources.partitioned import (
    LOAD_COLUMN,
    MergedTable,
    PartitionedTable,
    apply_once,
    compute_content_fingerprint,
)
from lapforge.sources.schemas import SCHEMAS
from lapforge.sources.tables import read_table

MERGE_KEYS = {
    "race_results": ENTRY,
    "qualifying_results": ENTRY,
    "pit_stops": [*RACE, "driverid"],
    "driver_standings": ENTRY,
    "constructor_standings": [*RACE, CONSTRUCTOR],
}
SUMMARY_COLUMNS = """season round driver_driverid racename constructor_constructorid grid points race_date
    finish_time_s is_classified is_dnf quali_position q3_s pitstop_count pit_duration_total_s first_pit_lap
    driver_points_pre driver_wins_pre driver_rank_pre constructor_points_pre constructor_rank_pre
    fp2_best_lap_s fp3_best_lap_s q_best_lap_s q_mean_throttle
    target_finish_pos target_podium target_fastest_lap merge_action""".split()


class ModellingStore:
    """Storage for the drivers and the season-partitioned per-round tables, pace features and modelling table.

    Interrupted calls are safe to retry. ``row_id`` is an array here: the stored id, or the page offset and the index
    within the page. Rows with a null merge key are quarantined as JSON in ``null_keys``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.tables = {
            name: MergedTable(
                spark,
                f"{folder}/{name}",
                _schema(name),
                ["season"],
                partial(_filter_latest_load, keys),
            )
            for name, keys in MERGE_KEYS.items()
        }
        self.drivers = PartitionedTable(
            spark, f"{folder}/drivers", SCHEMAS["drivers"], []
        )
        self.features = PartitionedTable(
            spark, f"{folder}/session_features", FEATURE_SCHEMA, ["season"]
        )
        quarantine_schema = f"source_table string, row string, {LOAD_COLUMN} int"
        self.null_keys = PartitionedTable(
            spark, f"{folder}/null_keys", quarantine_schema, [LOAD_COLUMN]
        )

    def fill(self, data_dir: str) -> None:
        """Run the initial load from ``data_dir`` and build the full modelling table. No-op if already loaded."""
        with scratch_space(self._spark):
            apply_once(
                self._spark,
                f"{self._folder}/deliveries",
                INITIAL_ROWS,
                partial(self._fill, data_dir),
            )

    def refresh(self, pages: DataFrame) -> None:
        """Upsert a delivery of response pages and rebuild the modelling table for the affected seasons.

        Incoming rows replace all stored rows with the same key. Whole seasons are rebuilt because a late standing also
        affects the next round. No laps or samples are read. Deliveries are identified by a fingerprint of their pages
        and applied once. Race names come from the calendar pages of all deliveries so far.
        """
        with scratch_space(self._spark):
            apply_once(
                self._spark,
                f"{self._folder}/deliveries",
                compute_content_fingerprint(pages),
                partial(self._refresh, pages),
            )

    def read(self) -> DataFrame:
        """Read the modelling table. ``merge_action`` comes from the latest delivery containing the row's result."""
        return self._modelling_table(self._modelling_rows([]).schema).read()

    def _fill(self, data_dir: str, load_id: int) -> None:
        self.drivers.overwrite(read_table(self._spark, data_dir, "drivers"))
        self.features.overwrite(read_session_features(self._spark, data_dir))
        metadata = {"row_id": array("row_id"), "merge_action": lit("kept")}
        self._merge(
            {
                name: read_table(self._spark, data_dir, name).withColumns(metadata)
                for name in MERGE_KEYS
            },
            load_id,
        )
        self._rebuild(None)

    def _refresh(self, pages: DataFrame, load_id: int) -> None:
        calendar = upsert_calendar(pages, f"{self._folder}/calendar_pages", load_id)
        current_pages = materialize(
            get_current_pages(pages, [FEED_INPUTS[name] for name in MERGE_KEYS]),
            partition_by="dataset",
        )

        def flatten(name: str) -> DataFrame:
            df = ordered_feed_table(current_pages, FEED_INPUTS[name], calendar)
            stored_columns = StructType.fromDDL(SCHEMAS[name]).names
            return materialize(
                df.withColumn("row_id", array("page_offset", "item_no")).select(
                    *stored_columns
                )
            )

        incoming = dict(
            zip(MERGE_KEYS, run_concurrently(self._spark, flatten, MERGE_KEYS))
        )
        affected_seasons = union_by_name(
            df.filter(_has_key(name)).select("season") for name, df in incoming.items()
        )
        seasons = sorted(row.season for row in affected_seasons.distinct().collect())
        prior_results = _filter_seasons(
            self.tables["race_results"].loads.read(), seasons
        ).filter(col(LOAD_COLUMN) < load_id)
        existing_keys = (
            prior_results.select(*ENTRY)
            .distinct()
            .withColumn("merge_action", lit("replaced"))
        )
        results = lookup(incoming["race_results"], existing_keys, ENTRY).na.fill(
            {"merge_action": "inserted"}
        )
        self._merge(incoming | {"race_results": results}, load_id)
        self._rebuild(seasons)

    def _merge(self, tables: dict[str, DataFrame], load_id: int) -> None:
        row_json = to_json(struct("*")).alias("row")
        quarantined = stack_tables(
            {
                name: df.filter(~_has_key(name)).select(row_json)
                for name, df in tables.items()
            }
        )
        self.null_keys.overwrite(quarantined, load=load_id)
        valid_by_table = {
            self.tables[name]: df.filter(_has_key(name)) for name, df in tables.items()
        }
        run_concurrently(
            self._spark,
            lambda table: table.merge(valid_by_table[table], load_id),
            valid_by_table,
        )

    def _rebuild(self, seasons: list[int] | None) -> None:
        df = self._modelling_rows(seasons)
        self._modelling_table(df.schema).overwrite(df)

    def _modelling_rows(self, seasons: list[int] | None) -> DataFrame:
        tables = {
            name: table.read()
            for name, table in (
                self.tables | {"session_features": self.features}
            ).items()
        }
        filtered = {
            name: df if seasons is None else _filter_seasons(df, seasons)
            for name, df in tables.items()
        }
        return training_table(TrainingInputs(**filtered, drivers=self.drivers.read()))

    def _modelling_table(self, schema: StructType) -> PartitionedTable:
        return PartitionedTable(
            self._spark, f"{self._folder}/training_table", schema, ["season"]
        )


def _filter_seasons(df: DataFrame, seasons: list[int]) -> DataFrame:
    """Filter to the given seasons, pruning all other partitions.

    ``isin`` would also trigger dynamic partition pruning on both sides of every join, with subqueries that repeat the
    other side. That prunes nothing further and doubles the plan size with each join.
    """
    return df.filter(array_contains(lit(seasons).cast("array<int>"), col("season")))


def _filter_latest_load(keys: list[str], loaded: DataFrame) -> DataFrame:
    """Keep all rows from each key's latest load, which may contain several rows for that key.

    The initial load holds most rows and replaces nothing, so only keys from later loads go into the lookup.
    """
    latest = (
        loaded.filter(col(LOAD_COLUMN) > 0)
        .groupBy(*keys)
        .agg(F.max(LOAD_COLUMN).alias("latest_load"))
    )
    return (
        lookup(loaded, latest, keys)
        .filter(f"{LOAD_COLUMN} = coalesce(latest_load, 0)")
        .drop("latest_load")
    )


def _schema(table: str) -> str:
    ddl = SCHEMAS[table].replace("row_id bigint", "row_id array<bigint>")
    return f"{ddl}, merge_action string" if table == "race_results" else ddl


def _has_key(table: str) -> Column:
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in MERGE_KEYS[table]))
