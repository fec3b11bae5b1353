"""Tables that are partitioned by race while they hold few races, and by race group once they grow.

One partition per race lets a streaming batch leave all other races untouched. However, each partition costs a listing,
a file and a rename, and with thousands of races this overhead dominates the run time. A table that exceeds
``MAX_RACE_FOLDERS`` is therefore repartitioned once by ``RACE_GROUP``. The layout is inferred from the partition
directories, so an interrupted migration is simply retried.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapforge.keys import RACE, RACE_GROUP, with_round_group
from lapforge.operators.columns import select_existing
from lapforge.operators.joins import KeySet
from lapforge.paths import find_paths
from lapforge.runtime import materialize, scratch_space
from lapforge.sources.partitioned import LOAD_COLUMN, MergedTable, PartitionedTable
from lapforge.sources.publishing import publish, resolve_published_path

MAX_RACE_FOLDERS = 256


class RaceLoadTable(PartitionedTable):
    """A table partitioned by race and ``load``. ``schema`` must include these columns."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, [*RACE, LOAD_COLUMN])
        self._grouped = PartitionedTable(
            spark, path, _schema_with_round_group(schema), [*RACE_GROUP, LOAD_COLUMN]
        )

    def is_grouped(self) -> bool:
        """Return whether the table is partitioned by race group."""
        return bool(_list_partition_dirs(self._grouped))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruning race group partitions that contain none of the races in ``df``.

        The result may include other races, so filter by race for an exact match. When the table is partitioned by
        race, that filter alone is enough to prune it.
        """
        if not self.is_grouped():
            return self.read()
        return (
            KeySet(with_round_group(df).select(*RACE_GROUP))
            .narrow(self._grouped.read())
            .drop("round_group")
        )

    def overwrite(self, df: DataFrame, **constants: int | str) -> None:
        if not self.is_grouped():
            existing_dirs = _list_partition_dirs(self)
            races = df.select(*RACE).distinct().take(MAX_RACE_FOLDERS + 1)
            if (
                len(
                    existing_dirs
                    | {f"season={race.season}/round={race.round}" for race in races}
                )
                <= MAX_RACE_FOLDERS
            ):
                super().overwrite(df, **constants)
                return
            if existing_dirs:
                _rewrite_partitions(self._grouped, with_round_group(self.read()))
        self._grouped.overwrite(with_round_group(df), **constants)


class MergedRaceTable(MergedTable):
    """A ``MergedTable`` partitioned by race or race group, like its loads. ``combine`` must treat races separately."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        load_schema: str | None = None,
    ):
        super().__init__(spark, path, schema, RACE, combine, load_schema)
        load_schema = self.loads.schema.toDDL()
        self.loads = RaceLoadTable(spark, self.loads.path, load_schema)
        self._grouped = MergedTable(
            spark,
            path,
            _schema_with_round_group(schema),
            RACE_GROUP,
            self._combine_groups,
            _schema_with_round_group(load_schema),
        )

    def merge(self, df: DataFrame, load_id: int | str) -> None:
        df = select_existing(df, self.loads.schema.names)
        with scratch_space(self.spark):
            # With per-race partitions the input is used twice: to count its races and then to write it.
            super().merge(df if self.loads.is_grouped() else materialize(df), load_id)

    def recompute(self, load_id: int | str) -> None:
        if not self.loads.is_grouped():
            super().recompute(load_id)
        elif _list_partition_dirs(self):
            _rewrite_partitions(self._grouped, self._combine_groups(self.loads.read()))
        else:
            self._grouped.recompute(load_id)

    def _combine_groups(self, loads_df: DataFrame) -> DataFrame:
        return with_round_group(self.combine(loads_df.drop("round_group")))


def _schema_with_round_group(schema: str) -> str:
    return f"{schema}, round_group bigint"


def _list_partition_dirs(table: PartitionedTable) -> set[str]:
    pattern = "/".join(
        f"{name}=*" for name in table.partition_by if name != LOAD_COLUMN
    )
    paths = find_paths(
        table.spark, resolve_published_path(table.spark, table.path), pattern
    )
    return {"/".join(path.split("/")[-2:]) for path in paths}


def _rewrite_partitions(table: PartitionedTable, df: DataFrame) -> None:
    with scratch_space(table.spark):
        # Materialize first: after an interrupted swap, publish restores the backup, moving the files that df reads.
        df = materialize(df).hint("rebalance", *table.partition_by)
        publish(
            df,
            table.path,
            lambda output_df, staging: output_df.write.parquet(
                staging, partitionBy=table.partition_by
            ),
        )
