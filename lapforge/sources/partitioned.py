"""Incrementally loaded, partitioned Parquet tables that work with any Parquet reader and support partition pruning.

Writes use Spark's dynamic partition overwrite: only partitions present in the input are replaced, and only after all
of them are written. A failed write therefore changes nothing, and retries are idempotent. Each table supports one
writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64
from pyspark.sql.types import StructType

from lapforge.operators.joins import KeySet
from lapforge.paths import exists, escape_glob
from lapforge.runtime import create_literal_df
from lapforge.sources.publishing import resolve_published_path
from lapforge.sources.tables import read_parquet, write_parquet

LOAD_COLUMN = "load"


class PartitionedTable:
    """A Parquet table at ``path``, partitioned by the ``partition_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table has never been written."""
        path = resolve_published_path(self.spark, self.path)
        if not exists(self.spark, path):
            return create_literal_df(self.spark, self.schema)
        return read_parquet(self.spark, escape_glob(path), self.schema).selectExpr(
            *self.schema.names
        )

    def overwrite(self, df: DataFrame, **constants: int | str) -> None:
        """Overwrite the partitions present in ``df``, adding ``constants`` as literal columns.

        Rows are shuffled by partition to avoid small files, though a partition too large for one task may be split.
        """
        df = df.withColumns({name: lit(value) for name, value in constants.items()})
        df = df.selectExpr(*self.schema.names)
        if dynamic_columns := [
            name for name in self.partition_by if name not in constants
        ]:
            # Spark ignores the rebalance hint when AQE is disabled, as in stateful streaming micro-batches.
            is_aqe_enabled = (
                df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
            )
            df = (
                df.hint("rebalance", *dynamic_columns)
                if is_aqe_enabled
                else df.repartition(*dynamic_columns)
            )
        if self.partition_by:
            df.write.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", self.partition_by
            )
        else:
            write_parquet(df, self.path)


class MergedTable(PartitionedTable):
    """A table derived by applying ``combine`` to all its loads, for example to keep the latest version of each row.

    Loads are stored in ``<path>_loads`` with ``load_schema``, whose last column is ``load``. The table is always
    computed from its loads, never from itself, so retrying an interrupted merge repairs any partial update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        load_schema: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        load_schema = load_schema or f"{schema}, {LOAD_COLUMN} int"
        self.loads = PartitionedTable(
            spark, f"{path}_loads", load_schema, [*partition_by, LOAD_COLUMN]
        )
        self.combine = combine

    def merge(self, df: DataFrame, load_id: int | str) -> None:
        """Store ``df`` under ``load_id`` and recompute the affected partitions. No other partitions are read."""
        self.loads.overwrite(df, load=load_id)
        self.recompute(load_id)

    def recompute(self, load_id: int | str) -> None:
        """Recompute the partitions affected by a stored load."""
        loads_df = self.loads.read()
        if self.partition_by:
            loads_df = KeySet(
                loads_df.filter(col(LOAD_COLUMN) == load_id).select(*self.partition_by)
            ).narrow(loads_df)
        self.overwrite(self.combine(loads_df))


def apply_once(
    spark: SparkSession, path: str, label: str, apply: Callable[[int], None]
) -> None:
    """Call ``apply`` with the load ID for ``label``, unless that load has already completed.

    Load IDs start at 0 and are tracked in the table at ``path``. An interrupted load keeps its ID, so a retry
    overwrites its partial output.
    """
    load_log = PartitionedTable(
        spark, path, f"label string, is_done boolean, {LOAD_COLUMN} int", [LOAD_COLUMN]
    )
    entry_expr = F.max(when(col("label") == label, struct(LOAD_COLUMN, "is_done")))
    existing_entry, load_count = load_log.read().agg(entry_expr, F.count("*")).first()
    load_id, is_done = existing_entry or (load_count, False)

    def record_status(is_done: bool) -> None:
        load_log.overwrite(
            create_literal_df(
                spark, "label string, is_done boolean", [(label, is_done)]
            ),
            load=load_id,
        )

    if not existing_entry:
        record_status(False)
    if not is_done:
        apply(load_id)
        record_status(True)


def compute_content_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of the contents of ``df``, independent of row order and source files."""
    count, digest = df.agg(
        F.count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20, 0)"))
    ).first()
    return f"rows-{count}-{int(digest or 0) % 2**64:016x}"
