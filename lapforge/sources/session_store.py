"""A store of timing sessions, loaded season by season, that joins samples to laps without shuffling the samples.

The store has the layout of a data directory, with tables partitioned by season and session type. Samples are also
bucketed by their interval join cell and sorted by car and time within each file. The largest table is therefore
shuffled once at load time, and never by the jobs that join it to laps.
"""

import hashlib
import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lapforge.keys import CAR, RACE, TIME
from lapforge.operators.temporal import CELL, CELL_SCHEMA, with_cells
from lapforge.paths import find_paths, resolve_hadoop_path, ensure_directory
from lapforge.runtime import run_concurrently, scratch_space
from lapforge.sources.imports import import_table
from lapforge.sources.partitioned import PartitionedTable
from lapforge.sources.schemas import SCHEMAS
from lapforge.sources.tables import read_tables

LAYOUTS = {
    "event_schedule": ["season"],
    "session_laps": ["season", "session_type"],
    "car_samples": ["season", "session_type"],
    "weather_readings": ["season", "session_type"],
}
IDS_PER_LOAD = 10**12
SAMPLES_PER_BUCKET = 1_000_000
MAX_BUCKETS = 8192

# An empty file named with this prefix and the bucket count marks a store. Only the count is needed to reopen it.
_MARKER = "_buckets-"


class SessionStore:
    """The session store in ``folder``, created if it does not exist.

    The number of ``buckets`` is fixed once set. When joining samples to laps, each task sorts one bucket across all
    seasons. By default, the first load determines the count: one bucket per ``SAMPLES_PER_BUCKET`` samples up to
    ``MAX_BUCKETS``, and at least one per core. Set it explicitly if later loads will add far more data than the first.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark, self._folder = spark, folder
        stored_buckets = _read_bucket_count(spark, folder)
        if stored_buckets and buckets not in (None, stored_buckets):
            raise ValueError(
                f"The store in {folder} has {stored_buckets} buckets, not {buckets}"
            )
        if not stored_buckets:
            _require_no_tables(spark, folder)
        self._tables = {
            name: PartitionedTable(
                spark,
                f"{folder}/{name}.parquet",
                f"{SCHEMAS[name]}, load_no int",
                partition_by,
            )
            for name, partition_by in LAYOUTS.items()
        }
        self.buckets: int | None = None
        if stored_buckets or buckets:
            self._open(stored_buckets or buckets)

    def load(self, load_no: int, **tables: DataFrame) -> None:
        """Write any subset of the ``LAYOUTS`` tables as is, tagging each row with ``load_no``.

        Only the season and session type partitions present in each input are overwritten; all other files are left
        untouched. Loads are therefore idempotent, and an interrupted load can simply be retried.
        """
        self._begin(tables.get("car_samples"))
        with scratch_space(self._spark):
            run_concurrently(
                self._spark,
                lambda name: self._tables[name].overwrite(
                    tables[name], load_no=load_no
                ),
                tables,
            )

    def load_csv(
        self, load_no: int, name: str, path: str, strict_dates: bool = False
    ) -> None:
        """Load one table from CSV files. Rows without IDs are assigned IDs that are unique across loads.

        Raises ``ValueError`` if any row has a null partition column.
        """
        with scratch_space(self._spark):
            df = import_table(
                self._spark,
                path,
                name,
                [*RACE, *LAYOUTS[name]],
                strict_dates,
                load_no * IDS_PER_LOAD,
            )
            if not df.filter(
                " OR ".join(f"{key} IS NULL" for key in LAYOUTS[name])
            ).isEmpty():
                raise ValueError(
                    f"Some rows under {path} lack their {' or '.join(LAYOUTS[name])}"
                )
            self.load(load_no, **{name: df})

    def read(self, name: str) -> DataFrame:
        """Read a table with its ``load_no`` and, for samples, the cell columns. Supports partition pruning."""
        self._begin(None)
        df = self._tables[name].read()
        # session_type is never null, but Spark reads an empty-string partition value back as null.
        return df.na.fill("", ["session_type"]) if "session_type" in df.columns else df

    def _begin(self, samples_df: DataFrame | None) -> None:
        if self.buckets is None:
            estimated_buckets = (
                0
                if samples_df is None
                else min(
                    math.ceil(samples_df.count() / SAMPLES_PER_BUCKET), MAX_BUCKETS
                )
            )
            parallelism = self._spark.sparkContext.defaultParallelism
            self._open(
                _read_bucket_count(self._spark, self._folder)
                or max(estimated_buckets, parallelism)
            )

    def _open(self, buckets: int) -> None:
        file_system, marker = resolve_hadoop_path(
            self._spark, f"{self._folder}/{_MARKER}{buckets}"
        )
        file_system.createNewFile(marker)
        self.buckets = buckets
        self._tables["car_samples"] = _BucketedSamples(
            self._tables["car_samples"], buckets
        )


def read_timing_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read tables like ``read_tables``, keeping the samples' cells and bucketing if ``data_dir`` is a session store."""
    if not _read_bucket_count(spark, data_dir):
        return read_tables(spark, data_dir, *names)
    store = SessionStore(spark, data_dir)
    return [store.read(name).drop("load_no") for name in names]


class _BucketedSamples(PartitionedTable):
    """Bucketed samples, registered as an external table because Spark keeps bucketing metadata only in its catalog."""

    def __init__(self, plain: PartitionedTable, buckets: int):
        super().__init__(
            plain.spark,
            plain.path,
            f"{plain.schema.toDDL()}, {CELL_SCHEMA}",
            plain.partition_by,
        )
        self._buckets = buckets

    def read(self) -> DataFrame:
        return self.spark.table(self._name).selectExpr(*self.schema.names)

    def overwrite(self, df: DataFrame, **constants: int | str) -> None:
        samples_df = with_cells(df, CAR, TIME).withColumns(
            {name: lit(value) for name, value in constants.items()}
        )
        # Rebalance by partition and the bucket ID that Spark will assign. Each partition then gets one file per bucket
        # regardless of the task count, and write parallelism is not capped at the bucket count.
        bucketed_df = samples_df.withColumn(
            "_bucket", pmod(F.hash(CELL), lit(self._buckets))
        )
        rebalanced_df = bucketed_df.hint("rebalance", *self.partition_by, "_bucket")
        rebalanced_df.selectExpr(
            *self.spark.table(self._name).columns
        ).write.insertInto(self._name, overwrite=True)

    @cached_property
    def _name(self) -> str:
        location = ensure_directory(self.spark, self.path).toString()
        name = f"default.lapforge_samples_{self._buckets}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({", ".join(self.partition_by)})
            CLUSTERED BY ({CELL}) SORTED BY (round, driver_number, {TIME}) INTO {self._buckets} BUCKETS
            LOCATION '{escaped_location}'""")
        self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        return name


def _read_bucket_count(spark: SparkSession, folder: str) -> int | None:
    markers = find_paths(spark, folder, f"{_MARKER}*")
    return int(markers[0].rsplit(_MARKER, 1)[1]) if markers else None


def _require_no_tables(spark: SparkSession, folder: str) -> None:
    if tables := find_paths(spark, folder, "{" + ",".join(LAYOUTS) + "}.parquet"):
        raise FileExistsError(
            f"{folder} is not a session store, but already holds {tables[0]}"
        )
