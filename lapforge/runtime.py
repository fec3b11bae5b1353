"""Spark session setup, shared scratch storage and job submission."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import ArrayType, StructType

from lapforge.paths import escape_glob, resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance, never results. They split skewed joins earlier, use a shuffled hash join to
# avoid a sort when runtime partition sizes are small, and keep streaming state on disk.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_ship_package_lock = threading.Lock()
_applications_with_package: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a Spark session, applying each recommended setting unless ``settings`` or ``spark-submit`` overrides it."""
    # Capturing the call site of every column expression makes wide plans slow to build.
    settings = {"spark.python.sql.dataFrameDebugging.enabled": "false"} | (
        settings or {}
    )
    builder = SparkSession.builder.appName("lapforge").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in settings and not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="lapforge-")
    sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active scratch directory, or the checkpoint directory if there is none."""
    return f"{_scratch_folder.get() or get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for all ``new_folder`` paths in the block, and delete it on exit.

    DataFrames created in the block may be backed by these paths, so they must be consumed or saved before it exits.
    """
    folder = new_folder(spark, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that reuse is cheap and survives executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer its actual size. A
    checkpoint keeps a size estimate that every join multiplies, which quickly stalls query planning in a loop.
    """
    return _write_and_reread(df, new_folder(df.sparkSession, "step"), partition_by)


def _write_and_reread(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


class IterationCheckpointer:
    """Materializes the state of each loop iteration, retaining only the latest in storage.

    The states outlive any ``scratch_space`` that is opened inside the loop.
    """

    def __init__(self):
        self._context = copy_context()
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous state, invalidating the DataFrame returned by the last call."""
        folder = self._context.run(new_folder, df.sparkSession, "step")
        state = _write_and_reread(df, folder)
        if self._folder:
            file_system, hadoop_path = resolve_hadoop_path(
                df.sparkSession, self._folder
            )
            file_system.delete(hadoop_path, True)
        self._folder = folder
        return state


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of current and future executors."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.applicationId in _applications_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(files(__package__)):
                archive.writestr(name, source)
        path = f"{get_checkpoint_dir(spark)}/{__package__}-{uuid.uuid4().hex}.zip"
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(zip_buffer.getvalue())
        sc.addPyFile(file_system.makeQualified(hadoop_path).toString())
        _applications_with_package.add(sc.applicationId)


def _iter_source_files(folder: Traversable) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from (
                (f"{folder.name}/{name}", source)
                for name, source in _iter_source_files(entry)
            )
        elif entry.name.endswith(".py"):
            yield f"{folder.name}/{entry.name}", entry.read_bytes()


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [struct(*map(lit, row)) for row in rows]
    df = spark.tvf.inline(array(*structs).cast(ArrayType(schema.toNullable())))
    return df if structs else df.limit(0)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
