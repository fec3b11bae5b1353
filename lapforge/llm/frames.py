"""DataFrame helpers for running text operators on executors and collecting bounded results."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapforge.llm.texts import Texts
from lapforge.operators.columns import quoted
from lapforge.runtime import materialize, ship_package

BATCH_BYTES = 12 * 1024 * 1024
CHUNK_BYTES = 256 * 1024
MAX_BROADCAST_VALUES = 1_000_000
VECTOR_SCHEMA = "place int, value double"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 64
_SUM_BLOCK = 4096


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap Arrow batches at ``BATCH_BYTES`` unless a limit is set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def column(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or spaces."""
    return col(quoted(name))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def iter_chunks(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that divide a string or list array into chunks of about ``max_size``. Rows are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def read_texts(values: pa.Array) -> Texts:
    """Decode a string array into ``Texts``. Invalid UTF-8 bytes become replacement characters."""
    encoded = values.cast(pa.large_binary()).to_pylist()
    return Texts(
        [None if value is None else value.decode(errors="replace") for value in encoded]
    )


def with_fields(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns of the same name.

    ``compute`` receives a chunk of each input as an Arrow array and returns one array per new column. Only the inputs
    leave the JVM. Worker memory scales with ``chunk_size``, measured on the first input, or with its longest value.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in map(pa.StructArray.flatten, batches):
            for chunk in iter_chunks(arrays[0], chunk_size):
                results = compute(*(array[chunk] for array in arrays))
                output_arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=fields)

    input_struct = struct(
        *(value.alias(f"input_{index}") for index, value in enumerate(inputs))
    )
    # Wrap the UDF in a generator so it is evaluated once per row, even with downstream filters on its fields.
    output_cols = inline(F.array(arrow_udf(compute_chunks, return_type)(input_struct)))
    return df.select(*columns_except(df, return_type.names), output_cols)


def with_text_fields(
    docs: DataFrame, compute: Callable[[Texts], Sequence], schema: str, text_col: str
) -> DataFrame:
    """Apply ``with_fields`` to a single text column, passing each chunk to ``compute`` as ``Texts``."""
    return with_fields(
        docs,
        lambda values: compute(read_texts(values)),
        schema,
        column(text_col).cast("string"),
    )


def sum_vectors(
    df: DataFrame, accumulate: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """Aggregate all rows into a vector of sums. ``accumulate`` adds a batch to its partition's vector in place.

    The partial sums are combined by a Spark aggregation, so at most ``size`` values are collected to the driver.
    """
    prepare_workers(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size)
        for batch in batches:
            accumulate(batch, acc)
        yield from to_sparse_table(acc).to_batches(_SUM_BLOCK)

    return collect_sum(df.mapInArrow(sum_partition, VECTOR_SCHEMA), size)


def to_sparse_table(vector: np.ndarray) -> pa.Table:
    """Return the non-zero entries of a vector as ``VECTOR_SCHEMA`` rows."""
    indices = np.flatnonzero(vector)
    return pa.table(
        {"place": indices.astype(np.int32), "value": vector[indices].astype(np.float64)}
    )


def collect_sum(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum sparse vectors stored as ``VECTOR_SCHEMA`` rows and collect the result as a dense vector."""
    sums = entries_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize a numeric DataFrame and, if it is small enough, add a broadcast hint to avoid a shuffle join."""
    df = materialize(df)
    return broadcast(df) if df.count() * len(df.columns) <= MAX_BROADCAST_VALUES else df


def bounded_sample(
    df: DataFrame, sample_hash: Column, size: Column, max_rows: int, max_size: int
) -> pa.Table:
    """Collect rows in ``sample_hash`` order, up to ``max_rows`` rows and a total ``size`` of ``max_size``.

    Rows are deduplicated by hash. The sample does not depend on how ``df`` is partitioned.
    """
    hashed_df = df.withColumn("_draw", sample_hash).where(size <= max_size)
    sizes = (
        hashed_df.groupBy("_draw")
        .agg(F.max(size).alias("size"))
        .orderBy("_draw")
        .limit(max_rows)
        .toArrow()
    )
    num_rows = int(
        np.searchsorted(
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64), max_size, "right"
        )
    )
    is_sampled = (
        col("_draw") <= sizes["_draw"][num_rows - 1].as_py() if num_rows else lit(False)
    )
    return (
        hashed_df.where(is_sampled)
        .dropDuplicates(["_draw"])
        .toArrow()
        .sort_by("_draw")
        .drop_columns("_draw")
    )


def to_list_array(
    offsets: np.ndarray,
    values: np.ndarray | pa.Array,
    is_null: np.ndarray | None = None,
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)
