"""Input tables for the corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "embeddings": ["vec_id", "embedding", "label"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns from ``<data_dir>/<name>.parquet`` (file or directory), keeping their stored types."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return a predicate for rows in ``fold``, assigned by the CRC-32 of ``doc_id`` as a string modulo ``n_folds``.

    Rows with a null ``doc_id`` are always held out.
    """
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(True)
    )
