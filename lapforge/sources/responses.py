"""Read a directory of raw feed responses saved by a downloader, one response body per file.

Request parameters are parsed from the file path, in either of two formats or a mix of both. A path may mirror the
feed's URLs:

    drivers.json    drivers-2.json    2024.json (the calendar)    2024/5/results.json    2024/5/laps-3.json

Or it may contain ``key=value`` tags, as directories or comma-separated, with percent-encoded values:

    dataset=results/season=2024/round=5,page_offset=0,fetched_at=20240601T120000,page_id=17.json

When tags are missing, the offset defaults to the one in the body (or 0), the fetch time to the file modification time,
and the page ID to a hash of the path. Files ending in ``.gz`` are decompressed.
"""

import gzip
import zlib
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    expr,
    get,
    get_json_object,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_url_decode,
    try_validate_utf8,
    when,
    xxhash64,
)

from lapforge.paths import escape_glob, resolve_hadoop_path, require_path
from lapforge.runtime import ship_package
from lapforge.sources.feed import DATASETS

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_GZIP_SUFFIX = ".gz"
_TAG_PATTERN = r"[/,]?\w+=[^/,]*"
_SEASON_ROUND_PATTERN = r"(?:\A|/)([0-9]{4})(?:/([0-9]+))?(?:/[^/]*|[-_][0-9]+)?\z"
_CALENDAR_PATTERN = r"(?:\A|/)[0-9]{4}(?:[-_][0-9]+)?\z"
_DATASET_PATTERN = r"(?:\A|/)([A-Za-z]*)[^/]*\z"


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: the ``feed_pages`` columns, the relative ``path``, ``byte_count`` and the raw ``body``.

    Each file is read on an executor as one document, even if it spans multiple lines. Filters on the request or path
    prune the files that are opened. ``payload`` is null if the body is not valid UTF-8 or cannot be fully decompressed.
    Raises an error if ``folder`` does not exist.
    """
    depth = _get_path_depth(spark, folder)
    raw_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(folder))
    )
    non_empty_files_df = _select_file_columns(raw_df, depth)
    uris = raw_df.inputFiles()
    # The scan skips empty files, so recover them from Spark's file listing.
    listing_df = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    empty_files_df = listing_df.select(_extract_relative_path(col("uri"), depth)).join(
        non_empty_files_df.select("path"), "path", "left_anti"
    )
    files_df = non_empty_files_df.union(
        empty_files_df.selectExpr("path", "0", "binary('')", "NULL")
    )
    return _with_request_columns(
        _with_payload(files_df, any(uri.endswith(_GZIP_SUFFIX) for uri in uris))
    )


def stream_responses(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream the files that arrive in ``folder``, with the same schema as ``read_responses``.

    ``options`` are passed to Spark's file stream source. Each path is read only once, so files must arrive atomically
    via rename, and a refetched request needs a new file name. Empty files are skipped.
    """
    depth = _get_path_depth(spark, folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(recursiveFileLookup=True, **options)
    )
    return _with_request_columns(
        _with_payload(
            _select_file_columns(reader.load(folder), depth), may_be_packed=True
        )
    )


def _get_path_depth(spark: SparkSession, folder: str) -> int:
    require_path(spark, folder)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        urlsplit(file_system.makeQualified(hadoop_path).toUri().toString())
        .path.rstrip("/")
        .count("/")
    )


def _select_file_columns(raw_df: DataFrame, depth: int) -> DataFrame:
    return raw_df.select(
        _extract_relative_path(col("_metadata.file_path"), depth),
        col("length").alias("byte_count"),
        col("content").alias("body"),
        expr("convert_timezone('UTC', modificationTime) AS modified"),
    )


def _with_payload(files_df: DataFrame, may_be_packed: bool) -> DataFrame:
    """Add the decoded body as ``payload``. Only compressed bodies leave the JVM.

    A UDF is used because Spark's built-in decompression would either fail on a corrupt file or silently skip it.
    """
    content = col("body")
    if may_be_packed:
        ship_package(files_df.sparkSession)
        is_gzipped = col("path").endswith(_GZIP_SUFFIX)
        content = when(
            is_gzipped,
            arrow_udf(_decompress_batch, "binary")(when(is_gzipped, content)),
        ).otherwise(content)
    return files_df.withColumn("payload", try_validate_utf8(content.cast("string")))


def _decompress_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [_decompress(body) if body else None for body in bodies.to_pylist()],
        pa.binary(),
    )


def _decompress(body: bytes) -> bytes | None:
    try:
        return gzip.decompress(body)
    except (gzip.BadGzipFile, EOFError, zlib.error):
        return None


def _extract_relative_path(uri: Column, depth: int) -> Column:
    return _url_decode(
        regexp_extract(uri, rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1)
    ).alias("path")


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _with_request_columns(files_df: DataFrame) -> DataFrame:
    stem = regexp_replace("path", r"(?:\.json)?(?:\.gz)?\z", "")
    endpoint = regexp_replace(stem, _TAG_PATTERN, "")

    def get_tag(name: str) -> Column:
        return _url_decode(
            get(regexp_extract_all(stem, lit(rf"(?:\A|[/,]){name}=([^/,]*)")), 0)
        )

    name = when(endpoint.rlike(_CALENDAR_PATTERN), "calendar").otherwise(
        regexp_extract(endpoint, _DATASET_PATTERN, 1)
    )
    canonical_names = create_map(
        *(lit(part) for dataset in DATASETS for part in (dataset.lower(), dataset))
    )
    fetched_at = regexp_replace(
        get_tag("fetched_at"), r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3 $4:$5:"
    )
    offsets = (
        get_tag("page_offset"),
        get_json_object("payload", "$.MRData.offset"),
        lit(0),
    )
    return files_df.select(
        coalesce(get_tag("page_id").try_cast("bigint"), xxhash64("path")).alias(
            "page_id"
        ),
        coalesce(get_tag("dataset"), canonical_names[lower(name)], name).alias(
            "dataset"
        ),
        coalesce(get_tag("season"), regexp_extract(endpoint, _SEASON_ROUND_PATTERN, 1))
        .try_cast("int")
        .alias("season"),
        coalesce(get_tag("round"), regexp_extract(endpoint, _SEASON_ROUND_PATTERN, 2))
        .try_cast("bigint")
        .alias("round"),
        coalesce(*(offset.try_cast("bigint") for offset in offsets)).alias(
            "page_offset"
        ),
        coalesce(fetched_at.try_cast("timestamp_ntz"), "modified").alias("fetched_at"),
        lit(200).alias("http_status"),
        *("payload", "path", "byte_count", "body"),
    )
