"""Landing zone for the feed's current responses: JSON Lines partitioned as ``dataset=<name>/season=<year>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, regexp_replace
from pyspark.sql.types import StructType

from lapforge.keys import Seasons
from lapforge.paths import find_paths, escape_glob
from lapforge.runtime import create_literal_df
from lapforge.sources.feed import DATASETS, PAGE_COLUMNS
from lapforge.sources.publishing import publish


def write_landing_pages(pages_df: DataFrame, landing_dir: str) -> None:
    """Overwrite the landing zone with the current pages, one line per page with its request and full response."""
    # In well-formed JSON, raw line breaks only occur between tokens, so replacing them with spaces is safe.
    json_line = format_string(
        '{"page_id":%s,"round":%s,"page_offset":%s,"response":%s}',
        "page_id",
        "round",
        "page_offset",
        regexp_replace("payload", r"[\r\n]", " "),
    )
    partition_by = ["dataset", "season"]
    publish(
        pages_df.select(*partition_by, json_line),
        landing_dir,
        lambda df, staging: df.write.partitionBy(partition_by).text(staging),
    )


def read_landing_pages(
    spark: SparkSession, landing_dir: str, dataset: str, seasons: Seasons | None = None
) -> DataFrame:
    """Read a dataset's parsed responses, scanning only the requested seasons. Missing partitions yield no rows."""
    schema = StructType.fromDDL(
        "season int, round bigint, page_offset bigint, page_id bigint"
    )
    schema = schema.add("response", DATASETS[dataset].schema)
    season_glob = (
        "*"
        if seasons is None
        else "{" + ",".join(map(str, range(seasons.first, seasons.last + 1))) + "}"
    )
    base_path = f"{landing_dir}/dataset={dataset}"
    paths = [
        escape_glob(path)
        for path in find_paths(spark, base_path, f"season={season_glob}")
    ]
    if not paths:
        return create_literal_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .json(paths)
        .select(*PAGE_COLUMNS, "response")
    )
