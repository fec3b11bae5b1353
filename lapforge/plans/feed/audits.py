"""Data quality checks for the feed: failed fetches, missing pages and landing folder inventory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    flatten,
    from_json,
    isnull,
    struct,
    when,
)

from lapforge.functions.text import to_integer
from lapforge.functions.values import sum_or_zero
from lapforge.keys import RACE, Seasons
from lapforge.operators.columns import stack_tables, union_by_name
from lapforge.operators.joins import join_with_null_keys
from lapforge.runtime import materialize
from lapforge.sources.feed import (
    DATASETS,
    FETCH_ORDER,
    PER_ROUND_DATASETS,
    REQUEST_KEY,
    get_current_pages,
    get_failure_reason,
)
from lapforge.sources.landing import read_landing_pages
from lapforge.sources.tables import write_parquet

# Minimal schema for counting records: the arrays of each per-round dataset, without their record fields.
_PAGE_OUTLINE_SCHEMA = """MRData struct<
    total: string,
    RaceTable: struct<Races: array<struct<
        Results: array<struct<>>, QualifyingResults: array<struct<>>, SprintResults: array<struct<>>,
        PitStops: array<struct<>>, Laps: array<struct<Timings: array<struct<>>>>>>>,
    StandingsTable: struct<StandingsLists: array<struct<
        DriverStandings: array<struct<>>, ConstructorStandings: array<struct<>>>>>>"""


def with_verdicts(validated_df: DataFrame) -> DataFrame:
    """Set ``verdict`` to current or superseded for valid responses; failed ones keep their failure reason.

    The input ``verdict`` comes from ``get_failure_reason``. ``needs_refetch`` flags requests with no valid response.
    """
    valid_fetch = when(col("verdict").isNull(), struct(*FETCH_ORDER))
    requests_df = validated_df.groupBy(*REQUEST_KEY).agg(
        F.max(valid_fetch)["page_id"].alias("current_id")
    )
    verdict = expr(
        "coalesce(verdict, if(page_id = current_id, 'current', 'superseded'))"
    )
    joined_df = join_with_null_keys(validated_df, requests_df, REQUEST_KEY, "inner")
    return joined_df.withColumns(
        {"verdict": verdict, "needs_refetch": isnull("current_id")}
    ).drop("current_id")


def quarantine_responses(pages_df: DataFrame, output_dir: str) -> DataFrame:
    """Validate landed responses and return a ``verdict`` and ``needs_refetch`` flag for each.

    Failed responses are written with their payload to ``quarantine``, and requests with no valid
    response to ``refetch``. Both are written even when empty, to overwrite stale output.
    """
    validated_df = pages_df.withColumn("verdict", get_failure_reason())
    validated_df = materialize(
        validated_df.withColumn(
            "payload", when(col("verdict").isNotNull(), col("payload"))
        )
    )
    requests_df = validated_df.groupBy(*REQUEST_KEY).agg(
        expr("every(verdict IS NOT NULL) AS has_failed")
    )
    write_parquet(
        validated_df.filter("verdict IS NOT NULL"), f"{output_dir}/quarantine"
    )
    write_parquet(
        requests_df.filter("has_failed").select(*REQUEST_KEY), f"{output_dir}/refetch"
    )
    return with_verdicts(
        validated_df.select("page_id", *REQUEST_KEY, "fetched_at", "verdict")
    ).drop("fetched_at")


def extract_paging_metadata(current_pages_df: DataFrame) -> DataFrame:
    """Extract the page size, offset and total from each current page's payload; missing values are null."""
    envelope = from_json(
        "payload", "MRData struct<limit: string, offset: string, total: string>"
    )
    paging_cols = (
        to_integer(f"envelope.MRData.{key}", "bigint").alias(f"stated_{key}")
        for key in ("limit", "offset", "total")
    )
    return current_pages_df.withColumn("envelope", envelope).select(
        "page_id", *REQUEST_KEY, *paging_cols
    )


def paging_audit(pages_df: DataFrame) -> DataFrame:
    """Reconcile landed record counts against the totals reported by the feed, per dataset and round.

    Includes rounds whose fetches all failed. The feed paginates laps by timing, so timings are counted instead.
    """
    keys = ["dataset", *RACE]
    pages_df = pages_df.filter(col("dataset").isin(PER_ROUND_DATASETS)).filter(
        "season IS NOT NULL AND round IS NOT NULL"
    )

    def count_records(dataset: str) -> Column:
        records = DATASETS[dataset].records(col("outline"))
        page_items = (
            flatten(array_compact(records["Timings"])) if dataset == "laps" else records
        )
        return when(col("dataset") == dataset, array_size(page_items))

    parsed_df = get_current_pages(pages_df, PER_ROUND_DATASETS).withColumn(
        "outline", from_json("payload", _PAGE_OUTLINE_SCHEMA)
    )
    record_counts_df = parsed_df.select(
        *keys,
        "page_id",
        to_integer("outline.MRData.total", "bigint").alias("announced"),
        coalesce(*map(count_records, PER_ROUND_DATASETS)).alias("landed"),
    )
    return (
        union_by_name([record_counts_df, pages_df.select(*keys)])
        .groupBy(*keys)
        .agg(
            count("page_id").alias("page_count"),
            F.max("announced").alias("announced"),
            sum_or_zero("landed").alias("landed"),
        )
        .withColumn("is_complete", expr("coalesce(landed >= announced, false)"))
    )


def landed_inventory(
    spark: SparkSession, landing_dir: str, seasons: Seasons
) -> DataFrame:
    """Count the rounds, pages and records in a landing folder, per dataset and season in the given range."""
    record_counts_by_dataset = {
        dataset: read_landing_pages(spark, landing_dir, dataset, seasons).select(
            *RACE,
            array_size(DATASETS[dataset].records(col("response"))).alias("records"),
        )
        for dataset in PER_ROUND_DATASETS
    }
    return (
        stack_tables(record_counts_by_dataset, "dataset")
        .filter("records > 0")
        .groupBy("dataset", "season")
        .agg(
            count_distinct("round").alias("round_count"),
            count("*").alias("page_count"),
            F.sum("records").alias("row_count"),
        )
    )
