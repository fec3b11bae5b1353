"""Streaming jobs for the results feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, transform

from lapforge.keys import CONSTRUCTOR, DRIVER, ENTRY, RACE, RACE_GROUP, with_round_group
from lapforge.operators.dedup import keep_last
from lapforge.plans.results.cleaning import pit_stop_summary
from lapforge.sources.feed import (
    DATASETS,
    FETCH_ORDER,
    REQUEST_KEY,
    get_current_pages,
    get_failure_reason,
)
from lapforge.sources.partitioned import LOAD_COLUMN, MergedTable, PartitionedTable
from lapforge.sources.schemas import SCHEMAS
from lapforge.streaming.job import StreamJob

_PAGE_SCHEMA = f"""dataset string, season int, round bigint, page_offset bigint, fetched_at timestamp_ntz,
    page_id bigint, round_group bigint,
    results array<struct<{DRIVER}: string, {CONSTRUCTOR}: string, pos: string, points: string, status: string>>"""
_SUMMARY_SCHEMA = f"""season int, round bigint, {DRIVER} string, pitstop_count bigint,
    pit_duration_total_s double, pit_duration_mean_s double, first_pit_lap double, round_group bigint"""


class RaceResultsJob(StreamJob):
    """Upsert race results as responses arrive. Invalid responses from any dataset are written to ``quarantine``.

    Each request's results are stored in a single row, so a newer page replaces all of them at once, even if
    it has fewer results or none.
    """

    sources = ("feed_pages",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        deduplicate = partial(keep_last, keys=REQUEST_KEY, order=FETCH_ORDER)
        self.pages = MergedTable(
            spark, f"{folder}/results", _PAGE_SCHEMA, RACE_GROUP, deduplicate
        )
        quarantine_schema = (
            f"{SCHEMAS['feed_pages']}, verdict string, {LOAD_COLUMN} int"
        )
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", quarantine_schema, [LOAD_COLUMN]
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        return pages

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.overwrite(
            batch_df.withColumn("verdict", get_failure_reason()).filter(
                "verdict IS NOT NULL"
            ),
            load=batch_id,
        )
        dataset = DATASETS["results"]
        results = transform(
            dataset.records(from_json("payload", dataset.schema)),
            lambda record: struct(
                record["Driver"]["driverId"].alias(DRIVER),
                record["Constructor"]["constructorId"].alias(CONSTRUCTOR),
                record["position"].alias("pos"),
                record["points"].alias("points"),
                record["status"].alias("status"),
            ),
        )
        pages = get_current_pages(batch_df, ["results"]).select(
            *REQUEST_KEY, *FETCH_ORDER, results.alias("results")
        )
        self.pages.merge(with_round_group(pages), batch_id)

    def result(self) -> DataFrame:
        exploded = self.pages.read().selectExpr(
            "page_id", *RACE, "posexplode(results) AS (item_no, result)"
        )
        return exploded.select("page_id", "item_no", *RACE, "result.*")


class PitSummaryJob(StreamJob):
    """Update each driver's pit-stop summary as stops are reported.

    Spark holds the aggregation state, a few values per driver and race, and each batch upserts the changed rows.
    """

    sources = ("pit_stops",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        deduplicate = partial(keep_last, keys=ENTRY, order=[LOAD_COLUMN])
        self.summary = MergedTable(
            spark, f"{folder}/pit_summary", _SUMMARY_SCHEMA, RACE_GROUP, deduplicate
        )

    def prepare(self, pit_stops: DataFrame) -> DataFrame:
        return pit_stop_summary(pit_stops)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.summary.merge(with_round_group(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.summary.read().drop("round_group")
