"""Queries over the landed responses in ``feed_pages``."""

from pyspark.sql import DataFrame, SparkSession

from lapforge.keys import RACE, Seasons
from lapforge.operators import columns
from lapforge.plans.feed import audits, census, tables
from lapforge.plans.feed.ingest import DEFAULT_SEASONS, ingest_feed, prepare_pages
from lapforge.plans.feed.upserts import upsert_drivers, upsert_results
from lapforge.runtime import new_folder
from lapforge.sources.feed import (
    DATASETS,
    REFERENCE_DATASETS,
    PER_ROUND_DATASETS,
    RECORD_ORDER,
    get_current_pages,
    read_records,
    unnest_records,
)
from lapforge.sources.landing import write_landing_pages, read_landing_pages
from lapforge.sources.tables import read_table, read_tables

RECENT_SEASONS = Seasons(2020, 2024)


def _read_current_pages(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    return get_current_pages(read_table(spark, data_dir, "feed_pages"), datasets)


def _read_feed_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return tables.feed_table(
        _read_current_pages(spark, data_dir, dataset, "calendar"), dataset
    )


def ingest_results_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = DEFAULT_SEASONS,
) -> DataFrame:
    """Save the feed's eleven tables as CSV and report their row counts."""
    pages_df = read_table(spark, data_dir, "feed_pages")
    return ingest_feed(pages_df, output_dir or new_folder(spark, "feed"), seasons)


def dim_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension, including each season's position in the feed."""
    return _read_feed_table(spark, data_dir, "seasons")


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver dimension, with typed birth date and permanent number columns."""
    return _read_feed_table(spark, data_dir, "drivers")


def dim_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the constructor dimension, including each constructor's position in the feed."""
    return _read_feed_table(spark, data_dir, "constructors")


def dim_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the circuit dimension, with a flattened location and typed coordinates."""
    return _read_feed_table(spark, data_dir, "circuits")


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current race name and date for each season and round."""
    return tables.race_calendar(_read_current_pages(spark, data_dir, "calendar"))


def feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per race result, with race context."""
    return _read_feed_table(spark, data_dir, "results")


def feed_sprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sprint result, with race context."""
    return _read_feed_table(spark, data_dir, "sprint")


def feed_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per qualifying result, with race context."""
    return _read_feed_table(spark, data_dir, "qualifying")


def feed_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pit stop, with race context."""
    return _read_feed_table(spark, data_dir, "pitstops")


def feed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lap and page, with race context and an array of driver timings."""
    return _read_feed_table(spark, data_dir, "laps")


def feed_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings as published after each round."""
    return _read_feed_table(spark, data_dir, "driverStandings")


def feed_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constructor standings as published after each round."""
    return _read_feed_table(spark, data_dir, "constructorStandings")


def race_facts_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all race weekend fact tables, tagging each row with its ``dataset``."""
    current_pages_df, calendar_df = prepare_pages(
        read_table(spark, data_dir, "feed_pages"), tables.RACE_FACTS
    )
    fact_tables = {
        dataset: tables.feed_table(current_pages_df, dataset, calendar_df)
        for dataset in tables.RACE_FACTS
    }
    return columns.stack_tables(fact_tables, "dataset")


def standings_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the driver and constructor standings, tagging each row with its ``dataset``."""
    current_pages_df = _read_current_pages(spark, data_dir, *tables.STANDINGS)
    standings_tables = {
        dataset: tables.feed_table(current_pages_df, dataset)
        for dataset in tables.STANDINGS
    }
    return columns.stack_tables(standings_tables, "dataset")


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw calendar records into one column per nested field, including undeclared fields."""
    return census.flatten_records(
        _read_current_pages(spark, data_dir, "calendar"),
        "calendar",
        ["season", "page_id", "item_no"],
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race results with the source field names normalized by the project's naming rules."""
    results_df = read_records(
        _read_current_pages(spark, data_dir, "results"), "results"
    )
    return columns.normalize_names(
        columns.flatten_structs(results_df.selectExpr(*RACE, "record.*"))
    )


def json_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page size, offset and total from each current page's payload."""
    return audits.extract_paging_metadata(
        _read_current_pages(spark, data_dir, *DATASETS)
    )


def json_pages_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the four reference datasets as JSON files and read their records back as strings, tagged by ``dataset``."""
    landing_dir = f"{output_dir or new_folder(spark, 'feed')}/landed_listing"
    write_landing_pages(
        _read_current_pages(spark, data_dir, *REFERENCE_DATASETS), landing_dir
    )

    def read_reference_dataset(dataset: str) -> DataFrame:
        records_df = unnest_records(
            read_landing_pages(spark, landing_dir, dataset), dataset
        )
        return columns.flatten_structs(records_df.selectExpr(*RECORD_ORDER, "record.*"))

    return columns.stack_tables(
        {dataset: read_reference_dataset(dataset) for dataset in REFERENCE_DATASETS},
        "dataset",
    )


def season_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = RECENT_SEASONS,
) -> DataFrame:
    """Land the per-round responses as JSON files and count the rounds, pages and records in a season range."""
    landing_dir = f"{output_dir or new_folder(spark, 'feed')}/landed_pages"
    write_landing_pages(
        _read_current_pages(spark, data_dir, *PER_ROUND_DATASETS), landing_dir
    )
    return audits.landed_inventory(spark, landing_dir, seasons)


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed response, quarantine the failed ones and list the requests to refetch."""
    pages_df = read_table(spark, data_dir, "feed_pages")
    return audits.quarantine_responses(
        pages_df, output_dir or new_folder(spark, "quarantine")
    )


def feed_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rounds whose landed record count is below the total reported by the feed."""
    return audits.paging_audit(read_table(spark, data_dir, "feed_pages"))


def feed_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the feed's records, including undeclared fields."""
    return census.profile_feed_columns(_read_current_pages(spark, data_dir, *DATASETS))


def feed_full_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the feed tables with columns inferred from their records, and return one row per saved value."""
    pages_df = read_table(spark, data_dir, "feed_pages")
    return census.unpivot_full_tables(
        census.save_full_tables(
            pages_df, f"{output_dir or new_folder(spark, 'feed')}/full"
        ),
        pages_df,
    )


def results_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed and amended results into the existing results table."""
    existing_df, pages_df = read_tables(spark, data_dir, "race_results", "feed_pages")
    return upsert_results(
        existing_df, pages_df, output_dir or new_folder(spark, "results")
    )


def drivers_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed driver records into the existing driver dimension."""
    existing_df, pages_df = read_tables(spark, data_dir, "drivers", "feed_pages")
    return upsert_drivers(
        existing_df, pages_df, output_dir or new_folder(spark, "drivers")
    )
