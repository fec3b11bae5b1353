"""Queries over the stored results tables, alone or joined with the timing feed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lapforge.functions.text import to_date
from lapforge.keys import DRIVER, ENTRY, RACE, Seasons
from lapforge.operators.columns import stack_tables
from lapforge.operators.dedup import keep_first
from lapforge.plans.results import (
    audits,
    cleaning,
    end_to_end,
    form,
    from_csv,
    lap_links,
    race_pace,
    refresh,
    reports,
    standings,
    teammates,
    training,
)
from lapforge.plans.results.driver_codes import code_report
from lapforge.plans.results.elo import elo_ratings
from lapforge.plans.results.training import PACE_SEASONS
from lapforge.plans.timing.features import (
    read_session_features,
    compute_representative_pace,
)
from lapforge.plans.timing.sessions import FEATURE_SESSIONS
from lapforge.runtime import new_folder
from lapforge.sources.feed import get_current_pages
from lapforge.sources.tables import read_table, read_tables


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = PACE_SEASONS,
    features: str | None = None,
) -> DataFrame:
    """Build and save the training table: one row per driver and race, with all features and three targets.

    Pace features cover only ``seasons``. If a saved ``features`` table is given, no laps or samples are read.
    """
    inputs = training.read_inputs(
        spark, data_dir, training.read_pace(spark, data_dir, seasons, features)
    )
    return training.save_training_table(
        inputs, f"{output_dir or new_folder(spark, 'modelling')}/training_table"
    )


def feed_to_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = PACE_SEASONS,
) -> DataFrame:
    """Build the training table end to end from landed responses and timing sessions, and return its main columns.

    Pace features cover only ``seasons``.
    """
    folder = output_dir or new_folder(spark, "end-to-end")
    return end_to_end.run_all_stages(spark, data_dir, folder, seasons).selectExpr(
        *end_to_end.SUMMARY_COLUMNS
    )


def csv_to_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = PACE_SEASONS,
) -> DataFrame:
    """Export the feed and the features to a CSV folder, and build the training table from those files only.

    Pace features cover only ``seasons``.
    """
    folder = output_dir or new_folder(spark, "csv-path")
    from_csv.export_csv_inputs(spark, data_dir, f"{folder}/csv", seasons)
    training_df = from_csv.training_table_from_csv(
        spark, f"{folder}/csv", f"{folder}/training_table"
    )
    return training_df.selectExpr(*from_csv.SUMMARY_COLUMNS)


def training_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed responses into the saved feed tables and refresh the training table.

    The first call initializes the folder from the stored tables. Later calls need only the new ``feed_pages``.
    """
    store = refresh.ModellingStore(
        spark, f"{output_dir or new_folder(spark, 'modelling')}/modelling_store"
    )
    store.fill(data_dir)
    store.refresh(read_table(spark, data_dir, "feed_pages"))
    return store.read().selectExpr(*refresh.SUMMARY_COLUMNS)


def clean_results(
    spark: SparkSession, data_dir: str, strict_dates: bool = False
) -> DataFrame:
    """Return typed race results with the race date, durations in seconds and finish flags."""
    return cleaning.clean_results(
        read_table(spark, data_dir, "race_results"), strict_dates
    )


def clean_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the qualifying position and the three phase times as numbers."""
    return cleaning.clean_qualifying(read_table(spark, data_dir, "qualifying_results"))


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every duration string in the results tables to seconds."""
    return cleaning.normalize_durations(
        _read_tables_by_name(spark, data_dir, cleaning.DURATION_COLUMNS)
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver standings with position, points and wins parsed as numbers."""
    return cleaning.with_numbers(
        read_table(spark, data_dir, "driver_standings"), "driver_standings"
    )


def parse_dates(
    spark: SparkSession, data_dir: str, strict_dates: bool = False
) -> DataFrame:
    """Return each race's distinct date strings in the results, with their parsed dates."""
    raw_dates = (
        read_table(spark, data_dir, "race_results")
        .select(*RACE, "date_text")
        .distinct()
    )
    return raw_dates.withColumn("race_date", to_date("date_text", strict_dates))


def result_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each result is classified and whether its status indicates a DNF."""
    results = read_table(spark, data_dir, "race_results")
    return cleaning.with_finish_flags(
        results.select("row_id", *ENTRY, "positiontext", "status")
    )


def target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three target labels for each result."""
    results = read_table(spark, data_dir, "race_results").select(
        "row_id", *ENTRY, "pos", "fastestlap_rank"
    )
    return training.with_targets(cleaning.with_numbers(results, "race_results")).drop(
        "pos", "fastestlap_rank"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the results, keeping the first row per race and driver."""
    return keep_first(read_table(spark, data_dir, "race_results"), ENTRY, ["row_id"])


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all results in the training table's sort order."""
    return training.with_sort_number(read_table(spark, data_dir, "race_results"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the results, qualifying and pit stop tables by column name."""
    tables = _read_tables_by_name(
        spark, data_dir, ["race_results", "qualifying_results", "pit_stops"]
    )
    return stack_tables(
        {name: df.withColumnRenamed("driverid", DRIVER) for name, df in tables.items()}
    )


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pit stop count, total and mean duration and first pit lap per race and driver."""
    return cleaning.pit_stop_summary(read_table(spark, data_dir, "pit_stops"))


def driver_standings_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pre-race championship points, wins and rank."""
    return standings.DRIVERS.before_each_row(
        read_table(spark, data_dir, "driver_standings")
    )


def constructor_standings_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's pre-race championship points and rank."""
    return standings.CONSTRUCTORS.before_each_row(
        read_table(spark, data_dir, "constructor_standings")
    )


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published driver standings with the points summed from the results."""
    return standings.reconcile_standings(
        *read_tables(spark, data_dir, "driver_standings", "race_results")
    )


def driver_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map timing codes to driver slugs, and report ambiguous or unmapped codes."""
    return code_report(*read_tables(spark, data_dir, "drivers", "session_laps"))


def session_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot practice and qualifying pace to one row per race and timing code, including unmapped codes."""
    return training.pivot_sessions(
        read_session_features(spark, data_dir), [*RACE, "driver_id"]
    )


def wide_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot practice and qualifying pace to one row per race and driver slug."""
    return training.wide_features(
        read_session_features(spark, data_dir), read_table(spark, data_dir, "drivers")
    )


def feature_left_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join every feature group to the grid position and targets of each driver and race."""
    return training.slim_training_table(training.read_inputs(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that cleaning silently coerces to null."""
    return audits.coercion_audit(
        _read_tables_by_name(spark, data_dir, cleaning.CONVERSIONS)
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate key in the training inputs, the retained row and whether the duplicates conflict."""
    return audits.duplicate_key_audit(
        _read_tables_by_name(spark, data_dir, audits.COMPETITOR_COLUMNS)
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training table rows that have each feature group, per season."""
    return audits.feature_coverage(feature_left_joins(spark, data_dir))


def laps_with_race_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich timing laps with the driver's result, qualifying times and pit summary."""
    laps = lap_links.laps_with_slug(
        *read_tables(spark, data_dir, "session_laps", "drivers")
    )
    facts = read_tables(
        spark, data_dir, "race_results", "qualifying_results", "pit_stops"
    )
    return lap_links.with_race_facts(laps, *facts)


def laps_with_feed_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join race laps from the timing feed to the matching lap timings in the results feed."""
    laps = lap_links.race_laps_with_slug(
        *read_tables(spark, data_dir, "session_laps", "drivers")
    )
    return lap_links.with_feed_timings(
        laps, get_current_pages(read_table(spark, data_dir, "feed_pages"), ["laps"])
    )


def cross_source_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich race laps with the results feed's lap timings, race results, qualifying times and pit stops."""
    facts = read_tables(
        spark, data_dir, "race_results", "qualifying_results", "pit_stops"
    )
    return lap_links.with_race_facts(laps_with_feed_timings(spark, data_dir), *facts)


def pit_stop_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pit stop to its in-lap and out-lap to show the tyre change."""
    return lap_links.pit_stop_laps(
        *read_tables(spark, data_dir, "pit_stops", "session_laps", "drivers")
    )


def teammate_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare qualifying results between drivers of the same constructor over each season."""
    return teammates.qualifying_duels(read_table(spark, data_dir, "qualifying_results"))


def constructor_pit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pit stop durations per constructor and season."""
    return reports.constructor_pit_times(
        *read_tables(spark, data_dir, "pit_stops", "race_results")
    )


def pace_finish_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate practice and qualifying pace with finishing position, per season."""
    results, drivers = read_tables(spark, data_dir, "race_results", "drivers")
    [laps] = FEATURE_SESSIONS.select(
        *read_tables(spark, data_dir, "event_schedule", "session_laps")
    )
    return reports.pace_finish_correlation(
        results, compute_representative_pace(laps), drivers
    )


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's career totals, recent form and circuit history before every race."""
    return form.driver_form(read_table(spark, data_dir, "race_results"))


def sprint_and_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's sprint result, race pace relative to the field and most recent prior race pace."""
    pages = read_table(spark, data_dir, "feed_pages")
    return race_pace.sprint_and_race_pace(
        get_current_pages(pages, race_pace.INPUT_DATASETS)
    )


def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers independently of their cars, using head-to-head results between teammates."""
    return teammates.driver_strength(read_table(spark, data_dir, "race_results"))


def driver_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's Elo rating before and after every race."""
    return elo_ratings(read_table(spark, data_dir, "race_results"))
