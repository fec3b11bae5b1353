"""Queries over the results archive, ``constructor_results``."""

from pyspark.sql import DataFrame, SparkSession

from lapforge.operators import statistics
from lapforge.operators.columns import fill_with_zero
from lapforge.plans.archive import all_time, analysis
from lapforge.plans.archive.analysis import CONSTRUCTOR_KEY
from lapforge.runtime import new_folder
from lapforge.sources.tables import read_table, read_tables, save_and_reread

PREVIEW_ROWS = 5
LEAGUE_TABLE_PLACES = 10
TREND_PLACES = 5


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "constructor_results")


def _read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_schedule")


def constructor_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the zero-filled archive with race and driver details, efficiency, a winner flag and cumulative points."""
    input_dfs = read_tables(
        spark, data_dir, "constructor_results", "event_schedule", "drivers"
    )
    return analysis.save_prepared_archive(
        *input_dfs, f"{output_dir or new_folder(spark, 'archive')}/prepared_results"
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the archive in file order."""
    return _read_archive(spark, data_dir).orderBy("row_id").limit(PREVIEW_ROWS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of each column."""
    return statistics.column_profile(_read_archive(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every column except ``row_id``."""
    archive_df = _read_archive(spark, data_dir).drop("row_id")
    return statistics.describe(archive_df, archive_df.columns)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all nulls in the archive with 0, including those in key columns."""
    return fill_with_zero(_read_archive(spark, data_dir))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archive rows that contain any null, as an alternative to ``fill_nulls``."""
    return _read_archive(spark, data_dir).na.drop()


def dimension_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw archive with each result's event and driver details."""
    return analysis.with_details(
        *read_tables(
            spark, data_dir, "constructor_results", "event_schedule", "drivers"
        )
    )


def points_per_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the points earned per completed lap to each result."""
    return analysis.with_efficiency(_read_archive(spark, data_dir))


def winner_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a race winner flag to each result."""
    return analysis.with_winner_flag(_read_archive(spark, data_dir))


def points_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of points per result with 30 equal-width bins."""
    return statistics.histogram(fill_nulls(spark, data_dir), "points")


def points_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of points per result, scaled to overlay the histogram."""
    return statistics.density_curve(fill_nulls(spark, data_dir), "points")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of completed laps per result with 30 equal-width bins, excluding nulls."""
    return statistics.histogram(_read_archive(spark, data_dir), "laps")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of completed laps per result, scaled to overlay the histogram."""
    return statistics.density_curve(_read_archive(spark, data_dir), "laps")


def constructor_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per constructor, most frequent first."""
    return statistics.value_counts(fill_nulls(spark, data_dir), CONSTRUCTOR_KEY)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts per driver, most frequent first, excluding null keys."""
    return statistics.value_counts(_read_archive(spark, data_dir), "driver_key")


def points_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all-time points per constructor."""
    return statistics.sum_by_key(
        fill_nulls(spark, data_dir), [CONSTRUCTOR_KEY], "points", "total_points"
    )


def season_points_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per constructor and season."""
    results_df = fill_nulls(spark, data_dir)
    return analysis.season_totals(
        results_df, _read_schedule(spark, data_dir), [CONSTRUCTOR_KEY], "total_points"
    )


def top_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten constructors by all-time points."""
    return analysis.top_competitors(
        fill_nulls(spark, data_dir), CONSTRUCTOR_KEY, LEAGUE_TABLE_PLACES
    )


def top_k_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by all-time points, excluding null keys."""
    return analysis.top_competitors(
        _read_archive(spark, data_dir), "driver_key", LEAGUE_TABLE_PLACES
    )


def top_constructor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per season for the top five constructors by all-time points."""
    return analysis.top_competitor_trend(
        fill_nulls(spark, data_dir),
        _read_schedule(spark, data_dir),
        CONSTRUCTOR_KEY,
        TREND_PLACES,
    )


def top_k_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per season for the top five drivers by all-time points."""
    return analysis.top_competitor_trend(
        _read_archive(spark, data_dir),
        _read_schedule(spark, data_dir),
        "driver_key",
        TREND_PLACES,
    )


def cumulative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative points per non-null constructor key in file order; null where ``points`` is null."""
    results_df = _read_archive(spark, data_dir).filter(f"{CONSTRUCTOR_KEY} IS NOT NULL")
    return analysis.with_cumulative_points(
        results_df.select("row_id", CONSTRUCTOR_KEY, "points")
    )


def cumulative_points_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative points per non-null constructor key, ordered by event date."""
    return analysis.cumulative_points_by_date(
        _read_archive(spark, data_dir), _read_schedule(spark, data_dir)
    )


def all_time_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the union of the archive and the feed's race results, aligning their column names and types."""
    input_dfs = read_tables(
        spark,
        data_dir,
        "constructor_results",
        "event_schedule",
        "drivers",
        "race_results",
    )
    path = f"{output_dir or new_folder(spark, 'archive')}/all_time_results"
    return save_and_reread(all_time.all_time_results(*input_dfs), path)
