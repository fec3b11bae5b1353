"""Prepare the results archive for analysis and track competitors' points over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, try_divide

from lapforge.functions.values import flag
from lapforge.operators.columns import fill_with_zero
from lapforge.operators.joins import join_dimension
from lapforge.operators.ordered import OrderedScan, nulls_last, running_sum
from lapforge.operators.statistics import top_k, sum_by_key
from lapforge.paths import escape_glob
from lapforge.runtime import materialize
from lapforge.sources.csv_files import write_csv
from lapforge.sources.imports import import_table, read_with_origin

CONSTRUCTOR_KEY = "constructor_key"


def with_details(
    results: DataFrame, schedule: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Left-join the event and driver dimensions onto the results. Their URL columns become ``url_x`` and ``url_y``."""
    return join_dimension(
        join_dimension(results, schedule, "race_id"), drivers, "driver_key"
    )


def with_efficiency(results: DataFrame) -> DataFrame:
    """Add ``constructor_efficiency``, the points per lap; null if no lap was completed."""
    return results.withColumn("constructor_efficiency", try_divide("points", "laps"))


def with_winner_flag(results: DataFrame) -> DataFrame:
    """Add ``is_winner`` as 0 or 1."""
    return results.withColumn("is_winner", flag(col("position_order") == 1))


def with_cumulative_points(
    results: DataFrame, order: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Add each constructor's all-time cumulative points. Rows with null points get null and do not reset the total."""
    totals = OrderedScan.fit(results, [CONSTRUCTOR_KEY], order).apply(
        results, cumulative_points=running_sum("points")
    )
    return totals.withColumn(
        "cumulative_points", expr("if(points IS NULL, NULL, cumulative_points)")
    )


def cumulative_points_by_date(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute cumulative points per non-null constructor, ordered by event date with nulls last."""
    valid_results = results.filter(col(CONSTRUCTOR_KEY).isNotNull())
    dated = valid_results.join(schedule, "race_id", "left").select(
        "row_id", CONSTRUCTOR_KEY, "event_date", "points"
    )
    return with_cumulative_points(
        materialize(dated), [*nulls_last("event_date"), "row_id"]
    )


def prepare_archive(
    results: DataFrame, schedule: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Fill missing values with 0 and add event and driver details, efficiency, a winner flag and cumulative points.

    Cumulative points follow source file order, not date order. They are computed before the dimension joins,
    while the rows are still narrow.
    """
    enriched = with_details(
        with_cumulative_points(fill_with_zero(results)), schedule, drivers
    )
    prepared = with_winner_flag(with_efficiency(enriched))
    return prepared.selectExpr("* EXCEPT (cumulative_points)", "cumulative_points")


def save_prepared_archive(
    results: DataFrame, schedule: DataFrame, drivers: DataFrame, path: str
) -> DataFrame:
    """Write the output of ``prepare_archive`` as CSV, sorted by event date with nulls last, and return it."""
    prepared = materialize(prepare_archive(results, schedule, drivers))
    write_csv(prepared.orderBy(asc_nulls_last("event_date"), "row_id"), path)
    return prepared


def prepare_csv_archive(
    spark: SparkSession, csv_dir: str, path: str, strict_dates: bool = False
) -> DataFrame:
    """``save_prepared_archive`` of a folder with ``constructor_results.csv``, ``races.csv`` and ``drivers.csv``.

    Each is a file or a folder of files. Ids are taken as given, and a race or driver without one matches nothing.
    With ``strict_dates``, a race date that cannot be read fails the job before anything is saved.
    """
    base_dir = escape_glob(csv_dir)
    required_cols = ["driver_key", "laps", "position_order"]
    results = import_table(
        spark,
        f"{base_dir}/constructor_results.csv",
        "constructor_results",
        required_cols,
    )
    schedule = read_with_origin(
        spark,
        f"{base_dir}/races.csv",
        "event_schedule",
        ["race_id", "event_date"],
        strict_dates,
    )
    drivers = read_with_origin(
        spark, f"{base_dir}/drivers.csv", "drivers", ["driver_key"]
    )
    return save_prepared_archive(
        results,
        *(df.drop("source_order", "origin") for df in (schedule, drivers)),
        path,
    )


def season_totals(
    results: DataFrame, schedule: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Sum points per season and key, excluding results with no matching race."""
    return sum_by_key(
        results.join(schedule.select("race_id", "season"), "race_id"),
        ["season", *keys],
        "points",
        output_col,
    )


def top_competitors(results: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` competitors by all-time points, with their rank as ``place``."""
    return top_k(
        sum_by_key(results, [key], "points", "total_points"), key, "total_points", k
    )


def top_competitor_trend(
    results: DataFrame, schedule: DataFrame, key: str, k: int
) -> DataFrame:
    """Return points per season for the top ``k`` competitors by all-time points."""
    leader_results = results.join(broadcast(top_competitors(results, key, k)), key)
    trend = season_totals(leader_results, schedule, [key, "place"], "season_points")
    return trend.select(key, "place", "season", "season_points")
