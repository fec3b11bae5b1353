"""Combine the typed archive and the results feed into one table covering all seasons."""

from pyspark.sql import DataFrame

from lapforge.keys import CONSTRUCTOR, DRIVER, RACE
from lapforge.operators.columns import stack_tables
from lapforge.operators.joins import lookup
from lapforge.plans.results.cleaning import clean_results

COLUMNS = f"""source_table row_id race_id season round racename race_date {DRIVER} {CONSTRUCTOR} pos positiontext grid
    points laps status""".split()


def all_time_results(
    archive: DataFrame, schedule: DataFrame, drivers: DataFrame, results: DataFrame
) -> DataFrame:
    """Union all rows of the archive and the cleaned results, using the feed's column names.

    The archive keeps its types until the union, where its numeric constructor IDs and positions are cast to strings to
    match the feed's slugs and letter codes. Results with an unmatched race or driver have nulls in those columns.
    """
    races = schedule.selectExpr(
        "race_id", *RACE, "event_name AS racename", "event_date AS race_date"
    )
    driver_slugs = drivers.selectExpr("driver_key", f"driverid AS {DRIVER}")
    enriched = lookup(
        lookup(archive, races, ["race_id"]), driver_slugs, ["driver_key"]
    ).selectExpr(
        "*",
        f"constructor_key AS {CONSTRUCTOR}",
        "position_order AS pos",
        "position_order AS positiontext",
    )
    return stack_tables(
        {"constructor_results": enriched, "race_results": clean_results(results)}
    ).select(*COLUMNS)
