"""Season reports that combine the results with pit stops and with practice pace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from lapforge.functions.text import to_number
from lapforge.functions.values import zero_if_tiny
from lapforge.keys import CONSTRUCTOR, DRIVER, ENTRY, RACE, SESSION
from lapforge.operators.joins import lookup
from lapforge.operators.statistics import exact_quantiles, frequency_table, with_rank
from lapforge.plans.results.cleaning import deduplicate_entries
from lapforge.plans.results.driver_codes import with_slug


def constructor_pit_times(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the best, mean and median pit time per constructor and season, excluding long ``m:ss`` stops."""
    timed_stops = stops.select(
        *RACE, col("driverid").alias(DRIVER), to_number("duration").alias("seconds")
    ).na.drop()
    constructors = deduplicate_entries(results, CONSTRUCTOR).na.drop()
    keys = ["season", CONSTRUCTOR]
    aggregates = {
        "stop_count": F.sum("frequency"),
        "best_s": F.min("seconds"),
        "mean_s": expr("sum(seconds * frequency) / sum(frequency)"),
    }
    duration_counts = frequency_table(
        lookup(timed_stops, constructors, ENTRY, "inner"), [*keys, "seconds"]
    )
    season_stats = exact_quantiles(
        duration_counts, keys, "seconds", {"median_s": 0.5}, **aggregates
    )
    return season_stats.select(*keys, *aggregates, "median_s")


def pace_finish_correlation(
    results: DataFrame, pace: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of best-lap rank and finishing position per season and session type.

    ``pace`` has a ``best_lap_s`` per session and ``driver_id``. The correlation is null if either variable is
    constant.
    """
    finishes = deduplicate_entries(results, to_number("pos").alias("finish_pos"))
    pace_with_slug = with_slug(pace, drivers, "driver_id")
    best_laps = pace_with_slug.groupBy(*SESSION, DRIVER).agg(
        avg("best_lap_s").alias("best_lap_s")
    )
    ranked = with_rank(
        best_laps.join(finishes, ENTRY).na.drop(), SESSION, ["best_lap_s"], "pace_rank"
    )
    correlation = when(
        expr("min(pace_rank) < max(pace_rank) AND min(finish_pos) < max(finish_pos)"),
        expr(
            "try_divide(covar_pop(pace_rank, finish_pos), stddev_pop(pace_rank) * stddev_pop(finish_pos))"
        ),
    )
    return ranked.groupBy("season", "session_type").agg(
        count("*").alias("pair_count"), zero_if_tiny(correlation).alias("correlation")
    )
