"""Enrich laps and telemetry samples with weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from lapforge.functions.values import micros_to_seconds
from lapforge.keys import SESSION
from lapforge.operators.statistics import exact_quantiles
from lapforge.operators.temporal import asof_join
from lapforge.plans.timing.laps import is_clean


def with_weather(df: DataFrame, weather: DataFrame, time_column: str) -> DataFrame:
    """As-of join each row to its session's latest weather reading at or before ``time_column``.

    There is no limit on the age of a reading. Unmatched rows get null weather columns.
    """
    readings = weather.withColumnRenamed("time_us", "weather_time_us")
    return asof_join(df, readings, SESSION, time_column, "weather_time_us")


def compute_wet_dry_pace(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the median clean lap time per session and compound, split by rainfall at the start of the lap."""
    clean_laps = laps.filter(is_clean()).filter("lap_time_us IS NOT NULL")
    laps_with_conditions = with_weather(clean_laps, weather, "lap_start_us").selectExpr(
        *SESSION,
        "coalesce(compound, 'UNKNOWN') AS compound",
        "CASE rainfall WHEN true THEN 'wet' WHEN false THEN 'dry' ELSE 'unknown' END AS conditions",
        "lap_time_us",
        "track_temp",
    )
    group_keys = [*SESSION, "compound", "conditions"]
    lap_time_frequencies = laps_with_conditions.groupBy(
        *group_keys, micros_to_seconds("lap_time_us").alias("lap_s")
    ).agg(
        count("*").alias("frequency"),
        F.sum("track_temp").alias("temperature_sum"),
        count("track_temp").alias("temperature_count"),
    )
    return exact_quantiles(
        lap_time_frequencies,
        group_keys,
        "lap_s",
        {"median_lap_s": 0.5},
        lap_count=F.sum("frequency"),
        mean_track_temp=try_divide(
            F.sum("temperature_sum"), F.sum("temperature_count")
        ),
    ).select(*group_keys, "lap_count", "median_lap_s", "mean_track_temp")
