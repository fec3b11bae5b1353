"""Reports built from the latest version of each lap: stints, ideal laps, position changes and the leaderboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    max_by,
    min_by,
    regr_slope,
    struct,
    when,
)

from lapforge.functions.values import flag, micros_to_seconds, zero_if_tiny
from lapforge.keys import CAR, RACE, SESSION
from lapforge.operators.ordered import (
    OrderedScan,
    preceding_last,
    preceding_min,
    nulls_last,
    rank,
    running_sum,
)
from lapforge.operators.statistics import with_rank
from lapforge.plans.timing.laps import SECTORS, is_clean, get_latest_lap_versions
from lapforge.runtime import materialize

MIN_LAPS_FOR_TREND = 3


def summarize_tyre_stints(laps: DataFrame) -> DataFrame:
    """Summarize each car's stints, including mean clean lap time and tyre degradation in seconds per lap.

    A stint starts on the car's first lap and on every later lap with a pit exit.
    """
    latest_laps = get_latest_lap_versions(
        laps,
        "compound",
        flag(col("pit_out_us").isNotNull()).alias("leaves_pits"),
        when(is_clean(), micros_to_seconds("lap_time_us")).alias("clean_s"),
    )
    with_pit_exits = OrderedScan.fit(laps, CAR, ["lap_number"]).apply(
        latest_laps,
        pit_exits=running_sum("leaves_pits"),
        opening_lap=preceding_min(struct("lap_number", "leaves_pits")),
    )
    stint_no = expr(
        "int(1 + pit_exits - coalesce(opening_lap.leaves_pits, leaves_pits)) AS stint_no"
    )
    slope = zero_if_tiny(regr_slope("clean_s", "lap_number"))
    return with_pit_exits.groupBy(*CAR, stint_no).agg(
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        count("*").alias("lap_count"),
        expr(
            "min_by(compound, lap_number) FILTER (WHERE compound IS NOT NULL) AS compound"
        ),
        count("clean_s").alias("timed_clean_laps"),
        avg("clean_s").alias("mean_lap_s"),
        when(count("clean_s") >= MIN_LAPS_FOR_TREND, slope).alias("degradation_s"),
    )


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Compute each car's ideal lap (the sum of its best clean sectors), the gap to its best lap, and its rank."""
    clean_laps = get_latest_lap_versions(
        laps, "lap_time_us", *SECTORS, is_clean().alias("is_clean")
    ).filter("is_clean")
    ideal_laps = (
        clean_laps.groupBy(*CAR)
        .agg(
            sum(map(F.min, SECTORS)).alias("ideal_lap_us"),
            F.min("lap_time_us").alias("best_lap_us"),
        )
        .filter("ideal_lap_us IS NOT NULL")
        .withColumn("unused_us", expr("best_lap_us - ideal_lap_us"))
    )
    return with_rank(ideal_laps, SESSION, ["ideal_lap_us"], "place")


def compute_position_changes(laps: DataFrame) -> DataFrame:
    """Compute lap-to-lap positions gained and lost, and laps led, for each car in each race."""
    race_laps = laps.filter("session_type = 'R'")
    car_key = [*RACE, "driver_number"]
    positions = get_latest_lap_versions(race_laps, "pos").filter("pos IS NOT NULL")
    with_previous_pos = OrderedScan.fit(race_laps, car_key, ["lap_number"]).apply(
        positions, previous_pos=preceding_last("pos")
    )
    return with_previous_pos.groupBy(*car_key).agg(
        min_by("pos", "lap_number").alias("first_pos"),
        max_by("pos", "lap_number").alias("last_pos"),
        expr("sum(greatest(bigint(previous_pos) - pos, 0)) AS places_gained"),
        expr("sum(greatest(bigint(pos) - previous_pos, 0)) AS places_lost"),
        expr("count_if(pos = 1) AS laps_led"),
    )


def build_leaderboard(latest_laps: DataFrame) -> DataFrame:
    """Return each car's best lap time, rank and gap to the session best. Expects one row per lap.

    Cars without a timed lap are ranked last, with ``timed_laps`` 0.
    """
    best_lap = expr(
        "min_by(lap_number, (lap_time_us, lap_number)) FILTER (WHERE lap_time_us IS NOT NULL)"
    )
    car_stats = materialize(
        latest_laps.groupBy(*CAR).agg(
            count("lap_time_us").alias("timed_laps"),
            F.min("lap_time_us").alias("best_lap_us"),
            best_lap.alias("best_lap_number"),
        )
    )
    best_lap_scan = OrderedScan.fit(car_stats, SESSION, nulls_last("best_lap_us"))
    return best_lap_scan.apply(
        car_stats, place=rank(), leader_us=preceding_min("best_lap_us")
    ).selectExpr(
        *car_stats.columns,
        "int(place) AS place",
        "best_lap_us - least(leader_us, best_lap_us) AS gap_us"
    )
