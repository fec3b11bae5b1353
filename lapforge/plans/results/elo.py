"""Compute Elo ratings over each driver's career.

A race's ratings depend on every earlier race of its entrants, so races that share drivers must be processed in
order. Races that share none, such as those of different championships, are independent. The job finds the
connected components of races linked by drivers and rates them in parallel, one task each. A component too large
for a task is split chronologically: its first half is rated, and those ratings seed its second half. Each half
usually splits into smaller components. A single race too large for a task is rated with distributed aggregations.

Pairs of entrants are never materialized as rows. Actual scores are derived from ranks, and expected scores are
exact sums over the distinct ratings in a race, regardless of its size.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)

from lapforge.functions.text import to_number
from lapforge.keys import DRIVER, ENTRY, RACE
from lapforge.operators.columns import union_by_name
from lapforge.operators.fields import (
    expected_wins,
    with_expected_wins,
    with_rank_counts,
)
from lapforge.operators.graph import label_connected_components
from lapforge.operators.joins import lookup, with_group_aggregates
from lapforge.operators.ordered import OrderedScan, rank
from lapforge.plans.results.cleaning import deduplicate_entries
from lapforge.runtime import materialize, ship_package

INITIAL_RATING = 1500.0
K_FACTOR = 32.0
ELO_SCALE = 400.0
MAX_COMPONENT_ROWS = 1_000_000

_SKILL_PER_POINT = math.log(10) / ELO_SCALE
_ENTRANT_COLUMNS = [*ENTRY, "pos", "rating"]
_RATINGS_SCHEMA = f"season int, round bigint, {DRIVER} string, rating_before double, rating_after double"


def elo_ratings(
    results: DataFrame, max_component_rows: int = MAX_COMPONENT_ROWS
) -> DataFrame:
    """Return each entrant's rating before and after every race in which at least two entrants have a position.

    A race counts as one game against each opponent, with ``K_FACTOR`` divided evenly among those games.
    """
    entrants = deduplicate_entries(results, to_number("pos").alias("pos")).where(
        "pos IS NOT NULL"
    )
    return rate_entrants(
        entrants.withColumn("rating", lit(INITIAL_RATING)), max_component_rows
    )


def rate_entrants(entrants: DataFrame, max_rows: int = MAX_COMPONENT_ROWS) -> DataFrame:
    """Rate ``entrants``, given their non-null positions and their ``rating`` before the first of these races."""
    ship_package(entrants.sparkSession)
    race_key = struct(*RACE)
    aggregates = {
        "size": count("*"),
        "opening": F.min(race_key),
        "closing": F.max(race_key),
    }
    components = with_group_aggregates(
        _with_connected_component(materialize(entrants)), ["circle"], **aggregates
    )
    fits_in_task = col("size") <= max_rows
    is_single_race = col("opening") == col("closing")
    rating_dfs = [
        components.where(fits_in_task)
        .select("circle", *_ENTRANT_COLUMNS)
        .groupBy("circle")
        .applyInPandas(_rate_component, _RATINGS_SCHEMA)
    ]
    oversized = components.where(~fits_in_task)
    has_single_race, has_multi_race = oversized.agg(
        bool_or(is_single_race), bool_or(~is_single_race)
    ).first()
    if has_single_race:
        rating_dfs.append(_rate_independent_races(oversized.where(is_single_race)))
    if has_multi_race:
        rating_dfs.append(_rate_in_halves(oversized.where(~is_single_race), max_rows))
    return union_by_name(rating_dfs)


def _rate_in_halves(components: DataFrame, max_rows: int) -> DataFrame:
    race_key = struct(*RACE)
    ranked = OrderedScan.fit(components, ["circle"], RACE).apply(
        components, place=rank()
    )
    is_first_half = (col("place") <= col("size") / 2) & (race_key < col("closing"))
    first_half_ratings = materialize(
        rate_entrants(ranked.where(is_first_half).select(*_ENTRANT_COLUMNS), max_rows)
    )
    latest_ratings = first_half_ratings.groupBy(DRIVER).agg(
        max_by("rating_after", race_key).alias("latest")
    )
    second_half = lookup(
        ranked.where(~is_first_half), latest_ratings, [DRIVER]
    ).withColumn("rating", coalesce("latest", "rating"))
    return first_half_ratings.union(
        rate_entrants(second_half.select(*_ENTRANT_COLUMNS), max_rows)
    )


def _rate_independent_races(entrants: DataFrame) -> DataFrame:
    """Rate races that share no entrants, each with ``size`` rows, without loading a whole race into one task."""
    skill = col("rating") * _SKILL_PER_POINT
    scored = with_expected_wins(
        with_rank_counts(entrants, RACE, "pos"), RACE, skill, "expected"
    )
    rating_after = expr(
        f"rating + {K_FACTOR} * (size - ahead - level / 2 - expected) / (size - 1)"
    )
    return scored.select(
        *ENTRY, col("rating").alias("rating_before"), rating_after.alias("rating_after")
    )


def _with_connected_component(entrants: DataFrame) -> DataFrame:
    """Label components by linking each driver's races to one anchor race. Hash collisions harmlessly merge components."""
    races = entrants.withColumn("circle", xxhash64(*RACE))
    anchors = races.groupBy(DRIVER).agg(F.min("circle").alias("anchor"))
    return label_connected_components(
        races, "circle", lookup(races, anchors, [DRIVER]).select("circle", "anchor")
    )


def _rate_component(entrants: pd.DataFrame) -> pd.DataFrame:
    entrants = entrants[entrants.duplicated(RACE, keep=False)].sort_values(
        [*RACE, "pos", DRIVER]
    )
    driver_idx, _ = pd.factorize(entrants[DRIVER])
    positions = entrants["pos"].to_numpy()
    ratings, before, after = np.empty((3, len(entrants)))
    ratings[driver_idx] = entrants["rating"]
    race_offsets = np.flatnonzero(~entrants.duplicated(RACE))
    for race in map(slice, race_offsets, [*race_offsets[1:], len(entrants)]):
        before[race] = ratings[driver_idx[race]]
        # Both scores include 0.5 for the self-comparison, which cancels out in the difference.
        score_diff = _actual_scores(positions[race]) - _expected_scores(before[race])
        ratings[driver_idx[race]] = after[race] = before[
            race
        ] + K_FACTOR * score_diff / (len(score_diff) - 1)
    return entrants[ENTRY].assign(rating_before=before, rating_after=after)


def _expected_scores(ratings: np.ndarray) -> np.ndarray:
    skills, inverse, frequencies = np.unique(
        ratings * _SKILL_PER_POINT, return_inverse=True, return_counts=True
    )
    return expected_wins(skills, skills, frequencies)[inverse]


def _actual_scores(sorted_positions: np.ndarray) -> np.ndarray:
    ahead, ahead_or_tied = (
        np.searchsorted(sorted_positions, sorted_positions, side)
        for side in ("left", "right")
    )
    return len(sorted_positions) - (ahead + ahead_or_tied) / 2
