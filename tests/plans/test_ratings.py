"""Tests that compare ratings with naive pairwise implementations. The races and malformed values are synthetic."""

import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from lapforge.functions.sql import number
from lapforge.keys import CONSTRUCTOR, DRIVER
from lapforge.plans.results.elo import elo_ratings, rate_entrants
from lapforge.plans.results.queries import driver_elo
from lapforge.plans.results.teammates import (
    DRIVERS_PER_BLOCK,
    driver_strength,
    build_lineups,
    qualifying_duels,
    pair_teammates,
)
from tests.support import assert_rows, connect_duckdb, make_df, table


def reference_elo(
    results: list[tuple], initial_ratings: dict | None = None
) -> list[tuple]:
    """Compute Elo ratings one pair at a time from ``(season, round, driver, position)`` rows in source order."""
    races = defaultdict(dict)
    for season, race, driver, position in results:
        races[season, race].setdefault(driver, position)
    ratings = defaultdict(lambda: 1500.0, initial_ratings or {})
    history = []
    for race, entries in sorted(races.items()):
        positions = {
            driver: position
            for driver, position in entries.items()
            if None not in (driver, position)
        }
        if len(positions) < 2:
            continue
        pre_race = {driver: ratings[driver] for driver in positions}
        for a, b in combinations(positions, 2):
            score = (
                0.5
                if positions[a] == positions[b]
                else float(positions[a] < positions[b])
            )
            delta = (
                32
                / (len(positions) - 1)
                * (score - 1 / (1 + 10 ** ((pre_race[b] - pre_race[a]) / 400)))
            )
            ratings[a] += delta
            ratings[b] -= delta
        history += [
            (*race, driver, pre_race[driver], ratings[driver]) for driver in positions
        ]
    return history


def make_results_df(spark, rows: list[tuple]):
    columns = ("season", "round", DRIVER, "pos")
    return table(
        spark,
        "race_results",
        [dict(zip(columns, (*row[:3], str(row[3])))) for row in rows],
    )


def test_elo_matches_reference_on_sample_tables(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        results = connection.sql(
            f"SELECT season, round, {DRIVER}, {number('pos')} FROM race_results ORDER BY row_id"
        )
        assert_rows(driver_elo(spark, data_dir), reference_elo(results.fetchall()))


@pytest.mark.parametrize("max_circle_rows", [1000, 24])
def test_elo_handles_ties_duplicates_single_entrants_and_transfers(
    spark, max_circle_rows
):
    rng = random.Random(3)
    rows = [
        (
            season,
            series * 100 + race,
            f"{series}-{i}",
            rng.choice([1, 2, 2, 3, 4, 5, None]),
        )
        for season in (2022, 2023)
        for series in range(3)
        for race in (1, 2)
        for i in (0, 1, 2, 3, 3)
    ]
    rows += [
        (2023, 102, "0-0", 1),
        (2023, 50, "0-1", 1),
        (2023, 60, "alone", 1),
        (2022, 1, None, 1),
    ]
    assert_rows(
        elo_ratings(make_results_df(spark, rows), max_circle_rows), reference_elo(rows)
    )


@pytest.mark.parametrize("max_circle_rows", [10_000, 290])
def test_elo_handles_large_race_with_unequal_ratings(spark, max_circle_rows):
    rows = [(2022, race, f"driver-{i}", i) for race in range(70) for i in range(4)]
    rows += [(2023, 1, f"driver-{i}", i * 7 % 50) for i in range(300)]
    assert_rows(
        elo_ratings(make_results_df(spark, rows), max_circle_rows), reference_elo(rows)
    )


@pytest.mark.parametrize("max_circle_rows", [10_000, 50])
def test_elo_matches_reference_across_race_sizes_with_extreme_ratings(
    spark, max_circle_rows
):
    rng = random.Random(4)
    sizes = (64, 65, 192, 193, 1100)
    rows = [
        (2023, size, f"{size}-{i}", float(i % 40))
        for size in sizes
        for i in range(size)
    ]
    initial_ratings = {
        driver: rng.choice([1500.0, *[rng.uniform(-20_000, 20_000)] * 30])
        for _, _, driver, _ in rows
    }
    schema = f"season int, round bigint, {DRIVER} string, pos double, rating double"
    entrants_df = make_df(
        spark, schema, [(*row, initial_ratings[row[2]]) for row in rows]
    )
    assert_rows(
        rate_entrants(entrants_df, max_circle_rows),
        reference_elo(rows, initial_ratings),
    )


def test_splitting_large_lineup_into_blocks_preserves_all_pairs(spark):
    slugs = [f"driver-{i}" for i in range(9)]
    rows = [{DRIVER: slug, CONSTRUCTOR: "big"} for slug in slugs] + [
        {DRIVER: "x"},
        {DRIVER: "y"},
    ]
    pairs_df = pair_teammates(
        build_lineups(table(spark, "race_results", rows, season=2023, round=1)),
        drivers_per_block=2,
    )
    assert_rows(
        pairs_df.selectExpr(f"a.{DRIVER} AS a", f"b.{DRIVER} AS b"),
        combinations(slugs, 2),
    )


def test_driver_strength_matches_pairwise_reference_for_large_lineups(spark):
    sizes = (DRIVERS_PER_BLOCK, DRIVERS_PER_BLOCK + 1, DRIVERS_PER_BLOCK + 6, 192, 193)
    races = {size: {f"driver-{i}": i * 7 % 50 for i in range(size)} for size in sizes}
    races |= {race: {"driver-1": 1, "driver-2": 2, "guest": race} for race in (2, 3, 4)}
    duels = defaultdict(list)
    for positions in races.values():
        for driver, opponent in permutations(positions, 2):
            if positions[driver] != positions[opponent]:
                duels[driver].append(
                    (opponent, positions[driver] < positions[opponent])
                )
    wins = {
        driver: sum(won for _, won in outcomes) for driver, outcomes in duels.items()
    }
    strengths = dict.fromkeys(duels, 1.0)
    for _ in range(3):
        strengths = {
            driver: (wins[driver] + 1)
            / (
                2 / (strength + 1)
                + sum(1 / (strength + strengths[rival]) for rival, _ in duels[driver])
            )
            for driver, strength in strengths.items()
        }

    rows = [
        {"round": race, DRIVER: driver, "positiontext": str(position)}
        for race, positions in races.items()
        for driver, position in [
            *positions.items(),
            ("retired", "R"),
            (None, 1),
            ("driver-1", 99),
        ]
    ]
    assert_rows(
        driver_strength(
            table(spark, "race_results", rows, season=2023, **{CONSTRUCTOR: "spec"}),
            steps=3,
        ),
        [
            (driver, len(duels[driver]), wins[driver], strengths[driver])
            for driver in duels
        ],
    )


def test_qualifying_duel_uses_last_phase_where_both_drivers_set_a_time(spark):
    rows = [
        {"round": 1, DRIVER: "ana", "q1": "1:40", "q2": "1:20", "q3": "1:10"},
        {"round": 1, DRIVER: "Zed", "q1": "1:30", "q2": "1:40", "q3": "-1:10"},
        {"round": 2, DRIVER: "ana", "q1": "90"},
        {"round": 2, DRIVER: "Zed", "q1": "1:30"},
        {"round": 3, DRIVER: "ana", "q1": "90"},
        {"round": 3, DRIVER: "Zed", "q1": "no time"},
        {"round": 3, DRIVER: "Zed", "q1": "80"},
    ]
    duels_df = qualifying_duels(
        table(spark, "qualifying_results", rows, season=2023, **{CONSTRUCTOR: "red"})
    )
    assert_rows(duels_df, [(2023, "red", "Zed", "ana", 2, 0, 1, 1.125)])
