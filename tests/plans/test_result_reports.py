"""Tests for audits and reports on synthetic results, including dirty data. Expected values are computed by hand."""

import pytest

from lapforge.keys import CONSTRUCTOR, DRIVER
from lapforge.plans.feed.tables import feed_table
from lapforge.plans.results import queries
from lapforge.plans.results.form import driver_form
from lapforge.sources.feed import get_current_pages
from tests.pages import make_page, result
from tests.sessions import make_event, make_stint
from tests.support import assert_rows, collect_sorted_rows, table, write_tables


def make_entry(race: int, driver: str | None, **columns) -> dict:
    return {
        "season": 2023,
        "round": race,
        DRIVER: driver,
        "driverid": driver,
        CONSTRUCTOR: "red",
    } | columns


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory) -> str:
    stops = [
        (1, "ana", "20"),
        (1, "ana", "20"),
        (1, "bo", "23"),
        (2, "ana", "29"),
        (2, "ana", "1:00"),
        (2, "cy", "1"),
    ]
    standings = [
        (1, "ana", "25"),
        (2, "ana", "40"),
        (3, "ana", "30"),
        (1, "bo", "?"),
        (1, "cy", "0"),
        (1, "ana", "9"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        race_results=[
            make_entry(2, "ana", pos="10", points="10"),
            make_entry(1, "bo", pos="R", points=" "),
            make_entry(1, "ana", pos="1", points="25"),
            make_entry(1, "ana", pos="1.0", points="7d"),
            make_entry(2, None, pos="9"),
        ],
        qualifying_results=[make_entry(1, "ana", pos="3")] * 2,
        pit_stops=[
            make_entry(race, driver, duration=duration)
            for race, driver, duration in stops
        ],
        driver_standings=[
            make_entry(race, driver, points=points)
            for race, driver, points in standings
        ],
        constructor_standings=[make_entry(2, None)],
        drivers=[{"driverid": "ana", "code": "ANA"}],
        event_schedule=[make_event()],
        session_laps=make_stint(3),
    )


def test_reconciles_published_points_with_summed_results(spark, season):
    assert_rows(
        queries.standings_reconciliation(spark, season).drop("season"),
        [
            (1, "ana", 25.0, 1, 25.0, "equal"),
            (2, "ana", 40.0, 2, 35.0, "more_published"),
            (3, "ana", 30.0, 2, 35.0, "less_published"),
            (1, "bo", None, 1, 0.0, "unreadable"),
            (1, "cy", 0.0, 0, 0.0, "equal"),
        ],
    )


def test_pit_times_include_duplicates_and_exclude_long_stops_and_unknown_teams(
    spark, season
):
    assert_rows(
        queries.constructor_pit_times(spark, season),
        [(2023, "red", 4, 20.0, 23.0, 21.5)],
    )


def test_coercion_audit_distinguishes_missing_from_rejected_values(spark, season):
    audit_df = queries.coercion_audit(spark, season).filter("rejected_count > 0")
    assert_rows(
        audit_df,
        [
            ("race_results", "pos", "number", 0, 4, 1),
            ("race_results", "points", "number", 2, 2, 1),
            ("pit_stops", "duration", "number", 0, 5, 1),
            ("driver_standings", "points", "number", 0, 5, 1),
        ],
    )


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark, season):
    assert_rows(
        queries.duplicate_key_audit(spark, season).drop("season", "round"),
        [
            ("race_results", "ana", 2, 3, True),
            ("qualifying_results", "ana", 2, 1, False),
            ("driver_standings", "ana", 2, 1, True),
        ],
    )


def test_coverage_counts_matched_rows_per_feature_group(spark, season):
    assert_rows(
        queries.feature_coverage(spark, season), [(2023, 4, 1, 3, 3, 2, 1, 0, 0)]
    )


def test_results_sort_by_numeric_position_with_nulls_last(spark, season):
    numbered_df = queries.sort_nulls_last(spark, season)
    assert collect_sorted_rows(numbered_df, "sort_no", "row_id") == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 5),
        (5, 1),
    ]


def test_driver_form_uses_only_prior_starts(spark):
    results = [
        make_entry(9, "ana", season=2022, pos="1", points="25", circuit_id="ring"),
        make_entry(2, "ana", status="Retired", circuit_id="ring"),
        make_entry(2, "ana", pos="1", points="99"),
        make_entry(10, "ana", pos="4", points="12"),
        make_entry(11, "ana", pos="2", points="18"),
        make_entry(12, "ana", pos="20", circuit_id="ring"),
        make_entry(12, "bo", pos="1", circuit_id="ring"),
        make_entry(1, None, pos="1"),
    ]
    assert_rows(
        driver_form(table(spark, "race_results", results), recent_starts=2).drop(
            "season"
        ),
        [
            (9, "ana", 0, 0, None, None, None, 0, None),
            (2, "ana", 1, 1, 1.0, 25.0, 0.0, 1, 1.0),
            (10, "ana", 2, 1, 1.0, 25.0, 0.5, 0, None),
            (11, "ana", 3, 1, 4.0, 12.0, 0.5, 0, None),
            (12, "ana", 4, 2, 3.0, 15.0, 0.0, 2, 1.0),
            (12, "bo", 0, 0, None, None, None, 0, None),
        ],
    )


def test_parses_circuits_qualifying_and_constructor_standings_pages(spark):
    circuit = {
        "circuitId": "ring",
        "Location": {"lat": " -37.85 ", "long": "east", "country": "Land"},
    }
    standing = {
        "position": "1",
        "points": "44.5",
        "Constructor": {"constructorId": "red", "name": "Red, Inc."},
    }
    pages = [
        make_page(
            "circuits", [circuit, {"circuitId": "bare"}, circuit], page_offset=30
        ),
        make_page("calendar", [{"round": "1", "raceName": "Ring GP"}]),
        make_page("qualifying", [result("stale")]),
        make_page(
            "qualifying",
            [result("ana", Q1="1:30.1", Q3="")],
            [result(None, "2")],
            day=2,
        ),
        make_page("qualifying", [result("bo")], round=7),
        make_page("constructorStandings", [standing, standing, {"points": "0"}]),
    ]
    current_df = get_current_pages(table(spark, "feed_pages", pages))
    assert_rows(
        feed_table(current_df, "circuits").drop(
            "url", "circuitname", "location_locality"
        ),
        [
            (30, "ring", -37.85, None, "Land"),
            (31, "bare", None, None, None),
            (32, "ring", -37.85, None, "Land"),
        ],
    )
    assert_rows(
        feed_table(current_df, "qualifying").select(
            "round", "racename", "circuit_id", DRIVER, "pos", "q1", "q2", "q3"
        ),
        [
            (1, "Ring GP", "ring", "ana", "1", "1:30.1", None, ""),
            (1, "Ring GP", "ring", None, "2", None, None, None),
            (7, None, "ring", "bo", "1", None, None, None),
        ],
    )
    assert_rows(
        feed_table(current_df, "constructorStandings").select(
            "round", "pos", "points", CONSTRUCTOR, "constructor_name"
        ),
        [(1, "1", "44.5", "red", "Red, Inc.")] * 2 + [(1, None, "0", None, None)],
    )
