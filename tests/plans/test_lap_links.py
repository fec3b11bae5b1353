"""Tests for joins between the two feeds, using a synthetic race weekend and hand-calculated expected values."""

from datetime import datetime

import pytest

from lapforge.keys import CONSTRUCTOR, DRIVER
from lapforge.plans.results import queries
from tests.pages import make_page
from tests.sessions import make_lap, to_micros
from tests.support import assert_rows, write_tables


@pytest.fixture(scope="module")
def weekend(spark, tmp_path_factory) -> str:
    race_key = {"season": 2023, "round": 1}
    ana = race_key | {DRIVER: "ana"}
    bo = race_key | {DRIVER: "bo"}
    race_session = {"session_type": "R"}
    pit_stop = race_key | {"driverid": "ana", "stop_no": 1}

    def make_feed_lap(lap_number: str, position: str, time: str) -> dict:
        return {
            "number": lap_number,
            "Timings": [{"driverId": "ana", "position": position, "time": time}],
        }

    return write_tables(
        tmp_path_factory.mktemp("weekend"),
        drivers=[
            {"driverid": slug, "code": code}
            for slug, code in [("old", "ANA"), ("ana", "ANA"), ("bo", "BO")]
        ],
        session_laps=[
            make_lap(1, 0, 90, 90, compound="SOFT", **race_session),
            make_lap(2, 90, 200, 110, compound="WRONG", **race_session),
            make_lap(
                2,
                90,
                200,
                111,
                compound="HARD",
                received_at=datetime(2024, 1, 1),
                **race_session
            ),
            make_lap(
                1, 0, 95, None, driver_code="BO", driver_number="8", **race_session
            ),
            make_lap(1, 0, 80, 80, session_type="Q"),
            make_lap(1, 0, 99, driver_code="ana", **race_session),
            make_lap(1, 0, 99, driver_code=None, **race_session),
        ],
        race_results=[
            ana | {CONSTRUCTOR: "red", "pos": " 2 ", "points": "NA"},
            ana | {"pos": "1"},
        ],
        qualifying_results=[bo | {"pos": "5", "q1": "1:20.5"}],
        pit_stops=[
            pit_stop | {"lap": "1", "duration": "21.5"},
            pit_stop | {"lap": "2.0", "duration": "20:00"},
            pit_stop | {"lap": "x", "stop_no": None},
            pit_stop | {"lap": "1", "driverid": None},
        ],
        feed_pages=[
            make_page(
                "laps",
                [make_feed_lap("1", "9", "9:99"), make_feed_lap("2", "x", "1:50")],
                page_offset=100,
                **race_key
            ),
            make_page("laps", [make_feed_lap("1", "3", "1:30.25")], **race_key),
        ],
    )


def test_laps_with_known_driver_code_join_first_race_facts_without_fanout(
    spark, weekend
):
    columns = [
        "row_id",
        DRIVER,
        CONSTRUCTOR,
        "finish_pos",
        "points",
        "q1_s",
        "pitstop_count",
        "pit_duration_total_s",
    ]
    ana_facts = ("ana", "red", 2.0, None, None, 2, 21.5)
    assert_rows(
        queries.laps_with_race_facts(spark, weekend).select(columns),
        [
            (1, *ana_facts),
            (2, *ana_facts),
            (3, *ana_facts),
            (4, "bo", None, None, None, 80.5, None, None),
            (5, *ana_facts),
        ],
    )


def test_race_lap_joins_first_matching_feed_timing(spark, weekend):
    columns = ["row_id", "is_matched", "feed_pos", "feed_time_s", "difference_ms"]
    expected = [
        (1, True, 3.0, 90.25, 250),
        (2, True, None, 110.0, 0),
        (3, True, None, 110.0, -1000),
    ]
    expected.append((4, False, None, None, None))
    assert_rows(
        queries.laps_with_feed_timings(spark, weekend).select(columns), expected
    )
    assert_rows(
        queries.cross_source_join(spark, weekend).select(
            *columns, "finish_pos", "quali_position"
        ),
        [(*row, *((2.0, None) if row[1] else (None, 5.0))) for row in expected],
    )


def test_pit_stop_joins_latest_in_lap_and_out_lap_versions(spark, weekend):
    assert_rows(
        queries.pit_stop_laps(spark, weekend).drop("season", "round"),
        [
            (1, "ana", 1.0, "SOFT", to_micros(90), "HARD", to_micros(111)),
            (2, "ana", 2.0, "HARD", to_micros(111), None, None),
            (3, "ana", None, None, None, None, None),
            (4, None, 1.0, None, None, None, None),
        ],
    )
