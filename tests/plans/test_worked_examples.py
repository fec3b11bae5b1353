"""Tests that check small queries against hand-computed values. All names and responses are synthetic."""

import json
import math

from lapforge.catalog import QUERIES
from tests.pages import make_page, result
from tests.sessions import make_lap
from tests.support import assert_rows, collect_sorted_rows, write_tables

ARCHIVE_ROW = {
    "race_id": 1,
    "constructor_key": 2,
    "driver_key": 3,
    "points": 0.0,
    "laps": 0,
    "position_order": 9,
}


def test_dim_constructors_preserves_feed_offsets(spark, tmp_path):
    alpha = {
        "constructorId": "alpha",
        "url": "a",
        "name": "Älpha",
        "nationality": "Swiss",
        "founded": "1950",
    }
    pages = [
        make_page("constructors", [{"constructorId": "superseded"}]),
        make_page("constructors", [alpha, alpha], day=2),
        make_page("constructors", [], page_offset=30),
        make_page("constructors", [{"constructorId": "beta"}], page_offset=60),
        make_page(
            "constructors",
            [{"constructorId": "refused"}],
            page_offset=60,
            day=3,
            http_status=500,
        ),
    ]
    assert_rows(
        QUERIES["dim_constructors"](spark, write_tables(tmp_path, feed_pages=pages)),
        [
            (0, "alpha", "a", "Älpha", "Swiss"),
            (1, "alpha", "a", "Älpha", "Swiss"),
            (60, "beta", None, None, None),
        ],
    )


def test_sprint_rows_get_race_from_calendar_and_circuit_from_page(spark, tmp_path):
    fastest_lap = {
        "rank": "1",
        "Time": {"time": "1:20.5"},
        "AverageSpeed": {"speed": "201.3"},
    }
    pages = [
        make_page(
            "calendar",
            [
                {
                    "season": "2024",
                    "round": "1",
                    "raceName": "Opening Prix",
                    "date": "2024-03-02",
                }
            ],
        ),
        make_page(
            "sprint",
            [result("ana", number="7", FastestLap=fastest_lap), result("bo", "2")],
        ),
        make_page("sprint", [result("cy")], round=2),
        make_page("results", [result("not in the sprint")]),
    ]
    sprint_df = QUERIES["feed_sprint"](spark, write_tables(tmp_path, feed_pages=pages))
    race_cols = ["round", "racename", "date_text", "circuit_location"]
    assert_rows(
        sprint_df.select(
            *race_cols,
            "driver_driverid",
            "pos",
            "car_number",
            "fastestlap_avgspeed_speed"
        ),
        [
            (1, "Opening Prix", "2024-03-02", "Town", "ana", "1", "7", "201.3"),
            (1, "Opening Prix", "2024-03-02", "Town", "bo", "2", None, None),
            (2, None, None, "Town", "cy", "1", None, None),
        ],
    )


def test_json_path_extract_returns_null_for_missing_or_invalid_pagination_fields(
    spark, tmp_path
):
    bodies = [
        {"MRData": {"limit": "30", "offset": "0", "total": "77"}},
        {"MRData": {"total": "many"}},
        {"other": {}},
    ]
    pages = [
        make_page("seasons", [], page_offset=offset, payload=json.dumps(body))
        for offset, body in enumerate(bodies)
    ]
    pages.append(
        make_page("seasons", [], page_offset=3, payload='{"MRData": {"limit": "30"')
    )
    pagination_df = QUERIES["json_path_extract"](
        spark, write_tables(tmp_path, feed_pages=pages)
    )
    assert_rows(
        pagination_df.select(
            "page_id", "stated_limit", "stated_offset", "stated_total"
        ),
        [(1, 30, 0, 77), (2, None, None, None), (3, None, None, None)],
    )


def test_drop_nulls_keeps_zero_and_drops_null_and_nan(spark, tmp_path):
    rows = [
        ARCHIVE_ROW | overrides
        for overrides in (
            {},
            {"laps": None},
            {"points": math.nan},
            {"race_id": None},
            {},
        )
    ]
    complete_df = QUERIES["drop_nulls"](
        spark, write_tables(tmp_path, constructor_results=rows)
    )
    assert_rows(complete_df, [(1, 1, 2, 3, 0.0, 0, 9), (5, 1, 2, 3, 0.0, 0, 9)])


def test_head_rows_sorts_by_row_id_regardless_of_storage_order(spark, tmp_path):
    rows = [
        ARCHIVE_ROW | {"row_id": row_id, "points": math.nan}
        for row_id in (70, 8, 100, -1, 9, 30, 10)
    ]
    preview_df = QUERIES["head_rows"](
        spark, write_tables(tmp_path, constructor_results=rows)
    )
    assert [(row.row_id, row.points) for row in preview_df.collect()] == [
        (key, None) for key in (-1, 8, 9, 10, 30)
    ]


def test_driver_code_counts_are_case_sensitive(spark, tmp_path):
    driver_codes = [("ana", "ANA"), ("anatol", "ANA"), ("bo", "BOB"), ("early", None)]
    drivers = [{"driverid": slug, "code": code} for slug, code in driver_codes]
    laps = [
        make_lap(1, 0, 90, driver_code=code)
        for code in ("ANA", "ANA", "ANA", "ana", None)
    ]
    input_dir = write_tables(
        tmp_path,
        drivers=drivers,
        session_laps=[*laps, make_lap(1, 0, 90, session_type="Q")],
    )
    report_df = QUERIES["driver_code_lookup"](spark, input_dir)
    assert_rows(
        report_df, [("ANA", "anatol", 2, 4), ("BOB", "bo", 1, 0), ("ana", None, 0, 1)]
    )
    entrants = collect_sorted_rows(QUERIES["distinct_keys"](spark, input_dir))
    assert entrants == [
        (2023, 1, "FP2", "ANA"),
        (2023, 1, "FP2", "ana"),
        (2023, 1, "Q", "ANA"),
    ]


def test_normalize_durations_reports_source_table_row_and_column(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        race_results=[
            {"time_time": "1:30:00.5", "fastestlap_time_time": "1:75"},
            {"time_time": "+1 Lap"},
        ],
        qualifying_results=[{"q1": " +22.457 ", "q2": ""}],
        pit_stops=[{"duration": None}, {"duration": "-1:30"}],
    )
    assert_rows(
        QUERIES["normalize_durations"](spark, input_dir),
        [
            ("race_results", 1, "time_time", "1:30:00.5", 5400.5),
            ("race_results", 1, "fastestlap_time_time", "1:75", 135.0),
            ("race_results", 2, "time_time", "+1 Lap", None),
            ("qualifying_results", 1, "q1", " +22.457 ", 22.457),
            ("qualifying_results", 1, "q2", "", None),
            ("pit_stops", 2, "duration", "-1:30", -30.0),
        ],
    )
