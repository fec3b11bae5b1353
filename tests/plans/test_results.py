"""Tests for results cleaning and the training table. The rows and malformed values are synthetic."""

import csv

import pytest

from lapforge.keys import CONSTRUCTOR, DRIVER
from lapforge.plans.results import cleaning, end_to_end, reports, standings, training
from lapforge.plans.results.driver_codes import with_slug
from lapforge.plans.timing.features import FEATURE_SCHEMA
from tests.pages import make_page, result
from tests.support import assert_rows, make_df, collect_sorted_rows, table

RACE = {"season": 2023, "round": 2}


def test_flags_and_targets(spark):
    cases = {
        ("3", "3", "Finished"): (1, 0, 1.0),
        ("18", "R", "retired"): (0, 1, 0.0),
        ("19", "R", "Engine"): (0, 0, 0.0),
        ("20", "D", 'Note: "late"\nDisqualified'): (0, 1, 0.0),
        ("7d", "7 ", "dnf (fuel)"): (0, 1, 0.0),
        ("4", "4\n", ""): (0, 0, 0.0),
        (None, None, None): (0, 0, 0.0),
    }
    results_df = table(
        spark,
        "race_results",
        [dict(zip(("pos", "positiontext", "status"), case)) for case in cases],
    )
    labelled_df = training.with_targets(cleaning.clean_results(results_df))
    assert_rows(
        labelled_df.select("row_id", "is_classified", "is_dnf", "target_podium"),
        [(row_id, *expected) for row_id, expected in enumerate(cases.values(), 1)],
    )


def test_red_flag_pit_stop_is_counted_but_excluded_from_durations(spark):
    stops = [
        ("ana", 1, "9", "22.5"),
        ("ana", 2, "30", "23.5"),
        ("ana", 3, "41", "25:10.0"),
        ("bo", None, "x", "25:10.0"),
        (None, 1, "1", "20"),
    ]
    rows = [
        dict(zip(("driverid", "stop_no", "lap", "duration"), stop)) for stop in stops
    ]
    assert_rows(
        cleaning.pit_stop_summary(table(spark, "pit_stops", rows, **RACE)).drop(*RACE),
        [("ana", 3, 46.0, 23.0, 9.0), ("bo", 0, 0.0, None, None)],
    )


def test_pre_race_standings_use_previous_row_in_season(spark):
    cases = {
        (2023, 10, "ana", "43", "1", "2"): (26.0, 1.0, 3.0),
        (2023, 1, "ana", "0", "0", None): (0.0, 0.0, 99.0),
        (2023, 2, "ana", "25", "1", "4"): (0.0, 0.0, 99.0),
        (2023, 2, "ana", "26", "1", "3"): (25.0, 1.0, 4.0),
        (2024, 1, "ana", "18", "0", "2"): (0.0, 0.0, 99.0),
        (2023, 1, None, "5", "0", "9"): (0.0, 0.0, 99.0),
        (2023, 2, None, "6", "0", "9"): (0.0, 0.0, 99.0),
    }
    rows = [
        dict(zip(("season", "round", DRIVER, "points", "wins", "pos"), case))
        for case in cases
    ]
    standings_df = table(spark, "driver_standings", rows)
    expected = [(*case[:3], *pre_race) for case, pre_race in cases.items()]
    assert_rows(
        standings.DRIVERS.before_each_row(standings_df).drop("row_id"), expected
    )
    assert_rows(
        standings.DRIVERS.before_each_race(standings_df),
        [expected[i] for i in (0, 1, 2, 4)],
    )


def test_duplicate_code_maps_to_last_driver_and_unknown_codes_are_dropped(spark):
    codes = [("zed", "AAA"), ("abe", "AAA"), ("kim", None)]
    drivers_df = table(
        spark, "drivers", [{"driverid": slug, "code": code} for slug, code in codes]
    )
    laps_df = make_df(
        spark, "lap int, driver_code string", [(1, "AAA"), (2, "aaa"), (3, None)]
    )
    assert_rows(with_slug(laps_df, drivers_df), [(1, "abe")])


@pytest.fixture
def inputs(spark) -> training.TrainingInputs:
    """Build training inputs for one race, with duplicate rows for one driver in every table."""
    ana = {DRIVER: "ana", CONSTRUCTOR: "red", "driverid": "ana"}
    results = [
        {"pos": "NA"},
        ana | {"pos": "10"},
        ana | {"pos": "1"},
        {DRIVER: "bo", "pos": "2"},
        {"pos": "3"},
    ]
    standings_rows = [
        {"round": 1, "points": "25", "pos": "1"},
        {"points": "26"},
        {"points": "27"},
    ]
    pace = [
        RACE | {"session_type": "Q", "driver_id": code, "best_lap_s": s}
        for code, s in [("A", 80), ("B", 82)]
    ]
    return training.TrainingInputs(
        table(spark, "race_results", results, **RACE),
        table(
            spark,
            "qualifying_results",
            [ana | {"pos": "4"}, ana | {"pos": "5"}, {"pos": "6"}],
            **RACE,
        ),
        table(spark, "pit_stops", [{}, {}], stop_no=1, **ana, **RACE),
        table(spark, "driver_standings", standings_rows, **ana, **RACE),
        table(spark, "constructor_standings", standings_rows, **ana, **RACE),
        table(spark, "drivers", [{"code": "A"}, {"code": "B"}], driverid="ana"),
        make_df(spark, FEATURE_SCHEMA, pace),
    )


def test_training_table_has_one_row_per_driver_and_is_saved_sorted(inputs, tmp_path):
    training_df = training.save_training_table(inputs, str(tmp_path))
    assert len(training_df.columns) == len(inputs.race_results.columns) + 51
    feature_cols = "quali_position pitstop_count driver_points_pre constructor_rank_pre q_best_lap_s fp2_lap_count"
    assert_rows(
        training_df.select(
            DRIVER, "target_finish_pos", "target_podium", *feature_cols.split()
        ),
        [
            ("ana", 10.0, 0.0, 4.0, 2, 25.0, 1.0, 81.0, None),
            ("bo", 2.0, 1.0, *[None] * 6),
            (None, None, 0.0, *[None] * 6),
        ],
    )
    files = sorted(tmp_path.glob("*.csv"))
    saved_drivers = [
        row[DRIVER]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert saved_drivers == ["bo", "ana", ""]


def test_pipeline_stages_preserve_feed_record_order(spark, tmp_path):
    def make_standing(points: str) -> dict:
        return {"Driver": {"driverId": "ana"}, "points": points}

    pages = [
        make_page("results", [result("ana", "9")], round=3, page_offset=30),
        make_page("results", [result("ana", "1"), result("ana", "5")], round=3),
        make_page("results", [result("no race")], round=None),
        make_page("driverStandings", [make_standing("12")], page_offset=30),
        make_page("driverStandings", [make_standing("10"), make_standing("11")]),
        make_page("driverStandings", [make_standing("40")], round=3),
    ]
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for name in ("feed_pages", "event_schedule", "session_laps", "car_samples"):
        table(spark, name, pages if name == "feed_pages" else []).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    training_df = end_to_end.run_all_stages(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        training_df, DRIVER, "target_finish_pos", "driver_points_pre"
    ) == [("ana", 1.0, 12.0)]


def test_correlation_is_null_for_constant_column(spark):
    slugs = ["a", "b", "c"]
    results_df = table(
        spark,
        "race_results",
        [{DRIVER: slug, "pos": str(n)} for n, slug in enumerate(slugs)],
        **RACE,
    )
    drivers_df = table(
        spark, "drivers", [{"driverid": slug, "code": slug} for slug in slugs]
    )
    best_laps = {"Q": [83, 82, 81], "FP2": [80, 80, 80], "FP3": [80, None, None]}
    pace = [
        RACE | {"session_type": session, "driver_id": slug, "best_lap_s": seconds}
        for session, laps in best_laps.items()
        for slug, seconds in zip(slugs, laps)
    ]
    assert_rows(
        reports.pace_finish_correlation(
            results_df, make_df(spark, FEATURE_SCHEMA, pace), drivers_df
        ),
        [(2023, "Q", 3, -1.0), (2023, "FP2", 3, None), (2023, "FP3", 1, None)],
    )
