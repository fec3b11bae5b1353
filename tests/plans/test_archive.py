"""Tests for the archive analysis, using synthetic results and hand-calculated expected values."""

from datetime import date

import pytest

from lapforge.cli import main
from lapforge.plans.archive import analysis
from tests.support import (
    assert_rows,
    read_csv_rows,
    collect_sorted_rows,
    settings,
    table,
)

# Race, constructor, driver, points, laps, finishing order. Row 5 duplicates row 1; races 3 and 9 have no date.
RESULTS = [
    (1, 10, 815, 8.0, 40, 1),
    (2, 10, 830, 3.0, 0, 2),
    (1, 20, 999, None, 20, 2),
    (9, 20, 815, 19.0, 38, 1),
    (1, 10, 815, 8.0, 40, 1),
    (3, 30, None, 0.5, None, None),
    (2, None, 830, 4.0, 8, 1),
]


@pytest.fixture
def results(spark):
    columns = (
        "race_id",
        "constructor_key",
        "driver_key",
        "points",
        "laps",
        "position_order",
    )
    return table(
        spark, "constructor_results", [dict(zip(columns, row)) for row in RESULTS]
    )


@pytest.fixture
def schedule(spark):
    races = [(2001, date(2001, 5, 1)), (2000, date(2000, 5, 1)), (2001, None)]
    return table(
        spark,
        "event_schedule",
        [{"season": season, "event_date": event_date} for season, event_date in races],
        url="race",
    )


def test_prepared_archive_accumulates_points_in_file_order_and_is_saved_in_date_order(
    spark, results, schedule, tmp_path
):
    drivers_df = table(
        spark,
        "drivers",
        [{"driver_key": 815, "driverid": "ana"}, {"driver_key": 830, "driverid": "bo"}],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prepared_df = analysis.save_prepared_archive(
            results, schedule, drivers_df, f"{tmp_path}/out"
        )
    columns = "row_id constructor_key driverid url_x constructor_efficiency is_winner cumulative_points".split()
    assert collect_sorted_rows(prepared_df, *columns) == [
        (1, 10, "ana", "race", 0.2, 1, 8.0),
        (2, 10, "bo", "race", None, 0, 11.0),
        (3, 20, None, "race", 0.0, 0, 0.0),
        (4, 20, "ana", None, 0.5, 1, 19.0),
        (5, 10, "ana", "race", 0.2, 1, 19.0),
        (6, 30, None, "race", None, 0, 0.5),
        (7, 0, "bo", "race", 0.5, 1, 4.0),
    ]
    assert [row["row_id"] for row in read_csv_rows(tmp_path / "out")] == list("2713546")


def test_cumulative_points_by_date_sorts_undated_results_last_and_preserves_nulls(
    results, schedule
):
    cumulative_df = analysis.cumulative_points_by_date(results, schedule)
    assert collect_sorted_rows(cumulative_df, "row_id", "cumulative_points") == [
        (1, 11),
        (2, 3),
        (3, None),
        (4, 19),
        (5, 19),
        (6, 0.5),
    ]


def test_season_totals_skip_unknown_races_and_constructors(results, schedule):
    totals_df = analysis.season_totals(results, schedule, ["constructor_key"], "points")
    assert_rows(
        totals_df, [(2000, 10, 3.0), (2001, 10, 16.0), (2001, 20, 0.0), (2001, 30, 0.5)]
    )


def test_top_competitor_trend_selects_leaders_and_breaks_ties_by_lowest_key(
    results, schedule
):
    trend_df = analysis.top_competitor_trend(results, schedule, "constructor_key", 2)
    assert_rows(trend_df, [(10, 1, 2000, 3.0), (10, 1, 2001, 16.0), (20, 2, 2001, 0.0)])


def test_csv_archive_preserves_ids_and_dates(spark, tmp_path):
    files = {
        "constructor_results": "raceId,constructorId,driverId,points,laps,positionOrder\n19,1,830,6,3,1\n,1,,2,4,2\n",
        "races": "url,raceId,year,round,name,date\nunknown,,,,,\nu,18,2008,1,A,2008-03-16\nv,19,2008,2,NA,2008-03-23\n",
        "drivers": "driverId,driverRef,dob\n,,\n815,ana,1990-01-26\n830,bo,1898-10-18\n",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    main(["csv", "archive", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    columns = "row_id race_id event_name event_date url_x driver_key driverid dateofbirth cumulative_points".split()
    assert [
        [row[name] for name in columns]
        for row in read_csv_rows(tmp_path / "out" / "prepared_results")
    ] == [
        ["1", "19", "NA", "2008-03-23", "v", "830", "bo", "1898-10-18", "6.0"],
        ["2", "0", "", "", "", "0", "", "", "8.0"],
    ]
