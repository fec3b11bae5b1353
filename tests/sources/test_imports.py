"""Tests for CSV imports. All file contents are synthetic."""

import gzip

import pytest

from lapforge.plans.timing.queries import session_export
from lapforge.plans.timing.sessions import EXPORT_SESSIONS
from lapforge.sources.csv_files import write_csv
from lapforge.sources.imports import import_table
from lapforge.sources.tables import read_table, read_tables
from tests.support import assert_rows, collect_sorted_rows


def test_laps_with_feed_headers_are_cast_and_assigned_ids_in_file_order(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "Driver,LapNumber,LapTime,TrackStatus\nANA,2.0,0 days 00:01:29.374000,01\n"
    )
    (tmp_path / "b.csv").write_text(
        "FreshTyre,Driver,LapNumber,LapTime\n"
        + "True,BO,1,NaT\n" * 99
        + "False,CY,x,1.5\n"
    )
    laps_df = import_table(spark, str(tmp_path), "session_laps")
    assert laps_df.filter("received_at IS NULL").isEmpty()
    assert_rows(
        laps_df.select(
            "row_id",
            "driver_code",
            "lap_number",
            "lap_time_us",
            "fresh_tyre",
            "track_status",
        ),
        [
            (1, "ANA", 2, 89_374_000, None, "01"),
            *((row_id, "BO", 1, None, True, None) for row_id in range(2, 101)),
            (101, "CY", None, 1_500_000, False, None),
        ],
    )


def test_table_round_trips_through_csv(spark, small_data_dir, tmp_path):
    for name in (
        "session_laps",
        "constructor_results",
        "event_schedule",
        "weather_readings",
    ):
        source_df = read_table(spark, small_data_dir, name)
        write_csv(source_df, f"{tmp_path}/{name}")
        imported_df = import_table(spark, f"{tmp_path}/{name}", name)
        assert imported_df.dtypes == source_df.dtypes
        assert_rows(imported_df, collect_sorted_rows(source_df.replace("", None)))


def test_laps_and_weather_round_trip_through_session_export(
    spark, small_data_dir, tmp_path
):
    session_export(spark, small_data_dir, str(tmp_path))
    for subdir, name in {"laps": "session_laps", "weather": "weather_readings"}.items():
        [source_df] = EXPORT_SESSIONS.select(
            *read_tables(spark, small_data_dir, "event_schedule", name)
        )
        assert_rows(
            import_table(spark, f"{tmp_path}/{subdir}", name),
            collect_sorted_rows(source_df.replace("", None)),
        )


@pytest.mark.parametrize(
    ("name", "content", "expected"),
    [
        (
            "event_schedule",
            "raceId,year,round\n18,1,1\n,2,1\n19,3,1\n",
            [(18, 1), (None, 2), (19, 3)],
        ),
        (
            "drivers",
            "driverId,driverRef\n830,bo\n815,ana\n",
            [(830, "bo"), (815, "ana")],
        ),
        ("drivers", "source_order,driverId\n30,bo\n4,815\n", [(2, "bo"), (1, "815")]),
        (
            "constructor_results",
            "resultId,raceId,constructorId,points\n,1,,\n7,2,,\n,3,,\n",
            [(8, 1), (7, 2), (9, 3)],
        ),
    ],
)
def test_preserves_source_ids(spark, tmp_path, name, content, expected):
    (tmp_path / "rows.csv.gz").write_bytes(gzip.compress(content.encode()))
    imported_df = import_table(spark, str(tmp_path), name)
    assert_rows(imported_df.select(imported_df.columns[:2]), expected)


def test_required_column_must_be_in_at_least_one_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Driver,LapNumber\nANA,1\n")
    with pytest.raises(ValueError, match="lap_time_us"):
        import_table(spark, str(tmp_path), "session_laps")
    (tmp_path / "b.csv").write_text("LapTime\n90\n")
    assert import_table(spark, str(tmp_path), "session_laps").count() == 2
