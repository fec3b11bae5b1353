"""Tests for jobs that reuse the saved output of an earlier run, using small synthetic tables."""

from datetime import datetime
from pathlib import Path

import pytest

from lapforge.cli import main
from lapforge.keys import DRIVER, ENTRY, RACE, Seasons
from lapforge.plans.feed.queries import results_upsert
from lapforge.plans.models.queries import upcoming_race_forecast
from lapforge.plans.results import from_csv, queries, training
from lapforge.plans.results.driver_codes import slugs_by_code
from lapforge.plans.results.sql import FEED_TO_TRAINING_TABLE, UPCOMING_ENTRIES
from lapforge.plans.timing import queries as timing
from lapforge.plans.timing import telemetry
from lapforge.plans.timing.features import FEATURES
from lapforge.plans.timing.sessions import SessionSelection, select_pace_sessions
from lapforge.sources.imports import import_table
from tests.pages import make_page, result
from tests.sessions import (
    make_event,
    make_lap,
    make_weather_reading,
    sample,
    make_stint,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    read_csv_rows,
    collect_sorted_rows,
    settings,
    table,
    write_tables,
)

MULTI_FILE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_entry(
    season: int, round_number: int, driver_id: str | None = "ana", **overrides
) -> dict:
    return {
        "season": season,
        "round": round_number,
        DRIVER: driver_id,
        "driverid": driver_id,
    } | overrides


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


@pytest.fixture(scope="module")
def two_seasons(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("two-seasons"),
        drivers=[{"driverid": "ana", "code": "ANA"}],
        event_schedule=[make_event(), make_event(season=2025)],
        session_laps=make_stint(3) + make_stint(4, season=2025),
        car_samples=[sample(150), sample(150, season=2025)],
        weather_readings=[make_weather_reading(150, track_temp=30.0)],
        race_results=[
            make_entry(2017, 1),
            make_entry(2023, 1),
            make_entry(2025, 1),
            make_entry(2025, 3),
            make_entry(2025, 3, None),
        ],
        pit_stops=[make_entry(2025, 1, stop_no=1, duration="20")] * 3,
        driver_standings=[make_entry(2025, 1, points="10")],
    )


def test_multi_file_csv_tables_preserve_feed_order(spark, data_dir, tmp_path):
    with settings(spark, MULTI_FILE_CONF):
        from_csv.export_csv_inputs(
            spark, data_dir, str(tmp_path), training.PACE_SEASONS
        )
    assert (
        len(list(tmp_path.glob("Results/*.csv")))
        > 1
        < len(list(tmp_path.glob("Drivers/*.csv")))
    )
    training_df = from_csv.training_table_from_csv(
        spark, str(tmp_path), f"{tmp_path}/table"
    )
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(FEED_TO_TRAINING_TABLE)
        expected = [
            tuple(None if value == "" else value for value in row)
            for row in reference.fetchall()
        ]
        assert_rows(training_df.select(reference.columns), expected)
    last_slug_by_code = {
        row["code"]: row["driverid"]
        for row in read_csv_rows(tmp_path / "Drivers")
        if row["code"]
    }
    imported_df = import_table(spark, f"{tmp_path}/Drivers", "drivers")
    assert_rows(
        slugs_by_code(imported_df).drop("candidates"), last_slug_by_code.items()
    )


def test_pace_covers_requested_seasons_and_saved_features_avoid_telemetry_scan(
    spark, two_seasons, tmp_path
):
    def collect_lap_counts(**options) -> list[tuple]:
        training_df = queries.training_table(spark, two_seasons, **options)
        return collect_sorted_rows(
            training_df.filter("fp2_lap_count IS NOT NULL"), "season", "fp2_lap_count"
        )

    seasons = Seasons(2018, 2025)
    features_path = f"{tmp_path}/feature_store"
    timing.incremental_features(
        spark, two_seasons, str(tmp_path), select_pace_sessions(seasons), [None]
    )
    assert collect_lap_counts() == [(2023, 3)]
    assert (
        collect_lap_counts(seasons=seasons)
        == collect_lap_counts(seasons=seasons, features=features_path)
        == [(2023, 3), (2025, 4)]
    )
    inputs = training.read_inputs(
        spark,
        two_seasons,
        training.read_pace(spark, two_seasons, seasons, features_path),
    )
    files = training.training_table(inputs).inputFiles()
    assert not any("car_samples" in file or "session_laps" in file for file in files)


def test_resuming_from_feature_file_does_not_recompute_or_modify_existing_rows(
    spark, two_seasons, tmp_path
):
    features_path = tmp_path / "features" / "saved.csv"
    features_path.parent.mkdir()
    header = f"season,round,session_type,driver_id,{','.join(FEATURES)}"
    features_path.write_text(f"{header}\n2023,1,FP2,ANA{',' * 10}7\n", "utf-8-sig")
    command = [
        "csv",
        "extend",
        "--input",
        two_seasons,
        "--features",
        str(features_path),
        "--output",
        str(tmp_path),
    ]
    main([*command, "--seasons", "2018", "2025"])
    initial_mtimes = get_file_mtimes(features_path.parent)
    main([*command, "--seasons", "2018", "2025"])
    assert get_file_mtimes(features_path.parent) == initial_mtimes
    lap_counts = [
        (row["season"], row["fp2_lap_count"])
        for row in read_csv_rows(tmp_path / "training_table")
    ]
    assert lap_counts == [("2023", "7.0"), ("2025", "4.0"), ("2025", ""), ("2025", "")]


def test_reimport_joins_exported_tables_and_treats_missing_table_as_empty(
    spark, two_seasons, tmp_path
):
    timing.session_export(
        spark,
        two_seasons,
        f"{tmp_path}/export",
        select_pace_sessions(Seasons(2025, 2025)),
    )
    assert not (tmp_path / "export" / "weather").exists()
    main(
        ["csv", "sessions", "--input", f"{tmp_path}/export", "--output", str(tmp_path)]
    )
    joined_df = spark.read.parquet(f"{tmp_path}/joined_laps")
    assert collect_sorted_rows(
        joined_df,
        "row_id",
        "driver_code",
        "lap_time_us",
        "telemetry_rows",
        "max_speed",
        "track_temp",
    ) == [
        (4, "ANA", 90_000_000, 1, 100.0, None),
        *((row_id, "ANA", 90_000_000, 0, None, None) for row_id in (5, 6, 7)),
    ]


def test_incremental_refresh_needs_only_new_pages_and_rewrites_only_affected_seasons(
    spark, two_seasons, tmp_path
):
    pages = [
        make_page(
            "results",
            [result("ana", "2"), result("ana", "9"), result(None)],
            season=2025,
        ),
        make_page("results", [result("ana")], season=2025, round=2),
        make_page(
            "pitstops",
            [{"driverId": "ana", "stop": "1", "duration": "25"}] * 2,
            season=2025,
        ),
        make_page(
            "driverStandings", [result("ana", points="35")], season=2025, round=2
        ),
    ]
    table(spark, "feed_pages", pages).write.parquet(
        f"{tmp_path}/delivery/feed_pages.parquet"
    )
    queries.training_table_refresh(spark, two_seasons, f"{tmp_path}/out")
    initial_mtimes = get_file_mtimes(tmp_path / "out")
    queries.training_table_refresh(spark, f"{tmp_path}/delivery", f"{tmp_path}/out")
    refreshed_mtimes = get_file_mtimes(tmp_path / "out")
    refreshed_df = queries.training_table_refresh(
        spark, f"{tmp_path}/delivery", f"{tmp_path}/out"
    )
    assert get_file_mtimes(tmp_path / "out") == refreshed_mtimes
    assert_rows(
        refreshed_df.select(
            *RACE,
            "target_finish_pos",
            "pit_duration_total_s",
            "driver_points_pre",
            "merge_action",
        ),
        [
            (2017, 1, None, None, None, "kept"),
            (2023, 1, None, None, None, "kept"),
            (2025, 1, 2.0, 50.0, 0.0, "replaced"),
            (2025, 2, 1.0, None, 10.0, "inserted"),
            (2025, 3, None, None, None, "kept"),
        ],
    )
    changed_partitions = {
        part
        for file, _ in refreshed_mtimes.items() ^ initial_mtimes.items()
        for part in file.parts
        if part.startswith("season=")
    }
    assert changed_partitions == {"season=2025"}


@pytest.mark.parametrize("merge", [queries.training_table_refresh, results_upsert])
def test_batch_without_calendar_preserves_race_names_and_dates(spark, tmp_path, merge):
    calendar = make_page(
        "calendar", [{"round": "1", "raceName": "Opener", "date": "2024-03-02"}]
    )
    first_dir = write_tables(
        tmp_path / "first",
        feed_pages=[calendar, make_page("results", [result("ana", points="1")])],
    )
    second_dir = write_tables(
        tmp_path / "second",
        feed_pages=[make_page("results", [result("ana", points="2")], day=2)],
    )
    merge(spark, first_dir, f"{tmp_path}/out")
    merged_df = merge(spark, second_dir, f"{tmp_path}/out").withColumnRenamed(
        "date_text", "race_date"
    )
    assert collect_sorted_rows(
        merged_df.selectExpr("racename", "string(race_date)", "int(points)")
    ) == [("Opener", "2024-03-02", 2)]


def test_forecast_beats_podium_base_rate_and_is_reproducible_from_saved_model(
    spark, data_dir, tmp_path
):
    forecast_df = upcoming_race_forecast(spark, data_dir, str(tmp_path))
    assert_matches_sql(forecast_df.drop("probability"), UPCOMING_ENTRIES, data_dir)
    probabilities = {
        row[:3]: row[3]
        for row in collect_sorted_rows(forecast_df, *ENTRY, "probability")
    }
    with connect_duckdb(data_dir) as connection:
        outcomes = (
            connection.sql(FEED_TO_TRAINING_TABLE)
            .select(*ENTRY, "target_podium")
            .fetchall()
        )
    eval_pairs = [
        (probabilities[row[:3]], row[3]) for row in outcomes if row[:3] in probabilities
    ]
    base_rate = sum(label for _, label in eval_pairs) / len(eval_pairs)
    assert sum(
        (probability - label) ** 2 for probability, label in eval_pairs
    ) < 0.9 * base_rate * (1 - base_rate) * len(eval_pairs)

    initial_mtimes = get_file_mtimes(tmp_path)
    rerun_df = upcoming_race_forecast(
        spark, data_dir, str(tmp_path), model=f"{tmp_path}/upcoming_race_forecast/model"
    )
    assert_rows(rerun_df, collect_sorted_rows(forecast_df))
    assert get_file_mtimes(tmp_path) == initial_mtimes


def test_unnamed_lap_batches_are_merged_exactly_once(spark, tmp_path):
    first_dir = write_tables(tmp_path / "first", session_laps=make_stint(2))
    second_dir = write_tables(
        tmp_path / "second",
        session_laps=make_stint(3, seconds=80, received_at=datetime(2024, 5, 1)),
    )
    for batch_dir in (first_dir, second_dir, first_dir, second_dir):
        merged_df = timing.lap_corrections_merge(spark, batch_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(merged_df, "lap_time_us", "versions") == [
        (80_000_000, 1),
        (80_000_000, 2),
        (80_000_000, 2),
    ]


@pytest.mark.parametrize("export", [timing.telemetry_export, timing.session_export])
def test_export_joins_each_selected_sample_once_and_empty_export_is_noop(
    spark, tmp_path, monkeypatch, export
):
    selected_samples = [sample(100 + step / 2) for step in range(300)] + [
        sample(150, driver_number="8")
    ]
    laps = make_stint(3) + make_stint(1, driver_number="8")
    samples = [*selected_samples, sample(150, round=2)]
    input_dir = write_tables(
        tmp_path / "in",
        event_schedule=[make_event()],
        session_laps=laps,
        car_samples=samples,
    )
    join_input_count = spark.sparkContext.accumulator(0)
    original_interval_join = telemetry.interval_join

    def count_rows(batches):
        for batch in batches:
            join_input_count.add(len(batch))
            yield batch

    def counting_join(points_df, *args):
        return original_interval_join(
            points_df.mapInArrow(count_rows, points_df.schema), *args
        )

    monkeypatch.setattr(telemetry, "interval_join", counting_join)
    export(spark, input_dir, f"{tmp_path}/out").collect()
    assert join_input_count.value == len(selected_samples)

    initial_mtimes = get_file_mtimes(tmp_path / "out")
    assert export(spark, write_tables(tmp_path / "empty"), f"{tmp_path}/out").isEmpty()
    assert get_file_mtimes(tmp_path / "out") == initial_mtimes != {}


def test_incremental_features_extract_new_sessions_without_reading_processed_partitions(
    spark, tmp_path
):
    def append_races(races: list[tuple[int, int]]) -> None:
        keys = [
            {"season": season, "round": round_number} for season, round_number in races
        ]
        tables = {
            "event_schedule": [make_event(**key) for key in keys],
            "session_laps": [row for key in keys for row in make_stint(3, **key)]
            + [make_lap(9, 0, 1, season=2022)],
            "car_samples": [sample(150, **key) for key in keys],
        }
        for name, rows in tables.items():
            partition_columns = [] if name == "event_schedule" else ["season", "round"]
            table(spark, name, rows).write.parquet(
                f"{tmp_path}/in/{name}.parquet", "append", partition_columns
            )

    sessions = SessionSelection(Seasons(2022, 2023), ("FP2",))
    append_races([(2022, 1), (2022, 5), (2023, 2)])
    timing.incremental_features(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", sessions, [None]
    )
    # Corrupt the files of already processed sessions so that any attempt to read them fails.
    for file in tmp_path.glob("in/*/season=*/round=*/*.parquet"):
        file.write_text("spoiled")
    append_races([(2022, 2), (2023, 5)])
    features_df = timing.incremental_features(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", sessions, [None]
    )
    assert collect_sorted_rows(
        features_df.filter("run_no = 2"), "season", "round", "max_speed"
    ) == [(2022, 2, 100), (2023, 5, 100)]
