import re
from pathlib import Path

import pytest

from lapforge.catalog import QUERIES
from lapforge.cli import main
from lapforge.sources.csv_files import read_csv_by_name
from lapforge.sources.tables import read_table
from tests.sessions import make_event, make_stint
from tests.support import collect_sorted_rows, table, write_tables


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(QUERIES)


def test_run_accepts_seasons_session_types_and_output_dir(spark, data_dir, tmp_path):
    filter_args = ["--seasons", "2023", "2023", "--session-types", "R", "Q"]
    main(
        [
            "run",
            "session_features",
            "--input",
            data_dir,
            "--output",
            str(tmp_path),
            *filter_args,
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/session_features")
    assert set(collect_sorted_rows(output_df, "season", "session_type")) == {
        (2023, "Q"),
        (2023, "R"),
    }


def test_save_writes_result_and_rejects_existing_dir(spark, small_data_dir, tmp_path):
    command = [
        "run",
        "top_constructors",
        "--input",
        small_data_dir,
        "--save",
        f"{tmp_path}/top",
        "--format",
        "csv",
    ]
    main(command)
    assert sorted(
        collect_sorted_rows(read_csv_by_name(spark, f"{tmp_path}/top", "place int"))
    ) == [(n,) for n in range(1, 11)]
    with pytest.raises(SystemExit, match="already exists"):
        main(command)


def test_imported_csv_can_be_queried(spark, tmp_path):
    (tmp_path / "stops.csv").write_text(
        "driverId,lap,stop,duration,season,round\nana,9,1,22.5,2024,1\n"
    )
    main(
        [
            "import",
            "pit_stops",
            "--input",
            f"{tmp_path}/stops.csv",
            "--output",
            str(tmp_path),
        ]
    )
    assert collect_sorted_rows(QUERIES["pit_stop_summary"](spark, str(tmp_path))) == [
        (2024, 1, "ana", 1, 22.5, 22.5, 9.0)
    ]


def test_stages_can_run_separately(spark, small_data_dir, tmp_path):
    for stage in ("features", "feed"):
        main(["stage", stage, "--input", small_data_dir, "--output", str(tmp_path)])
    main(["stage", "table", "--output", str(tmp_path)])
    assert (
        not read_csv_by_name(
            spark, f"{tmp_path}/training_table", "target_podium double"
        )
        .na.drop()
        .isEmpty()
    )


def test_stream_stops_after_processing_available_data(
    spark, small_data_dir, tmp_path, capsys
):
    read_table(spark, small_data_dir, "pit_stops").write.parquet(
        f"{tmp_path}/in/pit_stops.parquet"
    )
    main(
        [
            "stream",
            "pit_summary",
            "--input",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "pitstop_count" in capsys.readouterr().out
    assert not spark.streams.active


def test_feature_stream_filters_by_session_type(spark, tmp_path, capsys):
    laps = make_stint(3, driver_code="PRACTICE") + make_stint(
        3, driver_code="RACER", session_type="R"
    )
    for name, rows in {
        "event_schedule": [make_event()],
        "session_laps": laps,
        "car_samples": [],
    }.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/in/{name}.parquet")
    main(
        [
            "stream",
            "features",
            "--input",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
            "--session-types",
            "R",
        ]
    )
    stdout = capsys.readouterr().out
    assert "RACER" in stdout
    assert "PRACTICE" not in stdout


def test_seasons_loaded_into_store_can_be_queried(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        event_schedule=[make_event()],
        session_laps=make_stint(3) + make_stint(1, season=2024),
    )
    (tmp_path / "laps.csv").write_text(
        "season,round,session_type,Driver,LapNumber,LapTime\n2025,1,Q,BO,1.0,80\n"
    )
    store_dir = f"{tmp_path}/store"
    main(
        [
            "store",
            "--input",
            input_dir,
            "--output",
            store_dir,
            "--seasons",
            "2023",
            "2023",
            "--load-no",
            "1",
            "--buckets",
            "2",
        ]
    )
    main(
        [
            "import",
            "session_laps",
            "--input",
            f"{tmp_path}/laps.csv",
            "--output",
            store_dir,
            "--load-no",
            "2",
        ]
    )
    assert collect_sorted_rows(
        QUERIES["row_counts"](spark, store_dir), "season", "lap_rows"
    ) == [(2023, 3), (2025, 1)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    read_table(spark, store_dir, "session_laps"), "row_id"
                )
            )
        )
        == 4
    )


def test_publish_rejects_invalid_dates_and_stack_unions_output_with_source(
    spark, tmp_path
):
    valid_dir = write_tables(
        tmp_path / "good", race_results=[{"date_text": "2024-03-02", "pos": "01"}]
    )
    invalid_dir = write_tables(
        tmp_path / "bad", race_results=[{"date_text": "2 March"}]
    )
    main(["publish", "--input", valid_dir, "--output", str(tmp_path)])
    with pytest.raises(ValueError, match="2 March"):
        main(
            [
                "publish",
                "--input",
                invalid_dir,
                "--output",
                str(tmp_path),
                "--attempt-no",
                "2",
            ]
        )
    main(
        [
            "stack",
            f"{tmp_path}/clean_results",
            f"{valid_dir}/race_results.parquet",
            "--output",
            f"{tmp_path}/both",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/both"), "pos", "attempt_no"
    ) == [("01", None), ("1.0", 1)]
