"""Tests for jobs that read single-file CSV exports from another program. The rows are synthetic."""

from pathlib import Path

import pytest

from lapforge.cli import main
from lapforge.plans.results.from_csv import training_table_from_csv
from lapforge.plans.timing.reimport import ExportTableNames, build_features_from_export
from tests.support import assert_rows, read_csv_rows, collect_sorted_rows

EXPORT_NAMES = ExportTableNames(laps="All_Laps", telemetry="All_Telemetry.csv")
LAPS_CSV = """driver_id,team,lap_number,lap_time,sector1_time,sector2_time,sector3_time,pit_in_time,pit_out_time,\
track_status,position,season,round,session_type,raceName
ANA,Out,1.0,99.0,,,,,5.5,1,,2023,1,Q,"Ring, The"
ANA,"Late, Ltd",4.0,90.0,30.0,,,,,1,3.0,2023,1,Q,x
ANA,Early,2.0,92.0,32.0,,,,,1,,2023,1,Q,x
ANA,Early,2.0,94.0,,,,,,1,,2023,1,Q,x
ANA,Early,3.0,10.0,,,,,,01,,2023,1,Q,x
ANA,Early,5.0,10.0,,,,,,1.0,,2023,1,Q,x
BO,Few,1.0,91.0,,,,,,1,,2023,1,Q,x
"""
TELEMETRY_CSV = """Time,Distance,Speed,Throttle,Brake,nGear,driver_id,lap_number,season,round,session_type
0.1,1.0,100.0,10.0,True,3,ANA,2.0,2023,1,Q
0.2,2.0,200.0,30.0,False,3,ANA,2.0,2023,1,Q
0.1,1.0,,80.0,False,3,ANA,4.0,2023,1,Q
0.1,1.0,330.0,99.0,True,3,ANA,3.0,2023,1,Q
"""


@pytest.fixture
def export(tmp_path) -> Path:
    (tmp_path / "All_Laps.csv").write_text(LAPS_CSV, "utf-8-sig")
    (tmp_path / "All_Telemetry.csv").write_text(TELEMETRY_CSV, "utf-8-sig")
    return tmp_path


def test_builds_features_from_exported_files_only(spark, export):
    features_df = build_features_from_export(
        spark, str(export), f"{export}/features", EXPORT_NAMES
    )
    pace_stats = (90.0, 92.0, 2.0, 31.0, None, None)
    telemetry_stats = (40.0, 1 / 3, 200.0)
    assert_rows(
        features_df,
        [(2023, 1, "Q", "ANA", "Late, Ltd", *pace_stats, *telemetry_stats, 3)],
    )
    assert [row["mean_throttle"] for row in read_csv_rows(export / "features")] == [
        "40.0"
    ]
    no_telemetry_df = build_features_from_export(
        spark,
        str(export),
        f"{export}/features",
        EXPORT_NAMES._replace(telemetry="none"),
    )
    assert collect_sorted_rows(no_telemetry_df, "lap_count", "max_speed") == [(3, None)]


def test_invalid_export_does_not_overwrite_saved_features(spark, export):
    path = f"{export}/features"
    build_features_from_export(spark, str(export), path, EXPORT_NAMES)
    saved_rows = read_csv_rows(export / "features")
    with pytest.raises(FileNotFoundError):
        build_features_from_export(spark, f"{export}/absent", path, EXPORT_NAMES)
    assert build_features_from_export(spark, str(export), path).isEmpty()
    (export / "All_Laps.csv").write_text(LAPS_CSV.replace("track_status", "status"))
    with pytest.raises(ValueError, match="track_status"):
        build_features_from_export(spark, str(export), path, EXPORT_NAMES)
    assert read_csv_rows(export / "features") == saved_rows


def test_invalid_csv_directory_does_not_overwrite_training_table(spark, tmp_path):
    (tmp_path / "other").mkdir()
    (tmp_path / "Results.csv").write_text(
        "season,round,driver_driverId,constructor_constructorId,pos\n1,1,a,b,1\n"
    )
    path = f"{tmp_path}/table"
    training_table_from_csv(spark, str(tmp_path), path)
    with pytest.raises(FileNotFoundError):
        training_table_from_csv(spark, f"{tmp_path}/absent", path)
    with pytest.raises(FileNotFoundError):
        training_table_from_csv(
            spark, str(tmp_path), path, features=f"{tmp_path}/absent.csv"
        )
    assert training_table_from_csv(spark, f"{tmp_path}/other", path).isEmpty()
    assert len(read_csv_rows(tmp_path / "table")) == 1


def test_cli_accepts_export_file_names(spark, export):
    options = [
        "--input",
        str(export),
        "--output",
        str(export),
        "--laps",
        EXPORT_NAMES.laps,
        "--telemetry",
        EXPORT_NAMES.telemetry,
    ]
    main(["csv", "features", *options])
    assert [row["lap_count"] for row in read_csv_rows(export / "SessionFeatures")] == [
        "3"
    ]
