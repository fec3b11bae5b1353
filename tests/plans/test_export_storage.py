"""Tests for the shuffle and storage behaviour of exports."""

import gzip
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from lapforge import runtime
from lapforge.cli import main
from lapforge.plans.timing import exports
from lapforge.plans.timing.distance import trace_laps
from lapforge.plans.timing.queries import session_export
from lapforge.plans.timing.reimport import join_exported_sessions
from lapforge.sources.tables import read_tables
from tests.sessions import (
    make_event,
    make_lap,
    make_weather_reading,
    sample,
    make_stint,
)
from tests.support import (
    assert_rows,
    read_csv_rows,
    collect_sorted_rows,
    settings,
    table,
    write_tables,
)


def test_telemetry_is_written_only_as_csv(spark, tmp_path):
    tables = {
        "event_schedule": [make_event()],
        "session_laps": [make_lap(1, 0, 90, team="Two\nlines")],
    }
    input_dir = write_tables(
        tmp_path / "in", car_samples=[sample(1), sample(2)], **tables
    )
    with patch.object(
        runtime, "_write_and_reread", wraps=runtime._write_and_reread
    ) as write_spy:
        report_df = session_export(spark, input_dir, f"{tmp_path}/an [export]")
    assert_rows(report_df, [(2023, 1, "FP2", 1, 2, 0)])
    assert [
        row["team"] for row in read_csv_rows(tmp_path / "an [export]" / "telemetry")
    ] == ["Two\nlines"] * 2
    assert not any(
        "distance_m" in call.args[0].columns for call in write_spy.call_args_list
    )


def test_large_export_is_gzipped_and_matches_uncompressed_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_PLAIN_ROWS", 19)
    tables = {
        "session_laps": [make_lap(1, 0, 90, team='Zoë, "two"\nlines')],
        "weather_readings": [make_weather_reading(0, track_temp=30)],
    }
    input_dir = write_tables(
        tmp_path / "in",
        event_schedule=[make_event()],
        car_samples=list(map(sample, range(20))),
        **tables,
    )
    compressed_dir = tmp_path / "packed"
    uncompressed_dir = tmp_path / "plain"
    assert_rows(
        session_export(spark, input_dir, str(compressed_dir)),
        [(2023, 1, "FP2", 1, 20, 1)],
    )
    main(
        [
            "run",
            "session_export",
            "--input",
            input_dir,
            "--output",
            str(uncompressed_dir),
            "--compression",
            "none",
        ]
    )
    assert not list(compressed_dir.glob("*/*.csv"))
    for name in ("laps", "telemetry", "weather"):
        contents = [
            gzip.decompress(file.read_bytes())
            for file in sorted(compressed_dir.glob(f"{name}/*.csv.gz"))
        ]
        assert contents and contents == [
            file.read_bytes() for file in sorted(uncompressed_dir.glob(f"{name}/*.csv"))
        ]
    joined_df = join_exported_sessions(spark, str(compressed_dir))
    assert collect_sorted_rows(joined_df, "team", "telemetry_rows", "track_temp") == [
        ('Zoë, "two"\nlines', 20, 30.0)
    ]


@pytest.mark.parametrize("keep_repeats", [True, False])
def test_samples_of_non_skewed_cars_are_shuffled_once(
    spark, tmp_path, capsys, keep_repeats
):
    laps = make_stint(2) + make_stint(1, driver_number="8")
    samples = [sample(time_s, speed=36) for time_s in (110, 190, 190, 200, 290)] + [
        sample(150, speed=72, driver_number="8")
    ]
    input_dir = write_tables(tmp_path, session_laps=laps, car_samples=samples)
    expected = [
        (1, 100.0),
        (1, 900.0),
        (1, 900.0),
        (1, 1000.0),
        (2, 0.0),
        (2, 900.0),
        (3, 1000.0),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        traces_df = trace_laps(
            *read_tables(spark, input_dir, "session_laps", "car_samples"), keep_repeats
        )
        traces_df.explain("formatted")
        assert_rows(
            traces_df.select("row_id", "distance_m"),
            expected if keep_repeats else set(expected),
        )
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert sum("throttle" in node for node in shuffles) == 1


def test_laps_of_skewed_car_are_spread_across_partitions(spark):
    laps_df = table(
        spark,
        "session_laps",
        [make_lap(1, 0, 10)] * 200 + [make_lap(1, 0, 10, driver_number="8")],
    )
    samples_df = table(
        spark,
        "car_samples",
        [
            sample(time_s, speed=36, driver_number=car)
            for car in "78"
            for time_s in (2, 5)
        ],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        traces_df = trace_laps(laps_df, samples_df).select(
            "row_id", "distance_m", spark_partition_id().alias("task")
        )
        traces_df = runtime.materialize(traces_df)
    assert_rows(
        traces_df.drop("task"),
        [
            (row_id, distance_m)
            for row_id in range(1, 202)
            for distance_m in (20.0, 50.0)
        ],
    )
    assert (
        max(size for _, size in collect_sorted_rows(traces_df.groupBy("task").count()))
        <= 100
    )
