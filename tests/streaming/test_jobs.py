"""Tests for streaming jobs. Each job is restarted from a mid-batch failure injected after every table write."""

import os
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from lapforge.keys import DRIVER
from lapforge.sources import race_tables
from lapforge.sources.partitioned import PartitionedTable
from lapforge.streaming.inputs import read_stream, replay_table
from lapforge.streaming.results import PitSummaryJob, RaceResultsJob
from lapforge.streaming.timing import (
    SessionFeaturesJob,
    LapTelemetryJob,
    LeaderboardJob,
    TelemetryWindowJob,
)
from tests.pages import make_page, result
from tests.sessions import (
    CAR,
    SESSION_START,
    make_event,
    make_lap,
    to_micros,
    sample,
    make_stint,
)
from tests.support import assert_rows, collect_sorted_rows, table

LATER = datetime(2023, 9, 1)


class StreamJobHarness:
    """Runs a streaming job against an input directory, creating a new job instance per run to simulate a restart."""

    def __init__(self, spark, base_dir, job_class, *job_args):
        self.spark = spark
        self.inputs = f"{base_dir}/in"
        self.new_job = lambda: job_class(spark, f"{base_dir}/out", *job_args)
        self.deliver(**dict.fromkeys(job_class.sources, []))

    def deliver(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            table(self.spark, name, rows).coalesce(1).write.mode("append").parquet(
                f"{self.inputs}/{name}.parquet"
            )

    def run(self):
        job = self.new_job()
        return job.catch_up(
            *(
                read_stream(self.spark, f"{self.inputs}/{name}.parquet", name)
                for name in job.sources
            )
        )

    def run_with_stops(self):
        """Inject a failure after the first write, then the second, and so on, restarting until the job succeeds."""
        original_overwrite = PartitionedTable.overwrite
        writes = []

        def write_then_fail(*args, **kwargs):
            original_overwrite(*args, **kwargs)
            writes.append(attempt)
            if writes.count(attempt) > attempt:
                raise RuntimeError("stopped by the test")

        with patch.object(PartitionedTable, "overwrite", write_then_fail):
            for attempt in range(5):
                try:
                    result_df = self.run()
                except StreamingQueryException as error:
                    assert "stopped by the test" in str(error)
                else:
                    assert attempt > 0
                    return result_df
        pytest.fail("the job writes more on every restart")


def test_newer_page_replaces_all_rows_and_stale_page_is_ignored(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, RaceResultsJob)
    race_results = [result("ana"), result("bo")]
    harness.deliver(
        feed_pages=[
            make_page("results", race_results, day=5, round=race)
            for race in (1, 2, None)
        ]
    )
    harness.run()
    harness.deliver(
        feed_pages=[
            make_page("results", [result("cy")], day=6, page_id=4),
            make_page("results", [result("stale")], day=4, round=2, page_id=5),
            make_page(
                "results",
                [result("failed")],
                day=9,
                round=2,
                page_id=6,
                http_status=500,
            ),
            make_page("results", [], day=6, round=None, page_id=7),
        ]
    )
    assert collect_sorted_rows(
        harness.run_with_stops(), "page_id", "item_no", DRIVER
    ) == [(2, 0, "ana"), (2, 1, "bo"), (4, 0, "cy")]
    assert collect_sorted_rows(
        harness.new_job().quarantine.read(), "page_id", "verdict"
    ) == [(6, "http_error")]


def test_pit_summary_recovers_after_failure(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, PitSummaryJob)
    pit_stop = {
        "season": 2023,
        "round": 1,
        "driverid": "ana",
        "stop_no": 1,
        "lap": "9",
        "duration": "20",
    }
    harness.deliver(
        pit_stops=[pit_stop, pit_stop | {"driverid": "bo", "duration": "25:10"}]
    )
    harness.run_with_stops()
    harness.deliver(
        pit_stops=[
            pit_stop | {"lap": "3", "duration": "30"},
            pit_stop | {"driverid": None},
        ]
    )
    assert_rows(
        harness.run(),
        [(2023, 1, "ana", 2, 50.0, 25.0, 3.0), (2023, 1, "bo", 1, 0.0, None, 9.0)],
    )


def test_pit_summary_file_count_is_bounded_regardless_of_race_and_task_count(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, PitSummaryJob)
    entries = [
        (256 * i, f"driver {driver_number}")
        for i in range(40)
        for driver_number in range(10)
    ]
    harness.deliver(
        pit_stops=[
            {"season": 2023, "round": race, "driverid": name, "stop_no": 1}
            for race, name in entries
        ]
    )
    assert_rows(
        harness.run().select("round", DRIVER, "pitstop_count"),
        [(*entry, 1) for entry in entries],
    )
    assert len(list(tmp_path.glob("out/pit_summary*/**/*.parquet"))) == 2 * 16


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, TelemetryWindowJob)
    harness.deliver(car_samples=[sample(0)])
    harness.run()
    processed_files = set(tmp_path.glob("in/*/part-*"))
    harness.deliver(car_samples=[sample(1)])
    for file in set(tmp_path.glob("in/*/part-*")) - processed_files:
        os.utime(file, (10**9, 10**9))
    assert collect_sorted_rows(harness.run(), "sample_count") == [(2,)]


def test_duplicate_schedule_event_does_not_trigger_recomputation(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SessionFeaturesJob, f"{tmp_path}/in")
    harness.deliver(
        event_schedule=[make_event()],
        session_laps=make_stint(3),
        car_samples=[sample(150)],
    )
    harness.run_with_stops()
    harness.deliver(
        event_schedule=[make_event(), make_event(round=2)],
        session_laps=make_stint(3) + make_stint(4, round=2),
    )
    assert collect_sorted_rows(harness.run(), "round", "lap_count", "max_speed") == [
        (1, 3, 100.0),
        (2, 4, None),
    ]


def test_correction_can_worsen_or_remove_best_lap(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, LeaderboardJob)
    initial_laps = [
        ("1", 1, 80),
        ("1", 2, 85),
        ("2", 1, 81),
        ("3", 1, 85),
        ("4", 1, 86),
    ]
    harness.deliver(
        session_laps=[
            make_lap(lap_number, 0, 90, seconds, driver_number=car)
            for car, lap_number, seconds in initial_laps
        ]
    )
    harness.run()
    harness.deliver(
        session_laps=[
            make_lap(1, 0, 90, 99, driver_number="1", row_id=6, received_at=LATER),
            make_lap(1, 0, 90, None, driver_number="2", row_id=7, received_at=LATER),
            make_lap(
                1,
                0,
                90,
                70,
                driver_number="4",
                row_id=8,
                received_at=datetime(2020, 1, 1),
            ),
        ]
    )
    leaderboard_df = harness.run_with_stops().select(
        "driver_number", "timed_laps", "best_lap_number", "place", "gap_us"
    )
    assert_rows(
        leaderboard_df,
        [("1", 2, 2, 1, 0), ("3", 1, 1, 1, 0), ("4", 1, 1, 3, to_micros(1))],
    )


def test_telemetry_windows_deduplicate_samples_and_include_late_data(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, TelemetryWindowJob)
    harness.deliver(
        car_samples=[sample(0, 100), sample(0, 100), sample(60, None, None, None)]
    )
    harness.run()
    harness.deliver(car_samples=[sample(0, 100), sample(59.999999, 200, None, True)])
    assert_rows(
        harness.run_with_stops().drop(*CAR),
        [
            (SESSION_START, 2, 150.0, 200.0, 50.0, 0.5),
            (SESSION_START.replace(minute=1), 1, *[None] * 4),
        ],
    )


def test_laps_and_samples_join_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, LapTelemetryJob)
    harness.deliver(
        session_laps=[make_lap(1, 0, 100)],
        car_samples=[sample(10, 100, 10), sample(100, 300, None, True)],
    )
    harness.run()
    harness.deliver(
        session_laps=[
            make_lap(2, 100, 200, row_id=2),
            make_lap(3, None, 300, row_id=3),
        ],
        car_samples=[sample(10, 100, 10), sample(20, 200, 40), sample(150, 50, 80)],
    )
    assert_rows(
        harness.run_with_stops().drop(*CAR),
        [(1, 1, 4, 20.0, 0.25, 300.0), (2, 2, 2, 80.0, 0.5, 300.0)],
    )


@pytest.mark.parametrize("files", [1, 5])
def test_replay_emits_all_rows_across_multiple_micro_batches(
    spark, small_data_dir, tmp_path, files
):
    pit_stops_df = spark.read.parquet(f"{small_data_dir}/pit_stops.parquet")
    pit_stops_df.repartition(files).write.parquet(f"{tmp_path}/pit_stops.parquet")
    query = PitSummaryJob(spark, f"{tmp_path}/out").start(
        replay_table(spark, str(tmp_path), "pit_stops")
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == pit_stops_df.count()


@pytest.mark.parametrize("job_class", [TelemetryWindowJob, LapTelemetryJob])
def test_batch_with_late_data_reads_only_affected_race_partitions(
    spark, tmp_path, job_class
):
    harness = StreamJobHarness(spark, tmp_path, job_class)
    past_races = [
        {"season": 2021},
        *({"season": 2020, "round": race} for race in range(1, 20)),
    ]
    harness.deliver(session_laps=[make_lap(1, 0, 100, **race) for race in past_races])
    harness.deliver(car_samples=[sample(10, **race) for race in past_races])
    harness.run()
    # Corrupt the other races' files so the job fails unless they are pruned.
    other_race_files = [
        file
        for file in tmp_path.glob("out/**/*.parquet")
        if "season=2020/round=1/" not in str(file)
    ]
    assert len(other_race_files) >= 3 * (len(past_races) - 1)
    original_contents = {file: file.read_bytes() for file in other_race_files}
    for file in other_race_files:
        file.write_bytes(bytes(len(original_contents[file])))
    harness.deliver(
        session_laps=[
            make_lap(1, 0, 100, round=2, row_id=40),
            make_lap(2, 5, 100, season=2020, row_id=50),
        ]
    )
    harness.deliver(car_samples=[sample(10, round=2), sample(20, season=2020)])
    result_df = harness.run()
    for file in other_race_files:
        file.write_bytes(original_contents[file])
    unchanged_rows = {(2021, 1, 1), *((2020, race, 1) for race in range(2, 20))}
    assert set(collect_sorted_rows(result_df, "season", "round", "sample_count")) == {
        (2020, 1, 2),
        (2023, 2, 1),
        *unchanged_rows,
    }


def list_race_partitions(base_dir) -> set[str]:
    return {path.name for path in base_dir.glob("out/*/season=*/*")}


def test_lap_telemetry_recovers_from_failures_during_migration_to_grouped_partitions(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, LapTelemetryJob)
    races = range(race_tables.MAX_RACE_FOLDERS + 1)
    harness.deliver(
        session_laps=[make_lap(1, 0, 100, row_id=1000)],
        car_samples=[sample(10, round=256)],
    )
    harness.run()
    harness.deliver(session_laps=[make_lap(2, 5, 100, round=race) for race in races])
    harness.deliver(car_samples=[sample(20, round=race) for race in races])
    expected = [(1, 1, 1), *((race, 2, 1 + (race == 256)) for race in races)]
    assert_rows(
        harness.run_with_stops().select("round", "lap_number", "sample_count"), expected
    )
    assert list_race_partitions(tmp_path) == {"round_group=0", "round_group=1"}


def test_telemetry_windows_deduplicate_samples_in_grouped_partitions(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, TelemetryWindowJob)
    races = range(race_tables.MAX_RACE_FOLDERS + 1)
    harness.deliver(car_samples=[sample(10, round=race) for race in races])
    harness.run()
    # Corrupt the other round group's files so the job fails unless they are pruned.
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.glob("out/*/*/round_group=1/**/*.parquet")
    }
    assert len(original_contents) == 3
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    harness.deliver(car_samples=[sample(10), sample(20)])
    result_df = harness.run()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_rows(
        result_df.select("round", "sample_count"),
        [(race, 1 + (race == 1)) for race in races],
    )
    assert list_race_partitions(tmp_path) == {"round_group=0", "round_group=1"}


def test_leaderboards_are_computed_per_race_in_grouped_partitions(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, LeaderboardJob)
    races = range(race_tables.MAX_RACE_FOLDERS + 1)
    harness.deliver(
        session_laps=[make_lap(1, 0, 90, 80 + race, round=race) for race in races]
    )
    harness.run()
    harness.deliver(
        session_laps=[make_lap(1, 0, 90, None, row_id=1000, received_at=LATER)]
    )
    expected = [(race, to_micros(80 + race), 1) for race in races if race != 1]
    assert_rows(harness.run().select("round", "best_lap_us", "place"), expected)
    assert list_race_partitions(tmp_path) == {"round_group=0", "round_group=1"}
