"""Tests for reading directories of raw responses. All response bodies, including malformed ones, are synthetic."""

import gzip
import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from lapforge.cli import main
from lapforge.keys import Seasons
from lapforge.plans.feed import queries
from lapforge.plans.feed.ingest import TABLES, ingest_feed, ingest_responses
from lapforge.sources.feed import REQUEST_KEY
from lapforge.sources.responses import read_responses
from lapforge.sources.tables import read_saved_table, read_table
from lapforge.streaming.inputs import stream_table
from lapforge.streaming.queries import streaming_feed_results
from lapforge.streaming.results import RaceResultsJob
from tests.pages import make_page, result
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_csv_rows,
    collect_sorted_rows,
    settings,
    get_reference_sql,
)


def write_files(directory: Path, bodies: dict[str, str | bytes]) -> str:
    """Write the bodies to files with mtimes increasing by one second, and return the directory path."""
    for mtime, (name, body) in enumerate(bodies.items(), 1):
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(body.encode() if isinstance(body, str) else body)
        os.utime(directory / name, (mtime, mtime))
    return str(directory)


def make_results_payload(*drivers: str) -> str:
    return make_page("results", [result(driver) for driver in drivers])["payload"]


@pytest.fixture(scope="module")
def raw_data_dir(spark, small_data_dir, tmp_path_factory) -> str:
    """Return a data directory containing the HTTP 200 sample pages as raw response files."""
    bodies = {}
    for row in (
        read_table(spark, small_data_dir, "feed_pages")
        .filter("http_status = 200")
        .collect()
    ):
        prefix = "/".join(
            f"{name}={row[name]}" for name in REQUEST_KEY if row[name] is not None
        )
        bodies[
            f"{prefix},fetched_at={row.fetched_at:%Y%m%dT%H%M%S.%f},page_id={row.page_id}.json"
        ] = (row.payload or "")
    return str(
        Path(write_files(tmp_path_factory.mktemp("raw") / "responses", bodies)).parent
    )


def test_parses_request_key_from_path(spark, tmp_path):
    request_keys = {
        "drivers.json": ("drivers", None, None, 30),
        "drivers-2.json": ("drivers", None, None, 30),
        "2024.json": ("calendar", 2024, None, 30),
        "second try+1/2024/5/driverstandings.json": ("driverStandings", 2024, 5, 30),
        "2023/1000/laps_3.json": ("laps", 2023, 1000, 30),
        "2024/5/results,page_offset=60.json": ("results", 2024, 5, 60),
        "dataset=a%2Fb/round=-7.json": ("a/b", None, -7, 30),
        "notes.txt": ("notes", None, None, 30),
    }
    body = json.dumps({"MRData": {"offset": "30"}})
    bodies = dict.fromkeys(request_keys, body) | {"new one/2022.json": ""}
    input_dir = write_files(tmp_path / "season=1/1999/a [b] 100%", bodies)
    expected = request_keys | {"new one/2022.json": ("calendar", 2022, None, 0)}
    responses_df = read_responses(spark, input_dir)
    assert_rows(
        responses_df.select("path", *REQUEST_KEY),
        [(path, *key) for path, key in expected.items()],
    )
    assert collect_sorted_rows(
        responses_df.filter("path = '2024.json'"), "fetched_at"
    ) == [(datetime(1970, 1, 1, 0, 0, 3),)]
    assert len(set(collect_sorted_rows(responses_df, "page_id"))) == len(expected)


def test_report_covers_every_file_and_malformed_files_do_not_supersede_valid_ones(
    spark, tmp_path
):
    valid_body = make_results_payload("zoë", "bo")
    malformed = {
        "cut": valid_body[:-9].encode(),
        "empty": b"",
        "html": b"<html>",
        "twice": b"{}{}",
        "latin": b'{"a":"\xe9"}',
    }
    bodies = {"old": make_results_payload("old"), "good": valid_body, **malformed}
    input_dir = write_files(
        tmp_path / "in",
        {f"{name}/2024/1/results.json": body for name, body in bodies.items()},
    )
    report_df = ingest_responses(spark, input_dir, f"{tmp_path}/out")
    assert_rows(
        report_df.selectExpr(
            "split(path, '/')[0]", "byte_count", "verdict", "record_count"
        ),
        [
            ("old", len(bodies["old"]), "superseded", 0),
            ("good", len(valid_body), "current", 2),
        ]
        + [(name, len(body), "bad_json", 0) for name, body in malformed.items()],
    )
    quarantine_df = read_saved_table(spark, f"{tmp_path}/out/quarantine")
    assert_rows(
        quarantine_df.selectExpr("split(path, '/')[0]", "body"), malformed.items()
    )
    with pytest.raises(FileNotFoundError):
        ingest_responses(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    assert [
        row["driver_driverid"] for row in read_csv_rows(tmp_path / "out" / "Results")
    ] == ["zoë", "bo"]


def test_season_filter_prunes_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "2024/1/results.json": make_results_payload("ana"),
            "2023/1/results.json": " " * 9999,
        },
    )
    # The 2023 file exceeds maxLength, so the read fails unless it is pruned.
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        report_df = ingest_responses(
            spark, input_dir, f"{tmp_path}/out", Seasons(2024, 2024)
        )
    assert collect_sorted_rows(report_df, "season", "record_count") == [(2024, 1)]


def test_scan_and_quarantine_queries_on_raw_files_match_reference_sql(
    spark, small_data_dir, raw_data_dir
):
    assert_matches_sql(
        queries.json_pages_scan(spark, raw_data_dir),
        get_reference_sql("json_pages_scan"),
        small_data_dir,
    )
    expected_sql = f"FROM ({get_reference_sql('feed_quarantine')}) WHERE verdict NOT IN ('no_response', 'http_error')"
    quarantine_df = queries.feed_quarantine(spark, raw_data_dir)
    assert_matches_sql(quarantine_df, expected_sql, small_data_dir)
    assert not quarantine_df.filter("verdict = 'bad_json'").isEmpty()


def test_raw_file_ingestion_matches_feed_table_ingestion(
    spark, small_data_dir, raw_data_dir, tmp_path
):
    main(
        [
            "responses",
            "--input",
            f"{raw_data_dir}/responses",
            "--output",
            f"{tmp_path}/raw",
        ]
    )
    ingest_feed(
        read_table(spark, small_data_dir, "feed_pages"),
        f"{tmp_path}/direct",
        seasons=None,
    )
    assert all(
        read_csv_rows(tmp_path / "raw" / name)
        == read_csv_rows(tmp_path / "direct" / name)
        for name in TABLES
    )
    assert read_csv_rows(tmp_path / "raw" / "Results")


def test_gzip_files_are_decompressed_and_corrupt_files_retain_raw_bytes(
    spark, tmp_path
):
    payload = make_results_payload("ana")
    compressed = gzip.compress(payload.encode())
    corrupt = {
        "cut": compressed[:-4],
        "garbled": compressed[:10] + b"\xff" * 9,
        "plain": payload.encode(),
        "empty": b"",
    }
    bodies = {f"{name}/2024.json.gz": body for name, body in corrupt.items()}
    valid = {"2024.json.gz": compressed, "2024.json": payload.encode()}
    responses_df = read_responses(
        spark, write_files(tmp_path, bodies | valid | {"2023.json.gz": " " * 9999})
    )
    expected = [
        (path, "calendar", body, payload if path in valid else None)
        for path, body in (bodies | valid).items()
    ]
    # The 2023 file exceeds maxLength, so the read fails unless it is pruned.
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        assert_rows(
            responses_df.filter("season = 2024").select(
                "path", "dataset", "body", "payload"
            ),
            expected,
        )


def test_streaming_results_update_as_raw_files_arrive(spark, tmp_path):
    def ingest_files(bodies: dict[str, str | bytes]) -> list[tuple]:
        write_files(tmp_path / "responses", bodies)
        results_df = RaceResultsJob(spark, f"{tmp_path}/live").catch_up(
            stream_table(spark, str(tmp_path), "feed_pages")
        )
        return collect_sorted_rows(results_df, "round", "driver_driverid")

    assert ingest_files({"2024/1/results.json": make_results_payload("ana", "bo")}) == [
        (1, "ana"),
        (1, "bo"),
    ]
    second_batch = {
        "2024/1/results,fetched_at=20240602T000000.json": make_results_payload("bo"),
        "2024/1/results,fetched_at=20240603T000000.json": make_results_payload(
            "cut off"
        )[:-9],
        "season=2024/round=2/results.json.gz": gzip.compress(
            make_results_payload("cy").encode()
        ),
    }
    assert ingest_files(second_batch) == [(1, "bo"), (2, "cy")]
    assert collect_sorted_rows(
        RaceResultsJob(spark, f"{tmp_path}/live").quarantine.read(), "round", "verdict"
    ) == [(1, "bad_json")]


def test_raw_file_replay_matches_reference_sql(spark, small_data_dir, raw_data_dir):
    results_df = streaming_feed_results(spark, raw_data_dir)
    assert_matches_sql(
        results_df, get_reference_sql("streaming_feed_results"), small_data_dir
    )
