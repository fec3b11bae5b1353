"""Tests for the feed jobs, using synthetic responses that include failed and malformed ones."""

from datetime import date

import pytest

from lapforge.keys import DRIVER, Seasons
from lapforge.plans.feed.audits import (
    landed_inventory,
    paging_audit,
    quarantine_responses,
)
from lapforge.plans.feed.census import profile_feed_columns
from lapforge.plans.feed.ingest import TABLES, ingest_feed
from lapforge.plans.feed.tables import feed_table, race_calendar
from lapforge.plans.feed.upserts import upsert_drivers, upsert_results
from lapforge.sources.csv_files import read_csv_by_name
from lapforge.sources.feed import get_current_pages, read_records
from lapforge.sources.landing import write_landing_pages
from tests.pages import make_page, result
from tests.support import assert_rows, collect_sorted_rows, table


def make_current_pages(spark, *rows: dict):
    return get_current_pages(table(spark, "feed_pages", rows))


@pytest.fixture
def fetches(spark):
    """Return pages for one request that was fetched six times and one that never succeeded."""
    rows = [
        make_page("results", [result("first")], day=1),
        make_page("results", [result("tied")], day=2),
        make_page("results", [result("winner")], day=2),
        make_page("results", [result("error")], day=3, http_status=500),
        make_page("results", day=4, payload='{"MRData": {"RaceT'),
        make_page("results", day=5, http_status=None, payload=None),
        make_page("seasons", [], payload="<html>"),
    ]
    return table(spark, "feed_pages", rows)


def test_current_pages_keep_only_latest_valid_fetch(fetches):
    assert collect_sorted_rows(
        feed_table(get_current_pages(fetches), "results"), DRIVER
    ) == [("winner",)]


def test_failed_responses_are_quarantined(spark, fetches, tmp_path):
    verdicts = [
        "superseded",
        "superseded",
        "current",
        "http_error",
        "bad_json",
        "no_response",
        "bad_json",
    ]
    audit_df = quarantine_responses(fetches, str(tmp_path))
    assert collect_sorted_rows(audit_df, "page_id", "verdict", "needs_refetch") == [
        (page_id, verdict, page_id == 7) for page_id, verdict in enumerate(verdicts, 1)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(
        quarantined_df, "page_id", "payload"
    ) == collect_sorted_rows(fetches.filter("page_id > 3"), "page_id", "payload")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/refetch")) == [
        ("seasons", None, None, 0)
    ]


def test_records_are_numbered_across_races_and_missing_lists_yield_no_rows(spark):
    pages_df = make_current_pages(
        spark,
        make_page(
            "results",
            [result("a"), None],
            None,
            [],
            [result("a", Unlisted={"x": "y"}), {"Driver": None}],
        ),
        make_page("results", round=2, payload="{}"),
        make_page(
            "results",
            round=3,
            payload='{"MRData": {"RaceTable": {"Races": [null, {}]}}}',
        ),
    )
    assert_rows(
        read_records(pages_df, "results").select(
            "item_no", "record.Driver.driverId", "circuit.circuitId"
        ),
        [(0, "a", "ring"), (1, None, "ring"), (2, "a", "ring"), (3, None, "ring")],
    )


def test_race_context_uses_last_calendar_entry(spark):
    pages_df = make_current_pages(
        spark,
        make_page(
            "calendar",
            [{"round": "1", "raceName": "Renamed", "date": " 2024-03-02 "}],
            page_offset=30,
        ),
        make_page(
            "calendar",
            [
                {"round": "01", "raceName": "First"},
                {"round": "2 "},
                {"round": "3", "date": "TBC"},
            ],
        ),
        make_page("pitstops", [{"stop": "2"}]),
        make_page("pitstops", [{"stop": "x"}], round=2),
    )
    assert_rows(
        race_calendar(pages_df),
        [
            (2024, 1, "Renamed", " 2024-03-02 ", date(2024, 3, 2)),
            (2024, 3, None, "TBC", None),
        ],
    )
    stops_df = feed_table(pages_df, "pitstops").select(
        "round", "racename", "circuit_location", "stop_no"
    )
    assert_rows(stops_df, [(1, "Renamed", "Town", 2), (2, None, "Town", None)])


def test_pagination_continues_after_empty_page(spark):
    pages_df = make_current_pages(
        spark,
        make_page("seasons", [{"season": "1950"}, {"season": "soon", "url": ""}]),
        make_page("seasons", [], page_offset=30),
        make_page("seasons", [{"season": "1950"}], page_offset=60),
    )
    assert_rows(
        feed_table(pages_df, "seasons"),
        [(0, 1950, None), (1, None, ""), (60, 1950, None)],
    )


def test_paging_audit_counts_timings_and_lists_failed_rounds(spark):
    laps = [{"Timings": [{}, {}]}, {"Timings": None}, None, {"Timings": [{}]}]
    rows = [
        make_page("laps", laps, total="5"),
        make_page("laps", laps[:1], total="many", page_offset=3),
        make_page("results", [result("a")], total="2"),
        make_page("sprint", http_status=429),
        make_page("sprint", [result("a")], round=None),
    ]
    assert_rows(
        paging_audit(table(spark, "feed_pages", rows)).drop("season", "round"),
        [
            ("laps", 2, 5, 5, True),
            ("results", 1, 2, 1, False),
            ("sprint", 0, None, 0, False),
        ],
    )


def test_column_profile_finds_undeclared_keys_at_any_depth(spark):
    records = [
        {
            "Penalty": {"Time": {"a": {"b": ""}}, "reason": None},
            "Notes": [],
            "text": '{"not": "entered"}',
        },
        {"Driver": {"code": "x"}, "driver_code": "the same column", "Empty": {}},
        None,
    ]
    assert_rows(
        profile_feed_columns(
            make_current_pages(
                spark, make_page("results", records), make_page("drivers", [])
            )
        ),
        [
            ("results", name, 1, 3)
            for name in ("Penalty_time_a_b", "Notes", "text", "driver_code")
        ],
    )


def test_ingestion_writes_requested_seasons_and_skips_empty_tables(spark, tmp_path):
    rows = [
        make_page("seasons", [{"season": "1950"}]),
        make_page(
            "laps", [{"number": "1", "Timings": [{"driverId": "ana", "time": "1:20"}]}]
        ),
        make_page("results", [result("old")], season=2023),
        make_page("sprint", http_status=503),
    ]
    for _ in range(2):
        report_df = ingest_feed(table(spark, "feed_pages", rows), str(tmp_path))
        assert_rows(
            report_df,
            [
                (name, int(name in ("Seasons", "Laps")), name in ("Seasons", "Laps"))
                for name in TABLES
            ],
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "Seasons",
        "Laps",
        "skipped_requests",
        "_replaced",
    }
    saved_df = read_csv_by_name(spark, f"{tmp_path}/Laps", "lap int, timings string")
    assert_rows(saved_df, [(1, '[{"driverid":"ana","time_text":"1:20"}]')])
    assert_rows(
        read_csv_by_name(spark, f"{tmp_path}/skipped_requests", "dataset string"),
        [("sprint",)],
    )


def test_season_range_scan_prunes_partitions(spark, tmp_path):
    rows = [
        make_page("results", [result("a"), result("b")], season=season)
        for season in (2019, 2021, None)
    ]
    rows += [
        make_page("results", [result("a")], season=2021, round=None),
        make_page("results", [], season=2021, round=2),
    ]
    write_landing_pages(make_current_pages(spark, *rows), str(tmp_path))
    inventory_df = landed_inventory(spark, str(tmp_path), Seasons(2020, 2022))
    assert_rows(inventory_df, [("results", 2021, 1, 2, 3)])
    assert all("season=2021" in file for file in inventory_df.inputFiles())
    assert_rows(landed_inventory(spark, str(tmp_path), Seasons(1990, 1990)), [])


def test_upsert_results_is_idempotent(spark, tmp_path):
    existing_rows = [
        {DRIVER: "ana", "status": "Finished"},
        {DRIVER: "bo"},
        {DRIVER: "bo", "pos": "8"},
        {},
    ]
    existing_df = table(
        spark, "race_results", existing_rows, season=2024, round=1, pos="9"
    )
    records = [result("ana", "1"), result("ana", "5"), result("cy", "2"), result(None)]
    pages_df = table(spark, "feed_pages", [make_page("results", records)])
    for _ in range(2):
        assert_rows(
            upsert_results(existing_df, pages_df, str(tmp_path)).select(
                DRIVER, "pos", "status", "merge_action"
            ),
            [
                ("ana", "1", None, "replaced"),
                ("bo", "9", None, "kept"),
                ("cy", "2", None, "inserted"),
            ],
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/null_keys"), "side") == [
        ("incoming",),
        ("stored",),
    ]


def test_upsert_drivers_applies_updates_from_later_batch(spark, tmp_path):
    existing_df = table(
        spark,
        "drivers",
        [{"driverid": "ana", "code": "OLD"}, {"driverid": "ana"}, {"driverid": "bo"}],
    )

    def run_upsert(*records: dict) -> list[tuple]:
        merged_df = upsert_drivers(
            existing_df,
            table(spark, "feed_pages", [make_page("drivers", list(records))]),
            str(tmp_path),
        )
        return collect_sorted_rows(merged_df, "driverid", "code", "merge_action")

    first_batch = [
        {"driverId": "ana"},
        {"driverId": "cy", "code": "C"},
        {"driverId": "cy", "code": "CY"},
    ]
    expected = [
        ("ana", None, "unchanged"),
        ("bo", None, "kept"),
        ("cy", "CY", "inserted"),
    ]
    assert run_upsert(*first_batch) == run_upsert(*first_batch) == expected
    assert run_upsert({"driverId": "cy"}) == [*expected[:2], ("cy", None, "updated")]
