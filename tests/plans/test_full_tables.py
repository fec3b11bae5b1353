"""Tests for undeclared JSON keys and for features from the sprint and lap tables, using synthetic responses."""

from unittest.mock import patch

from lapforge.operators import json_leaves
from lapforge.plans.feed import queries
from lapforge.plans.results.queries import sprint_and_race_pace
from lapforge.runtime import materialize
from lapforge.sources.tables import read_saved_table
from tests.pages import make_page, result
from tests.support import assert_rows, collect_sorted_rows, write_tables

CALENDAR_PAGE = make_page(
    "calendar",
    [
        {
            "season": "2024",
            "round": "1",
            "raceName": "Opener",
            "Sprint": {"Time": {"utc": "9Z"}},
        }
    ],
)


def test_undeclared_nested_key_is_flattened_without_python_workers(spark, tmp_path):
    with patch.object(json_leaves, "materialize", wraps=materialize) as materialize_spy:
        races_df = queries.flatten_structs(
            spark, write_tables(tmp_path, feed_pages=[CALENDAR_PAGE])
        )
    assert races_df.columns[-2:] == ["Circuit_Location_country", "Sprint_Time_utc"]
    assert collect_sorted_rows(races_df, "season", "raceName", "Sprint_Time_utc") == [
        (2024, "Opener", "9Z")
    ]
    for df in (races_df, *(call.args[0] for call in materialize_spy.call_args_list)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_full_tables_include_race_context_and_all_keys_and_skip_empty_datasets(
    spark, tmp_path
):
    penalised_result = result("ana", Penalty={"Time": {"seconds": 5}}, round="final")
    pages = [
        CALENDAR_PAGE,
        make_page("results", [penalised_result], [None, {}]),
        make_page("laps", [{"Timings": [{"tyre": "soft"}]}]),
    ]
    input_dir = write_tables(
        tmp_path / "in", feed_pages=[*pages, make_page("sprint", [])]
    )
    assert_rows(
        queries.feed_full_tables(spark, input_dir, str(tmp_path)).drop(
            "page_id", "season", "round"
        ),
        [
            ("results", 0, "Penalty_time_seconds", "5", None),
            ("results", 0, "driver_driverId", "ana", None),
            ("results", 0, "position", "1", None),
            ("results", 0, "round", "final", None),
            ("laps", 0, "Timings", None, 1),
        ],
    )
    assert sorted(table_dir.name for table_dir in (tmp_path / "full").iterdir()) == [
        "Laps",
        "Results",
    ]
    results_df = read_saved_table(spark, f"{tmp_path}/full/Results")
    assert collect_sorted_rows(
        results_df, "record_no", "round", "racename", "circuit_location", "round~2"
    ) == [
        (record_no, 1, "Opener", "Town", record_round)
        for record_no, record_round in enumerate(["final", None, None])
    ]
    assert collect_sorted_rows(
        read_saved_table(spark, f"{tmp_path}/full/Laps"), "Timings"
    ) == [('[{"tyre":"soft"}]',)]


def test_race_pace_is_relative_to_all_drivers_and_carried_forward(spark, tmp_path):
    def make_feed_lap(lap_number: str, **lap_times: str) -> dict:
        return {
            "number": lap_number,
            "Timings": [
                {"driverId": driver_id, "time": time}
                for driver_id, time in lap_times.items()
            ],
        }

    laps = [
        make_feed_lap("1", ana="1:30", bo="1:50"),
        make_feed_lap("2", ana="80", bo="0", cy="120"),
    ]
    laps += [make_feed_lap("2.0", bo="100"), make_feed_lap("x", bo="9")]
    pages = [
        *(
            make_page(
                "results",
                [result("ana"), result("bo"), result(None)],
                round=round_number,
            )
            for round_number in (1, 2)
        ),
        make_page(
            "sprint",
            [result("bo", "2", points="7"), result("bo", "9"), result("cy")],
            round=2,
        ),
        make_page("laps", laps),
    ]
    assert_rows(
        sprint_and_race_pace(spark, write_tables(tmp_path, feed_pages=pages)).drop(
            "season"
        ),
        [
            (1, "ana", None, None, 2, 0.85, None),
            (1, "bo", None, None, 1, 1.1, None),
            (2, "ana", None, None, 0, None, 0.85),
            (2, "bo", 2.0, 7.0, 0, None, 1.1),
        ],
    )
