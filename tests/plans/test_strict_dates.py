"""Tests for strict date parsing. The invalid dates are synthetic."""

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from lapforge.functions.text import is_invalid_date, to_date
from lapforge.plans.archive.analysis import prepare_csv_archive
from lapforge.plans.results.publication import (
    InvalidDateError,
    publish_results,
    read_outcomes,
)
from lapforge.plans.results.queries import parse_dates
from tests.support import assert_rows, make_df, collect_sorted_rows, table, write_tables


def test_strict_mode_accepts_missing_and_valid_dates(spark):
    cases = {
        None: None,
        "": None,
        " \t": None,
        " 2024-02-29\n": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    }
    raw_df = make_df(spark, "text string", [(text,) for text in cases])
    parsed_df = raw_df.select(
        "text", to_date("text", strict=True), is_invalid_date("text")
    )
    assert_rows(parsed_df, [(*pair, False) for pair in cases.items()])


@pytest.mark.parametrize("text", ["2023-02-29", "2024-3-1", "0000-01-01", "soon"])
def test_invalid_date_is_null_in_lenient_mode_and_named_in_strict_mode_error(
    spark, tmp_path, text
):
    input_dir = write_tables(tmp_path, race_results=[{"date_text": text}])
    assert collect_sorted_rows(parse_dates(spark, input_dir), "race_date") == [(None,)]
    with pytest.raises(PySparkException, match=re.escape(f"'{text}'")):
        parse_dates(spark, input_dir, strict_dates=True).collect()


def test_failed_publish_keeps_existing_rows_and_successful_publish_overwrites_them(
    spark, tmp_path
):
    def publish(attempt_no: int, *texts: str | None) -> None:
        publish_results(
            table(spark, "race_results", [{"date_text": text} for text in texts]),
            str(tmp_path),
            attempt_no,
        )

    def collect_outcomes() -> list[tuple]:
        return collect_sorted_rows(
            read_outcomes(spark, str(tmp_path)),
            "attempt_no",
            "date_text",
            "race_date",
            "outcome",
        )

    publish(1, "2024-03-02", " ")
    with pytest.raises(InvalidDateError, match="Row 2 has the date '2024-13-01'"):
        publish(2, "2024-03-09", "2024-13-01", "NA")
    assert collect_outcomes() == [
        (1, " ", None, "published"),
        (1, "2024-03-02", date(2024, 3, 2), "published"),
        (2, "2024-13-01", None, "refused"),
        (2, "NA", None, "refused"),
    ]
    publish(3, None)
    assert collect_outcomes() == [(3, None, None, "published")]


def test_strict_mode_rejects_archive_with_invalid_race_date(spark, tmp_path):
    results_csv = (
        "raceId,constructorId,driverId,points,laps,positionOrder\n1,1,1,9,50,1\n"
    )
    (tmp_path / "constructor_results.csv").write_text(results_csv)
    (tmp_path / "races.csv").write_text("raceId,year,round,date\n1,1950,1,13 May\n")
    (tmp_path / "drivers.csv").write_text("driverId,driverRef\n1,ana\n")
    with pytest.raises(PySparkException, match="'13 May'"):
        prepare_csv_archive(spark, str(tmp_path), f"{tmp_path}/out", strict_dates=True)
    assert not (tmp_path / "out").exists()
