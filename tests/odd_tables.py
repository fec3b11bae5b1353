"""Copies of the sample tables that are deliberately corrupted or emptied for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapforge.sources.schemas import SCHEMAS

_SESSION_COLUMNS = {"season", "round", "session_type"}
_NON_NULLABLE_COLUMNS = {
    "feed_pages": {"page_id", "dataset", "fetched_at", "page_offset"},
    "drivers": {"driver_key", "driverid"},
    "event_schedule": {"race_id", "season", "round", "is_testing"},
    "constructor_results": {"row_id"},
    "session_laps": {
        *_SESSION_COLUMNS,
        "row_id",
        "driver_number",
        "lap_number",
        "received_at",
    },
    "car_samples": {
        *_SESSION_COLUMNS,
        "driver_number",
        "session_time_us",
        "sampled_at",
    },
    "weather_readings": {*_SESSION_COLUMNS, "time_us"},
}
_TABLES_WITHOUT_ID = ("car_samples", "weather_readings")


def write_empty_tables(source: str, target: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{source}/{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)


def write_dirty_tables(source: str, target: Path) -> str:
    """Write a shuffled copy of each table with missing values, values from other rows and duplicate keys.

    To simulate skew, a third of each table's rows are duplicates of a single row.
    """
    for name in SCHEMAS:
        rng = random.Random(name)
        table = pq.read_table(f"{source}/{name}.parquet")
        source_rows = table.to_pylist()
        if name in _TABLES_WITHOUT_ID:
            # Rows sharing a key and timestamp must stay identical, so corrupt them before duplicating.
            rows_by_key = {
                tuple(row[key] for key in sorted(_NON_NULLABLE_COLUMNS[name])): row
                for row in source_rows
            }
            rows = [
                _corrupt_row(name, row, source_rows, rng)
                for row in rows_by_key.values()
            ]
            rows += rng.sample(rows, len(rows) // 5)
        else:
            oversampled_rows = source_rows + rng.sample(
                source_rows, len(source_rows) // 2
            )
            rows = source_rows[::2] + [
                _corrupt_row(name, row, source_rows, rng) for row in oversampled_rows
            ]
        rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        rng.shuffle(rows)
        if name not in _TABLES_WITHOUT_ID:
            ids = rng.sample(range(len(rows)), len(rows))
            rows = [
                row | {table.column_names[0]: row_id} for row, row_id in zip(rows, ids)
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _corrupt_row(
    table_name: str, row: dict, source_rows: list[dict], rng: random.Random
) -> dict:
    row = dict(row)
    for column in sorted(
        row.keys()
        - _NON_NULLABLE_COLUMNS.get(table_name, {"row_id", "season", "round"})
    ):
        if rng.random() < 0.08:
            empty_value = {float: float("nan"), str: ""}.get(type(row[column]))
            far_future = 10**15 if column == "lap_end_us" else None
            row[column] = rng.choice(
                [None, empty_value, far_future, rng.choice(source_rows)[column]]
            )
    return row
