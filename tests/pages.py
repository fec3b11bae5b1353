"""Builders for feed responses. All names and values are synthetic."""

import json
from datetime import datetime

from lapforge.sources.feed import DATASETS

CIRCUIT = {
    "circuitId": "ring",
    "circuitName": "The Ring",
    "Location": {"locality": "Town", "country": "Land"},
}


def make_page(
    dataset: str,
    *record_lists: list | None,
    day: int = 1,
    total: str | None = None,
    **overrides
) -> dict:
    """Build a ``feed_pages`` row. Per-round datasets get one race for each list in ``record_lists``."""
    spec = DATASETS[dataset]
    outer_records = (
        [{"Circuit": CIRCUIT, spec.inner: records} for records in record_lists]
        if spec.inner
        else record_lists[0]
    )
    return {
        "dataset": dataset,
        "season": 2024 if spec.inner or dataset == "calendar" else None,
        "round": 1 if spec.inner else None,
        "page_offset": 0,
        "fetched_at": datetime(2024, 6, day),
        "http_status": 200,
        "payload": json.dumps(
            {"MRData": {"total": total, spec.table: {spec.outer: outer_records}}},
            indent=1,
        ),
    } | overrides


def result(driver_id: str | None, position: str = "1", **fields) -> dict:
    """Build a record for the results dataset."""
    return {"Driver": {"driverId": driver_id}, "position": position} | fields
