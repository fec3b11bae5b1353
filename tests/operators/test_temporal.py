import random

import pytest

from lapforge.operators.temporal import (
    BUCKET_WIDTH,
    BUCKETS_PER_TURN,
    asof_join,
    interval_join,
)
from tests.support import assert_rows, make_df

BUCKET_CYCLE_WIDTH = BUCKET_WIDTH * BUCKETS_PER_TURN
EDGE_CASE_TIMES = [
    None,
    -(2**63),
    -BUCKET_WIDTH,
    -1,
    0,
    1,
    BUCKET_WIDTH - 1,
    BUCKET_WIDTH,
    BUCKET_CYCLE_WIDTH,
    BUCKET_CYCLE_WIDTH + 1,
    2**63 - 1,
]


def random_rows(count: int, num_timestamps: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    timestamps = EDGE_CASE_TIMES + [
        random.Random(i).randrange(3 * BUCKET_CYCLE_WIDTH) for i in range(20)
    ]
    return [
        (
            row_id,
            rng.choice(["a", "b", None]),
            *rng.choices(timestamps, k=num_timestamps),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_nested_loop_join(spark, how):
    points = [*random_rows(150, 1, seed=1), (150, "without intervals", 5)]
    intervals = [
        *random_rows(60, 2, seed=2),
        (60, "a", -(2**63), 2**63 - 1),
        (61, "b", 1, 1),
    ]
    expected = []
    for point in points:
        matches = [
            (interval_id, start, end)
            for interval_id, key, start, end in intervals
            if None not in (key, start, end, point[2])
            and key == point[1]
            and start <= point[2] <= end
        ]
        expected += [
            (*point, *match)
            for match in matches or ([(None,) * 3] if how == "left" else [])
        ]
    joined_df = interval_join(
        make_df(spark, "point int, key string, at bigint", points),
        make_df(spark, "span int, key string, since bigint, until bigint", intervals),
        ["key"],
        "at",
        "since",
        "until",
        how,
    )
    assert_rows(joined_df, expected)


def test_asof_join_takes_all_values_from_latest_reading(spark):
    rows = [*random_rows(150, 1, seed=3), (150, "without readings", 5)]
    values = {
        (key, ts): row_id if row_id % 3 else None
        for row_id, key, ts in random_rows(30, 1, seed=4)
        if ts is not None
    }
    readings = [(*key_and_ts, value) for key_and_ts, value in values.items()] * 2
    expected = []
    for row_id, key, ts in rows:
        prior_times = [
            time
            for reading_key, time in values
            if None not in (key, ts) and reading_key == key and time <= ts
        ]
        latest_time = max(prior_times, default=None)
        expected.append((row_id, key, ts, latest_time, values.get((key, latest_time))))
    joined_df = asof_join(
        make_df(spark, "row int, key string, at bigint", rows),
        make_df(spark, "key string, read_at bigint, value int", readings),
        ["key"],
        "at",
        "read_at",
    )
    assert_rows(joined_df, expected)
