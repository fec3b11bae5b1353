"""Test lap distance steps against a pure-Python reference, for both chunked and unchunked cumulative sums."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from lapforge.operators import ordered
from lapforge.plans.timing.comparisons import lap_time_delta
from lapforge.plans.timing.distance import lap_steps
from tests.sessions import make_lap, sample
from tests.support import assert_rows, get_final_plan, collect_sorted_rows, table


def reference_lap_steps(
    row_id: int, start: int, end: int, speeds: dict[int, float | None]
) -> list[tuple]:
    points, prev_time_s, distance_m = [], start, 0.0
    for time_s in sorted(time_s for time_s in speeds if start <= time_s <= end):
        if speeds[time_s] is not None:
            distance_m += speeds[time_s] / 3.6 * (time_s - prev_time_s)
            points.append((float(time_s - start), distance_m))
        prev_time_s = time_s
    lap_length_m = max((distance_m for _, distance_m in points), default=None)
    return [
        (row_id, *prev_point, *point, lap_length_m)
        for prev_point, point in zip([(None, None), *points], points)
    ]


@pytest.mark.parametrize("copies", [1, 900])
def test_lap_steps_span_chunk_boundaries_and_null_speed_gaps(spark, copies):
    rng = random.Random(copies)
    dense_speeds = {
        time_s: rng.choice([None, 0.0, 36.0, 72.0, -36.0]) for time_s in range(1500)
    }
    dense_speeds |= dict.fromkeys(
        [*range(150), *range(400, 600), *range(1400, 1500)]
    ) | dict.fromkeys(range(900, 1000), -36.0)
    speeds_by_car = {"7": dense_speeds, "8": {3: None, 5: 36.0, 9: None, 12: 72.0}}
    lap_bounds = [("7", 0, 1000), ("7", 1000, 1500), ("7", 420, 580), ("8", 0, 20)]
    laps = [
        make_lap(1, start, end, driver_number=car) for car, start, end in lap_bounds
    ]
    samples = [
        sample(time_s, speed, driver_number=car)
        for car, speeds in speeds_by_car.items()
        for time_s, speed in speeds.items()
    ]
    samples += [sample(950, -36.0)] * copies
    steps_df = lap_steps(
        table(spark, "session_laps", laps), table(spark, "car_samples", samples)
    )
    expected = [
        step
        for row_id, (car, *interval) in enumerate(lap_bounds, 1)
        for step in reference_lap_steps(row_id, *interval, speeds_by_car[car])
    ]
    assert_rows(steps_df.filter("since_s IS DISTINCT FROM time_s"), expected)


def test_lap_samples_are_shuffled_and_sorted_once(spark):
    plan = get_final_plan(
        lap_steps(
            table(spark, "session_laps", [make_lap(1, 0, 9)]),
            table(spark, "car_samples", [sample(5)]),
        )
    )
    assert (
        plan.count("Exchange hashpartitioning(row_id")
        == plan.count("Sort [row_id")
        == 1
    )


def test_partition_size_stays_bounded_as_sample_count_grows(spark):
    cars = [str(number) for number in range(50 * spark.sparkContext.defaultParallelism)]
    speeds = dict.fromkeys(range(1, 11), 36.0)
    laps_df = table(
        spark, "session_laps", [make_lap(1, 0, 10, driver_number=car) for car in cars]
    )
    samples_df = table(
        spark,
        "car_samples",
        [sample(time_s, 36.0, driver_number=car) for car in cars for time_s in speeds],
    )
    with patch.object(ordered, "ROWS_PER_TASK", 100):
        steps_df = lap_steps(laps_df, samples_df)
    assert_rows(
        steps_df,
        [
            step
            for row_id in range(1, len(cars) + 1)
            for step in reference_lap_steps(row_id, 0, 10, speeds)
        ],
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                steps_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 300
    )


def test_lap_time_delta_materializes_one_row_per_lap(spark):
    laps_df = table(
        spark, "session_laps", [make_lap(1, 0, 10, 10), make_lap(2, 20, 40, 20)]
    )
    deltas_df = lap_time_delta(
        laps_df, table(spark, "car_samples", [sample(10, 72), sample(40, 36)]), marks=2
    )
    expected = [
        (1, 1, 100.0, 1, 0.0),
        (1, 2, 200.0, 1, 0.0),
        (2, 1, 100.0, 1, 5.0),
        (2, 2, 200.0, 1, 10.0),
    ]
    assert_rows(
        deltas_df.select(
            "row_id", "mark_no", "distance_m", "reference_row_id", "delta_s"
        ),
        expected,
    )
    assert spark.read.parquet(*deltas_df.inputFiles()).count() == 2
