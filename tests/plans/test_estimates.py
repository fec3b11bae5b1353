import numpy as np
import pytest

from lapforge.plans.timing.queries import (
    approx_describe_telemetry,
    approx_distinct_telemetry,
)
from lapforge.plans.timing.telemetry_profile import estimate_volume
from lapforge.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def samples(spark, data_dir):
    return read_table(spark, data_dir, "car_samples").toArrow().to_pandas()


def test_quartiles_are_within_rank_tolerance_and_other_statistics_are_exact(
    spark, data_dir, samples
):
    melted_pdf = samples.melt(
        ["season", "session_type"], ["speed", "throttle", "rpm"]
    ).dropna()
    groups = {
        key: group.to_numpy()
        for key, group in melted_pdf.groupby(["season", "session_type", "variable"])[
            "value"
        ]
    }
    summaries = approx_describe_telemetry(spark, data_dir).collect()
    assert sorted(row[:3] for row in summaries) == sorted(groups)
    for row in summaries:
        values = groups[row[:3]]
        exact_stats = (len(values), values.mean(), values.min(), values.max())
        assert (
            row.value_count,
            row.mean_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact_stats)
        for probability, quartile in zip(
            (0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)
        ):
            assert quartile in values
            assert np.sum(values < quartile) <= (probability + 0.01) * len(values) + 1
            assert np.sum(values <= quartile) >= (probability - 0.01) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, samples):
    columns = ["round", "session_type", "driver_number", "session_time_us"]
    estimates = {
        row[0]: row[1:]
        for row in collect_sorted_rows(approx_distinct_telemetry(spark, data_dir))
    }
    assert set(estimates) == set(samples["season"])
    for season, season_pdf in samples.groupby("season"):
        assert estimates[season][0] == len(season_pdf)
        exact_counts = [
            len(season_pdf.drop_duplicates(columns[:num_keys]))
            for num_keys in (2, 3, 4)
        ]
        assert estimates[season][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    samples_df = spark.range(200_000, numPartitions=1).selectExpr(
        "2023 AS season",
        "id % 7 AS round",
        "'R' AS session_type",
        "'1' AS driver_number",
        "id AS session_time_us",
    )
    [(_, _, *baseline)] = collect_sorted_rows(estimate_volume(samples_df))
    [(_, _, *with_duplicates)] = collect_sorted_rows(
        estimate_volume(samples_df.union(samples_df.where("round < 3")).repartition(5))
    )
    assert baseline == with_duplicates == pytest.approx([7, 7, 200_000], rel=0.05)
