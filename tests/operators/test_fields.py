import numpy as np
import pytest
from pyspark.sql.functions import col

from lapforge.operators.fields import with_expected_wins, with_rank_counts
from tests.support import assert_rows, make_df

FIELDS = {
    "wide": np.random.default_rng(1).uniform(-300, 300, 500),
    "level": np.full(3, 8.6),
    "ties": np.array([1.0, 2.0, 2.0, 3.0]),
    "alone": np.zeros(1),
}


def members(spark):
    return make_df(
        spark,
        "field string, skill double",
        [(name, skill) for name in FIELDS for skill in FIELDS[name]],
    )


@pytest.mark.parametrize("skills_per_block", [1024, 40])
def test_expected_wins_match_sum_of_pairwise_win_probabilities(spark, skills_per_block):
    assert_rows(
        with_expected_wins(
            members(spark), ["field"], col("skill"), "wins", skills_per_block
        ),
        [
            (name, skill, (1 / (1 + np.exp(skills - skill))).sum())
            for name, skills in FIELDS.items()
            for skill in skills
        ],
    )


def test_rank_counts_report_lower_and_tied_values(spark):
    assert_rows(
        with_rank_counts(members(spark), ["field"], "skill"),
        [
            (name, skill, int(sum(skills < skill)), int(sum(skills == skill)))
            for name, skills in FIELDS.items()
            for skill in skills
        ],
    )
