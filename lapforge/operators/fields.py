"""Compute exact pairwise scores within each group of competitors without materialising a row per pair."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    collect_list,
    count,
    inline,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lapforge.operators.joins import lookup, with_group_aggregates
from lapforge.operators.ordered import OrderedScan, running_sum
from lapforge.operators.statistics import frequency_table
from lapforge.runtime import materialize, ship_package

SKILLS_PER_BLOCK = 1024


def with_rank_counts(df: DataFrame, keys: Sequence[str], rank_col: str) -> DataFrame:
    """Add per-group counts of rows ranked before each row (``ahead``) and tied with it (``level``, itself included)."""
    rank_counts = frequency_table(df, [*keys, rank_col])
    cumulative = OrderedScan.fit(df, keys, [rank_col]).apply(
        rank_counts, so_far=running_sum("frequency")
    )
    standings = cumulative.selectExpr(
        *keys, rank_col, "so_far - frequency AS ahead", "frequency AS level"
    )
    return lookup(df, standings, [*keys, rank_col])


def with_expected_wins(
    df: DataFrame,
    keys: Sequence[str],
    skill: Column,
    output_col: str,
    skills_per_block: int = SKILLS_PER_BLOCK,
) -> DataFrame:
    """Add the sum of ``1 / (1 + exp(opponent skill - skill))`` over each row's group, including the row itself.

    Equal skills are pre-aggregated into counts. Each group's distinct skills are hashed into blocks, with one row per
    pair of blocks, so the work is quadratic in the distinct skills but distributed across tasks in fixed-size chunks.
    """
    ship_package(df.sparkSession)
    competitors = materialize(df.withColumn("_skill", skill))
    block_count = ceil(count("*") / skills_per_block)
    blocks = (
        with_group_aggregates(
            frequency_table(competitors, [*keys, "_skill"]), keys, _blocks=block_count
        )
        .groupBy(*keys, "_blocks", pmod(xxhash64("_skill"), "_blocks").alias("_block"))
        .agg(sort_array(collect_list(struct("_skill", "frequency"))).alias("_own"))
        .selectExpr(
            *keys, "_block", "explode(sequence(0, _blocks - 1)) AS _partner", "_own"
        )
    )
    opponents = blocks.selectExpr(
        *keys, "_partner AS _block", "_block AS _partner", "_own AS _others"
    )
    wins = pandas_udf(_expected_wins_by_block, "array<double>")(
        "_own._skill", "_others._skill", "_others.frequency"
    )
    totals = (
        blocks.join(opponents.hint("merge"), [*keys, "_block", "_partner"])
        .select(*keys, inline(arrays_zip("_own._skill", wins)).alias("_skill", "_wins"))
        .groupBy(*keys, "_skill")
        .agg(F.sum("_wins").alias(output_col))
    )
    return lookup(competitors, totals, [*keys, "_skill"]).select(
        *df.columns, output_col
    )


def expected_wins(
    skills: np.ndarray, others: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Return each skill's expected wins against the opponent skills in ``others``, weighted by ``frequencies``."""
    chunks = np.array_split(
        skills, 1 + len(skills) * len(others) // SKILLS_PER_BLOCK**2
    )
    with np.errstate(over="ignore"):
        return np.concatenate(
            [
                1 / (1 + np.exp(others - chunk[:, None])) @ frequencies
                for chunk in chunks
            ]
        )


def _expected_wins_by_block(
    skills: pd.Series, others: pd.Series, frequencies: pd.Series
) -> pd.Series:
    return pd.Series(list(map(expected_wins, skills, others, frequencies)))
