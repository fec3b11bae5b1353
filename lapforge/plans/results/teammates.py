"""Comparisons between drivers who shared a constructor in a race, and so had the same car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapforge.functions.text import to_integer, to_seconds
from lapforge.keys import CONSTRUCTOR, DRIVER, RACE
from lapforge.operators.fields import with_expected_wins, with_rank_counts
from lapforge.operators.joins import with_group_aggregates
from lapforge.operators.statistics import exact_quantiles
from lapforge.plans.results.cleaning import PHASES, deduplicate_entries
from lapforge.runtime import IterationCheckpointer, materialize, scratch_space

LINEUP_KEY = [*RACE, CONSTRUCTOR]
DRIVERS_PER_BLOCK = 64
STRENGTH_ITERATIONS = 20


def build_lineups(entries: DataFrame) -> DataFrame:
    """Drop entries with a null constructor and add the ``size`` of each constructor's line-up in that race."""
    return with_group_aggregates(
        entries.filter(col(CONSTRUCTOR).isNotNull()), LINEUP_KEY, size=count("*")
    )


def pair_teammates(
    lineups: DataFrame, drivers_per_block: int = DRIVERS_PER_BLOCK
) -> DataFrame:
    """Return one row per pair of teammates, as structs ``a`` and ``b``, where ``a`` has the lower driver id.

    A line-up normally has two cars, which gives one row. To avoid skew, the join key is salted with a block
    number that spreads very large line-ups over many tasks.
    """
    member = struct(*lineups.drop(*LINEUP_KEY, "size").columns)
    num_blocks = ceil(col("size") / drivers_per_block)
    left = lineups.select(
        *LINEUP_KEY,
        pmod(xxhash64(DRIVER), num_blocks).alias("block"),
        member.alias("a"),
    )
    right = lineups.select(
        *LINEUP_KEY,
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        member.alias("b"),
    )
    return (
        left.join(right, [*LINEUP_KEY, "block"])
        .filter(f"a.{DRIVER} < b.{DRIVER}")
        .drop("block")
    )


def qualifying_duels(qualifying: DataFrame) -> DataFrame:
    """Aggregate qualifying head-to-heads per season and teammate pair, using the last phase where both set a time."""
    entries = deduplicate_entries(
        qualifying, CONSTRUCTOR, *(to_seconds(phase).alias(phase) for phase in PHASES)
    )
    last_shared_phase = coalesce(
        *(
            expr(
                f"if(a.{phase} > 0 AND b.{phase} > 0, (a.{phase} AS a, b.{phase} AS b), NULL)"
            )
            for phase in reversed(PHASES)
        )
    )
    duels = pair_teammates(build_lineups(entries)).select(
        "season",
        CONSTRUCTOR,
        col(f"a.{DRIVER}").alias("driver_a"),
        col(f"b.{DRIVER}").alias("driver_b"),
        last_shared_phase.alias("times"),
    )
    pair_keys = ["season", CONSTRUCTOR, "driver_a", "driver_b"]
    ratios = (
        duels.filter("times IS NOT NULL")
        .groupBy(*pair_keys, expr("times.a / times.b AS ratio"))
        .agg(
            count("*").alias("frequency"),
            expr("count_if(times.a < times.b) AS a_faster"),
            expr("count_if(times.b < times.a) AS b_faster"),
        )
    )
    aggregates = {
        "duels": F.sum("frequency"),
        "a_faster": F.sum("a_faster"),
        "b_faster": F.sum("b_faster"),
    }
    season_stats = exact_quantiles(
        ratios, pair_keys, "ratio", {"median_ratio": 0.5}, **aggregates
    )
    return season_stats.select(*pair_keys, *aggregates, "median_ratio")


def driver_strength(results: DataFrame, steps: int = STRENGTH_ITERATIONS) -> DataFrame:
    """Rate drivers independently of their cars, using the finishing order of classified teammates.

    Fits a Bradley-Terry model with Hunter's (2004) update, using one win and one loss against an opponent of
    strength 1 as a prior. Regular line-ups are aggregated to head-to-head counts before the first iteration.
    Line-ups larger than one block skip the pairwise join; the same exact sums are computed over the whole group.
    """
    entries = deduplicate_entries(
        results, CONSTRUCTOR, to_integer("positiontext").alias("place")
    )
    lineups = build_lineups(entries.filter("place IS NOT NULL"))
    is_large = col("size") > DRIVERS_PER_BLOCK
    head_to_head = materialize(_head_to_head_counts(lineups.filter(~is_large)))
    large_lineups = lineups.filter(is_large)
    large_lineups = (
        None
        if large_lineups.isEmpty()
        else materialize(
            with_rank_counts(large_lineups, LINEUP_KEY, "place").filter("level < size")
        )
    )

    ratings = lineups.select(DRIVER, lit(1.0).alias("strength")).distinct()
    checkpointer = IterationCheckpointer()
    for _ in range(steps):
        with scratch_space(results.sparkSession):
            strengths = ratings.select(DRIVER, "strength")
            win_stats = _pairwise_expected_wins(head_to_head, strengths)
            if large_lineups is not None:
                win_stats = win_stats.unionByName(
                    _large_lineup_expected_wins(large_lineups, strengths)
                )
            sums = (F.sum(name).alias(name) for name in ("duels", "wins", "expected"))
            update_expr = (
                "(wins + 1) / (2 / (strength + 1) + expected / strength) AS strength"
            )
            totals = win_stats.groupBy(DRIVER, "strength").agg(*sums)
            ratings = checkpointer.advance(
                totals.selectExpr(DRIVER, "duels", "wins", update_expr)
            )
    return ratings


def _head_to_head_counts(lineups: DataFrame) -> DataFrame:
    duels = pair_teammates(lineups).filter("a.place != b.place")
    directed_pairs = duels.selectExpr(
        f"""stack(2, a.{DRIVER}, b.{DRIVER}, a.place < b.place, b.{DRIVER}, a.{DRIVER}, b.place < a.place)
            AS ({DRIVER}, opponent, won)"""
    )
    return directed_pairs.groupBy(DRIVER, "opponent").agg(
        count("*").alias("duels"), count_if("won").alias("wins")
    )


def _pairwise_expected_wins(head_to_head: DataFrame, strengths: DataFrame) -> DataFrame:
    joined = head_to_head.join(strengths, DRIVER).join(
        strengths.toDF("opponent", "other"), "opponent"
    )
    return joined.selectExpr(
        DRIVER,
        "strength",
        "duels",
        "wins",
        "duels * strength / (strength + other) AS expected",
    )


def _large_lineup_expected_wins(
    large_lineups: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Compute expected wins per line-up, subtracting the contribution of tied drivers because ties are not counted."""
    joined = with_expected_wins(
        large_lineups.join(strengths, DRIVER), LINEUP_KEY, log("strength"), "of_all"
    )
    joined = with_expected_wins(
        joined, [*LINEUP_KEY, "place"], log("strength"), "of_level"
    )
    return joined.selectExpr(
        DRIVER,
        "strength",
        "size - level AS duels",
        "size - ahead - level AS wins",
        "of_all - of_level AS expected",
    )
