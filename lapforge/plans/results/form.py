"""Pre-race form features computed from each driver's previous starts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, explode, lit, sequence

from lapforge.functions.values import flag
from lapforge.keys import DRIVER, ENTRY, RACE
from lapforge.operators.ordered import OrderedScan, preceding_sum
from lapforge.plans.results.cleaning import clean_results, deduplicate_entries
from lapforge.runtime import materialize

RECENT_STARTS = 5


def driver_form(results: DataFrame, recent_starts: int = RECENT_STARTS) -> DataFrame:
    """Compute the driver's career totals, rolling means and circuit history as of each start.

    Only earlier starts count, across seasons and gaps. A start without a position or points still counts towards
    the rolling window size. A null circuit has no history.
    """
    starts = deduplicate_entries(
        clean_results(results), "circuit_id", "pos", "points", "is_dnf"
    )
    career_stats = materialize(
        OrderedScan.fit(results, [DRIVER], RACE).apply(
            starts,
            career_starts=preceding_sum(lit(1)),
            career_podiums=preceding_sum(flag(col("pos") <= 3)),
        )
    )

    # Explode each start into the windows it belongs to, so a driver's history need not fit in one partition.
    next_starts = explode(
        sequence(col("career_starts") + 1, col("career_starts") + recent_starts)
    )
    mean_columns = {
        "recent_mean_pos": "pos",
        "recent_mean_points": "points",
        "recent_dnf_rate": "is_dnf",
    }
    recent_form = career_stats.withColumn("career_starts", next_starts).groupBy(
        DRIVER, "career_starts"
    )
    recent_form = recent_form.agg(
        *(avg(source).alias(name) for name, source in mean_columns.items())
    )

    circuit_stats = OrderedScan.fit(career_stats, [DRIVER, "circuit_id"], RACE).apply(
        career_stats,
        visits=preceding_sum(flag(col("circuit_id").isNotNull())),
        placings=preceding_sum(
            flag(col("circuit_id").isNotNull() & col("pos").isNotNull())
        ),
        places=preceding_sum("pos"),
    )
    return circuit_stats.join(
        recent_form, [DRIVER, "career_starts"], "left"
    ).selectExpr(
        *ENTRY,
        "career_starts",
        "career_podiums",
        *mean_columns,
        "visits AS circuit_starts",
        "try_divide(places, placings) AS circuit_mean_pos",
    )
