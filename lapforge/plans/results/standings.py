"""Pre-race championship standings, and reconciliation of published standings with race results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from lapforge.functions.text import to_number
from lapforge.keys import CONSTRUCTOR, DRIVER, ENTRY, RACE
from lapforge.operators.joins import lookup
from lapforge.operators.ordered import OrderedScan, preceding_last, running_sum
from lapforge.plans.results.cleaning import deduplicate_entries

UNRANKED = 99.0
POINTS_TOLERANCE = 0.001


@dataclass(frozen=True)
class Championship:
    """Derives pre-race features from a standings table that is published after each round.

    Features are lagged by one row per season and competitor, ordered by round and then source order, so they need
    not come from the immediately preceding round. Missing or unparseable values fall back to the default.
    """

    competitor: str
    features: dict[str, tuple[str, float]]
    """Maps each output column to its source standings column and default value."""

    def before_each_row(self, standings: DataFrame) -> DataFrame:
        """Return the previous standing for every row. Rows with a null competitor get the defaults."""
        keys = ["row_id", *RACE, self.competitor]
        df = standings.select(*keys, self._standing().alias("standing"))
        valid_standings = df.filter(col(self.competitor).isNotNull())
        scan = OrderedScan.fit(
            valid_standings, ["season", self.competitor], ["round", "row_id"]
        )
        return (
            scan.apply(valid_standings, before=preceding_last("standing"))
            .unionByName(
                df.filter(col(self.competitor).isNull()), allowMissingColumns=True
            )
            .select(*keys, *self._values_before())
        )

    def before_each_race(self, standings: DataFrame) -> DataFrame:
        """Return one pre-race standing per race and competitor, matching ``before_each_row`` for its first row."""
        return self._before(self._after_each_race(standings), standings)

    def with_standing_before(
        self, entries: DataFrame, standings: DataFrame
    ) -> DataFrame:
        """Add the latest standing from an earlier round to ``entries``, even for races missing from ``standings``."""
        keys = [*RACE, self.competitor]
        races = self._after_each_race(standings).join(
            entries.select(*keys).na.drop().distinct(), keys, "full"
        )
        joined = lookup(entries, self._before(races, standings), keys).select(
            *entries.columns, *self.features
        )
        return joined.na.fill(
            {name: default for name, (_, default) in self.features.items()}
        )

    def _after_each_race(self, standings: DataFrame) -> DataFrame:
        valid_standings = standings.filter(col(self.competitor).isNotNull())
        return valid_standings.groupBy(*RACE, self.competitor).agg(
            max_by(self._standing(), "row_id").alias("standing")
        )

    def _before(self, races: DataFrame, standings: DataFrame) -> DataFrame:
        valid_standings = standings.filter(col(self.competitor).isNotNull())
        scan = OrderedScan.fit(valid_standings, ["season", self.competitor], ["round"])
        return scan.apply(races, before=preceding_last("standing")).select(
            *RACE, self.competitor, *self._values_before()
        )

    def _standing(self) -> Column:
        return struct(*(source for source, _ in self.features.values()))

    def _values_before(self) -> list[Column]:
        return [
            coalesce(to_number(f"before.{source}"), lit(default)).alias(name)
            for name, (source, default) in self.features.items()
        ]


DRIVERS = Championship(
    DRIVER,
    {
        "driver_points_pre": ("points", 0.0),
        "driver_wins_pre": ("wins", 0.0),
        "driver_rank_pre": ("pos", UNRANKED),
    },
)
CONSTRUCTORS = Championship(
    CONSTRUCTOR,
    {
        "constructor_points_pre": ("points", 0.0),
        "constructor_rank_pre": ("pos", UNRANKED),
    },
)


def reconcile_standings(standings: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each published driver standing with the running points total from the season's results.

    ``more_published`` indicates sprint points or races missing from the results.
    """
    points = to_number("points")
    published = deduplicate_entries(
        standings, points.alias("published_points"), lit(True).alias("is_published")
    )
    race_points = deduplicate_entries(
        results, points.alias("points"), lit(1).alias("results")
    )
    entries = standings.select(*ENTRY).union(results.select(*ENTRY)).na.drop()
    running_totals = OrderedScan.fit(entries, ["season", DRIVER], ["round"]).apply(
        published.join(race_points, ENTRY, "full"),
        result_rounds=running_sum("results"),
        summed_points=running_sum("points"),
    )
    points_diff = col("published_points") - col("summed_points")
    verdict = (
        when(points_diff.isNull(), "unreadable")
        .when(F.abs(points_diff) < POINTS_TOLERANCE, "equal")
        .when(points_diff > 0, "more_published")
        .otherwise("less_published")
    )
    return running_totals.filter("is_published").select(
        *ENTRY,
        "published_points",
        "result_rounds",
        "summed_points",
        verdict.alias("verdict"),
    )
