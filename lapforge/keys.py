"""Key columns and the season range that a job covers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

DRIVER = "driver_driverid"
CONSTRUCTOR = "constructor_constructorid"
TIME = "session_time_us"

RACE = ["season", "round"]
ENTRY = [*RACE, DRIVER]
SESSION = [*RACE, "session_type"]
CAR = [*SESSION, "driver_number"]
LAP = [*CAR, "lap_number"]

# Races are partitioned by ranges of round numbers. Ranges are assigned round-robin to a fixed number of groups, because
# every partition directory costs a listing, a file and a rename regardless of its row count.
RACE_GROUP = ["season", "round_group"]
ROUNDS_PER_GROUP = 256
GROUPS_PER_SEASON = 16


def with_round_group(df: DataFrame) -> DataFrame:
    """Add the ``round_group`` partition column required by ``RACE_GROUP``."""
    return df.withColumn(
        "round_group", expr(f"(round div {ROUNDS_PER_GROUP}) % {GROUPS_PER_SEASON}")
    )


class Seasons(NamedTuple):
    """An inclusive range of seasons."""

    first: int
    last: int

    def condition(self) -> Column:
        """Return a filter on ``season`` that supports predicate pushdown."""
        return col("season").between(self.first, self.last)
