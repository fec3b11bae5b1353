"""Select sessions from the event schedule and enrich rows with event metadata."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from lapforge.keys import RACE, Seasons
from lapforge.operators.dedup import keep_first
from lapforge.operators.joins import KeySet, lookup

EVENT_CONTEXT = {
    "racename": "event_name",
    "circuit_name": "event_location",
    "circuit_country": "event_country",
    "event_date": "event_date",
}


@dataclass(frozen=True)
class SessionSelection:
    """A filter on scheduled sessions by season range and session type, excluding testing events."""

    seasons: Seasons
    types: tuple[str, ...]

    def events(self, schedule: DataFrame) -> DataFrame:
        """Filter the schedule to non-testing events in the selected seasons."""
        return schedule.filter(self.seasons.condition() & ~col("is_testing"))

    def grid(self, schedule: DataFrame) -> DataFrame:
        """Return one row per selected session, whether or not it has data."""
        races = self.events(schedule).select(*RACE).distinct()
        return races.withColumn("session_type", explode(lit(sorted(set(self.types)))))

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter by season and session type only, which does not require the schedule."""
        return df.filter(
            self.seasons.condition() & col("session_type").isin(*self.types)
        )

    def select(self, schedule: DataFrame, *tables: DataFrame) -> list[DataFrame]:
        """Filter each table to the selected sessions, pushing the season and round predicates down to the scans."""
        race_keys = KeySet(self.events(schedule).select(*RACE))
        return [race_keys.narrow(self.prune(df)) for df in tables]

    def with_event(self, df: DataFrame, schedule: DataFrame) -> DataFrame:
        """Filter to the selected sessions and add the ``EVENT_CONTEXT`` columns as strings, empty where null."""
        context_exprs = (
            f"coalesce(string({source}), '') AS {name}"
            for name, source in EVENT_CONTEXT.items()
        )
        events = keep_first(
            self.events(schedule).selectExpr("race_id", *RACE, *context_exprs),
            RACE,
            ["race_id"],
        )
        return lookup(self.prune(df), events, RACE, "inner").selectExpr(
            *df.columns, *EVENT_CONTEXT
        )


# The seasons and session types that the feature table and the raw export cover by default.
FEATURE_SESSIONS = SessionSelection(Seasons(2018, 2024), ("FP2", "FP3", "Q"))
EXPORT_SESSIONS = SessionSelection(Seasons(2018, 2024), ("FP1", "FP2", "FP3", "Q", "R"))


def select_pace_sessions(seasons: Seasons) -> SessionSelection:
    """Select the sessions that provide pace features for races in the given seasons."""
    return SessionSelection(seasons, FEATURE_SESSIONS.types)
