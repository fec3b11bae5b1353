"""The modelling table: one row per driver and race, with every feature group and three targets.

``grid``, the qualifying columns, the ``_pre`` columns and the pace columns are known before the race. The other
result columns and the pit-stop columns describe the race itself and would cause target leakage if used as features.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lapforge.functions.values import flag
from lapforge.keys import CONSTRUCTOR, ENTRY, RACE, Seasons
from lapforge.operators.dedup import keep_first
from lapforge.operators.ordered import OrderedScan, nulls_last, row_number
from lapforge.plans.results import cleaning
from lapforge.plans.results.driver_codes import with_slug
from lapforge.plans.results.standings import CONSTRUCTORS, DRIVERS
from lapforge.plans.timing.features import FEATURES, read_session_features
from lapforge.plans.timing.saved_features import read_saved_features
from lapforge.plans.timing.sessions import FEATURE_SESSIONS, select_pace_sessions
from lapforge.runtime import materialize
from lapforge.sources.csv_files import write_csv
from lapforge.sources.tables import read_tables

PACE_SEASONS = FEATURE_SESSIONS.seasons
PACE_COLUMNS = {
    f"{session_type.lower()}_{feature}": (session_type, feature)
    for feature in sorted(FEATURES)
    for session_type in FEATURE_SESSIONS.types
}


class TrainingInputs(NamedTuple):
    """Input tables for the modelling table.

    ``row_id`` (``driver_key`` in ``drivers``) defines the source order and may be of any sortable type.
    """

    race_results: DataFrame
    qualifying_results: DataFrame
    pit_stops: DataFrame | None
    driver_standings: DataFrame
    constructor_standings: DataFrame
    drivers: DataFrame
    session_features: DataFrame


def read_inputs(
    spark: SparkSession, data_dir: str, session_features: DataFrame | None = None
) -> TrainingInputs:
    """Read the results tables in ``data_dir``, computing session features from its timing data if none are given."""
    features = (
        read_session_features(spark, data_dir)
        if session_features is None
        else session_features
    )
    return TrainingInputs(
        *read_tables(spark, data_dir, *TrainingInputs._fields[:-1]), features
    )


def read_pace(
    spark: SparkSession, data_dir: str, seasons: Seasons, saved_path: str | None = None
) -> DataFrame:
    """Read features for ``seasons`` from ``saved_path`` if given, otherwise from the timing data in ``data_dir``."""
    sessions = select_pace_sessions(seasons)
    if saved_path:
        return sessions.prune(read_saved_features(spark, saved_path))
    return read_session_features(spark, data_dir, sessions)


def pivot_sessions(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per key with all ``PACE_COLUMNS``, averaging each feature per session type."""
    return features.groupBy(*keys).agg(
        *(
            expr(f"avg(if(session_type = '{session_type}', {feature}, NULL)) AS {name}")
            for name, (session_type, feature) in PACE_COLUMNS.items()
        )
    )


def wide_features(features: DataFrame, drivers: DataFrame) -> DataFrame:
    """Pivot practice and qualifying pace to one row per race and driver slug."""
    return pivot_sessions(with_slug(features, drivers, "driver_id"), ENTRY)


def with_feature_groups(entries: DataFrame, inputs: TrainingInputs) -> DataFrame:
    """Left join qualifying, pit stops (if given), driver and constructor standings and pace onto ``entries``.

    Every group is first reduced to one row per key, so duplicates cannot cause join fan-out. The groups keyed
    by driver are joined consecutively so they can reuse the same partitioning.
    """
    qualifying = cleaning.deduplicate_entries(
        inputs.qualifying_results, *cleaning.qualifying_values()
    )
    table = entries.join(qualifying, ENTRY, "left")
    if inputs.pit_stops is not None:
        table = table.join(cleaning.pit_stop_summary(inputs.pit_stops), ENTRY, "left")
    table = (
        table.join(DRIVERS.before_each_race(inputs.driver_standings), ENTRY, "left")
        .join(wide_features(inputs.session_features, inputs.drivers), ENTRY, "left")
        .join(
            CONSTRUCTORS.before_each_race(inputs.constructor_standings),
            [*RACE, CONSTRUCTOR],
            "left",
        )
    )
    feed_columns = [
        name for name in table.columns if name not in (*entries.columns, *PACE_COLUMNS)
    ]
    return table.selectExpr(*entries.columns, *feed_columns, *PACE_COLUMNS)


def with_targets(results: DataFrame) -> DataFrame:
    """Add the three targets to typed results. The two binary targets are 0.0 where the source column is null."""
    return results.withColumns(
        {
            "target_finish_pos": col("pos"),
            "target_podium": flag(col("pos") <= 3).cast("double"),
            "target_fastest_lap": flag(col("fastestlap_rank") == 1).cast("double"),
        }
    )


def training_table(inputs: TrainingInputs) -> DataFrame:
    """Build the modelling table, keeping the first of any duplicate results. Null drivers count as one driver."""
    entries = cleaning.clean_results(keep_first(inputs.race_results, ENTRY, ["row_id"]))
    return with_targets(with_feature_groups(entries, inputs))


def slim_training_table(inputs: TrainingInputs) -> DataFrame:
    """Build the modelling table with only its keys, grid position, feature groups and targets."""
    results = inputs.race_results.select(
        "row_id", *ENTRY, CONSTRUCTOR, "grid", "pos", "fastestlap_rank"
    )
    entries = with_targets(
        cleaning.with_numbers(keep_first(results, ENTRY, ["row_id"]), "race_results")
    )
    return with_feature_groups(entries.drop("row_id", "pos", "fastestlap_rank"), inputs)


def table_order() -> list[Column | str]:
    """Return the sort order of the saved table: by race, then finishing position with nulls last."""
    return [*RACE, *nulls_last("pos"), "row_id"]


def save_training_table(inputs: TrainingInputs, path: str) -> DataFrame:
    """Build the modelling table, save it as CSV in ``table_order`` and return it."""
    table = materialize(training_table(inputs))
    write_csv(table.orderBy(*table_order()), path)
    return table


def with_sort_number(results: DataFrame) -> DataFrame:
    """Return each result's keys and position with ``sort_no``, its global row number in ``table_order``."""
    df = cleaning.with_numbers(results.select("row_id", *ENTRY, "pos"), "race_results")
    numbered = OrderedScan.fit(df, [], table_order()).apply(df, sort_no=row_number())
    return numbered.select("sort_no", *df.columns)
