"""Forecast podium probabilities for races that have qualifying data but no results yet."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lapforge.keys import CONSTRUCTOR, DRIVER, ENTRY, RACE
from lapforge.operators.joins import lookup
from lapforge.plans.models.fitting import fit_and_save, score_with_saved_model
from lapforge.plans.models.race_outcomes import logistic_regression, build_race_examples
from lapforge.plans.results.cleaning import (
    PHASES,
    deduplicate_entries,
    qualifying_values,
)
from lapforge.plans.results.standings import CONSTRUCTORS, DRIVERS
from lapforge.plans.results.training import (
    TrainingInputs,
    slim_training_table,
    wide_features,
)
from lapforge.runtime import materialize
from lapforge.sources.feed import RECORD_ORDER, get_current_pages, read_records


def fit_forecast_model(inputs: TrainingInputs, path: str) -> None:
    """Train the podium classifier on all stored races and save it to ``path``, overwriting any existing model."""
    examples = materialize(
        _build_examples(slim_training_table(inputs._replace(pit_stops=None)))
    )
    fit_and_save(
        logistic_regression(),
        examples.withColumn("inputs", array_to_vector("inputs")),
        path,
    )


def forecast_podiums(
    pages: DataFrame, inputs: TrainingInputs, model_path: str
) -> DataFrame:
    """Score the ``upcoming_entries`` of ``pages`` with a saved model, adding a podium ``probability``."""
    entries = materialize(upcoming_entries(pages, inputs))
    features = entries.join(
        wide_features(inputs.session_features, inputs.drivers), ENTRY, "left"
    )
    examples = _build_examples(
        features.withColumn("target_podium", lit(None).cast("double"))
    )
    predictions = score_with_saved_model(
        examples.withColumn("inputs", array_to_vector("inputs")), model_path
    )
    return entries.join(
        predictions.selectExpr(*ENTRY, "prediction AS probability"), ENTRY
    )


def upcoming_entries(pages: DataFrame, inputs: TrainingInputs) -> DataFrame:
    """Return each driver's first qualifying row and pre-race standings for every race with no stored result."""
    records = read_records(
        get_current_pages(pages, ["qualifying"]), "qualifying"
    ).selectExpr(
        *RACE,
        f"struct({', '.join(RECORD_ORDER)}) AS row_id",
        f"record.Driver.driverId AS {DRIVER}",
        f"record.Constructor.constructorId AS {CONSTRUCTOR}",
        "record.position AS pos",
        *(f"record.{phase} AS {phase}" for phase in PHASES),
    )
    upcoming_df = lookup(
        records.na.drop(subset=RACE),
        inputs.race_results.select(*RACE).distinct(),
        RACE,
        "left_anti",
    )
    entries = materialize(
        deduplicate_entries(upcoming_df, CONSTRUCTOR, *qualifying_values())
    )
    with_driver_standings = DRIVERS.with_standing_before(
        entries, inputs.driver_standings
    )
    return CONSTRUCTORS.with_standing_before(
        materialize(with_driver_standings), inputs.constructor_standings
    )


def _build_examples(df: DataFrame) -> DataFrame:
    """Build podium examples with ``grid`` set to null, since the grid is only published with the race result."""
    return build_race_examples(
        df.withColumn("grid", lit(None).cast("double")), "target_podium"
    )
