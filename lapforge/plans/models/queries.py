"""Queries that train a model. Each predictor saves its ``model`` in a directory named after the query.

Race models include pace features for ``seasons``. Given a saved ``features`` table, they skip reading laps and samples.
"""

from pyspark.sql import DataFrame, SparkSession

from lapforge.keys import Seasons
from lapforge.plans.models.forecast import fit_forecast_model, forecast_podiums
from lapforge.plans.models.lap_times import predict_lap_times
from lapforge.plans.models.race_outcomes import (
    predict_fastest_lap,
    predict_finish,
    predict_podium,
)
from lapforge.plans.models.styles import cluster_styles
from lapforge.plans.results.training import (
    PACE_SEASONS,
    read_inputs,
    read_pace,
    slim_training_table,
)
from lapforge.plans.timing.features import read_session_features
from lapforge.runtime import materialize, new_folder
from lapforge.sources.tables import read_table, read_tables


def _pre_race_table(
    spark: SparkSession, data_dir: str, seasons: Seasons, features: str | None
) -> DataFrame:
    inputs = read_inputs(spark, data_dir, read_pace(spark, data_dir, seasons, features))
    return slim_training_table(inputs._replace(pit_stops=None))


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or new_folder(spark, 'models')}/{name}"


def podium_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = PACE_SEASONS,
    features: str | None = None,
) -> DataFrame:
    """Train on past seasons and predict each driver's podium probability in recent races."""
    pre_race_df = _pre_race_table(spark, data_dir, seasons, features)
    return predict_podium(pre_race_df, _folder(spark, output_dir, "podium_model"))


def finish_position_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = PACE_SEASONS,
    features: str | None = None,
) -> DataFrame:
    """Train on past seasons and predict the finishing order of recent races."""
    pre_race_df = _pre_race_table(spark, data_dir, seasons, features)
    return predict_finish(
        pre_race_df, _folder(spark, output_dir, "finish_position_model")
    )


def fastest_lap_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = PACE_SEASONS,
    features: str | None = None,
) -> DataFrame:
    """Train on past seasons and predict each driver's probability of setting the fastest lap in recent races."""
    pre_race_df = _pre_race_table(spark, data_dir, seasons, features)
    return predict_fastest_lap(
        pre_race_df, _folder(spark, output_dir, "fastest_lap_model")
    )


def upcoming_race_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = PACE_SEASONS,
    features: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Forecast each driver's podium probability in races that have qualifying data but no stored result yet.

    Pass the path of a saved ``model`` to skip training.
    """
    inputs = read_inputs(
        spark, data_dir, materialize(read_pace(spark, data_dir, seasons, features))
    )
    if model is None:
        model = f"{_folder(spark, output_dir, 'upcoming_race_forecast')}/model"
        fit_forecast_model(inputs, model)
    return forecast_podiums(read_table(spark, data_dir, "feed_pages"), inputs, model)


def lap_time_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model of a car's next clean lap time on its earlier laps, tyres and weather, and score recent laps."""
    laps, weather = read_tables(spark, data_dir, "session_laps", "weather_readings")
    return predict_lap_times(
        laps, weather, _folder(spark, output_dir, "lap_time_model")
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers' sessions into three styles by throttle, brake and top speed, standardized per session."""
    return cluster_styles(read_session_features(spark, data_dir))
