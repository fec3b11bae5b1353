"""Predict a car's next clean lap time from its earlier laps, its tyres and the weather.

Lap time depends mostly on the circuit, an effect that the car's best lap so far already captures. The model
therefore predicts only the delta from that best lap.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from lapforge.functions.values import clamp, flag, micros_to_seconds
from lapforge.keys import CAR
from lapforge.operators.ordered import OrderedScan, preceding_last, preceding_min
from lapforge.plans.models.fitting import (
    fit_and_save,
    save_report,
    score_with_saved_model,
    split_by_season,
)
from lapforge.plans.timing.laps import is_clean, get_latest_lap_versions
from lapforge.plans.timing.weather import with_weather

# Clamp lap time deltas to this limit, since outliers such as spins and cool-down laps do not reflect pace.
MAX_TIME_DELTA_S = 3.0

_SESSION_TYPES = ["Q", "S", "R"]
_COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]


def build_lap_examples(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one example per timed clean lap after a car's first. Features omit the lap's own times to avoid leakage."""
    clean_lap_time = when(is_clean(), micros_to_seconds("lap_time_us")).alias(
        "lap_time_s"
    )
    timed_laps = get_latest_lap_versions(
        laps, "compound", "tyre_life", "fresh_tyre", "lap_start_us", clean_lap_time
    )
    timed_laps = with_weather(
        timed_laps.filter("lap_time_s IS NOT NULL"), weather, "lap_start_us"
    )
    lap = struct(
        "lap_time_s", "lap_number", "compound", "tyre_life", "rainfall", "track_temp"
    )
    history = OrderedScan.fit(laps, CAR, ["lap_number"]).apply(
        timed_laps, best=preceding_min(lap), previous=preceding_last(lap)
    )
    return history.filter("previous IS NOT NULL").select(
        "row_id",
        "season",
        "lap_time_s",
        col("best.lap_time_s").alias("best_so_far_s"),
        _clamp_or_zero("lap_time_s - best.lap_time_s", MAX_TIME_DELTA_S).alias("label"),
        array(*_feature_columns()).alias("inputs"),
    )


def _clamp_or_zero(expression: str, limit: float) -> Column:
    return coalesce(clamp(expr(expression), -limit, limit), lit(0.0))


def _feature_columns() -> list[Column]:
    return [
        _clamp_or_zero("previous.lap_time_s - best.lap_time_s", MAX_TIME_DELTA_S),
        _clamp_or_zero("double(lap_number) - best.lap_number", 50.0),
        _clamp_or_zero("tyre_life - best.tyre_life", 50.0),
        _clamp_or_zero("tyre_life - previous.tyre_life", 50.0),
        _clamp_or_zero("track_temp - best.track_temp", 20.0),
        _clamp_or_zero("double(rainfall) - double(best.rainfall)", 1.0),
        _clamp_or_zero("double(rainfall) - double(previous.rainfall)", 1.0),
        flag(col("fresh_tyre")),
        *(expr(f"int(session_type = '{name}')") for name in _SESSION_TYPES),
        *(
            expr(f"int(compound <=> '{name}') - int(best.compound <=> '{name}')")
            for name in _COMPOUNDS
        ),
    ]


def predict_lap_times(
    laps: DataFrame, weather: DataFrame, output_dir: str
) -> DataFrame:
    """Predict recent lap times. Report median absolute error for the model and a training-median baseline."""
    train_df, test_df = split_by_season(build_lap_examples(laps, weather))
    fit_and_save(
        LinearRegression(solver="normal", regParam=0.01),
        train_df,
        f"{output_dir}/model",
    )
    predictions = score_with_saved_model(test_df, f"{output_dir}/model").selectExpr(
        "row_id", "lap_time_s", "best_so_far_s + prediction AS predicted_s"
    )
    median_lap_time = train_df.agg(percentile_approx("lap_time_s", 0.5)).scalar()
    metrics = predictions.withColumn("baseline_s", median_lap_time).selectExpr(
        "count(*) AS scored_rows",
        "percentile_approx(abs(predicted_s - lap_time_s), 0.5) AS median_absolute_error",
        "percentile_approx(abs(baseline_s - lap_time_s), 0.5) AS baseline_median_absolute_error",
    )
    save_report(metrics, f"{output_dir}/report")
    return predictions
