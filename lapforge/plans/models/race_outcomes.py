"""Predict podiums, finishing positions and fastest laps from pre-race features.

Lap times are not comparable across circuits, nor are points across rounds, so both are normalized by the best
value in the same race. The models are linear, so Spark fits them in a few passes over the data.
"""

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, percentile_approx

from lapforge.functions.values import clamp
from lapforge.keys import DRIVER, ENTRY, RACE
from lapforge.operators.joins import with_group_aggregates
from lapforge.operators.statistics import with_rank
from lapforge.plans.models.fitting import (
    fit_and_save,
    rightly_ordered_share,
    save_report,
    score_with_saved_model,
    split_by_season,
)

BACK_OF_FIELD_POSITION = 22
MAX_FINISH_POSITION = 99.0
MAX_GAP_PERCENT = 5

_POSITION_COLUMNS = [
    "quali_position",
    "grid",
    "driver_rank_pre",
    "constructor_rank_pre",
]
_STANDINGS_TOTAL_COLUMNS = [
    "driver_points_pre",
    "driver_wins_pre",
    "constructor_points_pre",
]
_TIME_COLUMNS = [
    *("q1_s", "q2_s", "q3_s"),
    *(
        f"{session}_{stat}_lap_s"
        for session in ("fp2", "fp3", "q")
        for stat in ("best", "mean")
    ),
]


def build_race_examples(df: DataFrame, target: str) -> DataFrame:
    """Build one example per race and non-null driver in the training table, with ``target`` as its ``label``."""
    entries = df.selectExpr(
        *ENTRY,
        f"{target} AS label",
        *_POSITION_COLUMNS,
        *_STANDINGS_TOTAL_COLUMNS,
        *_TIME_COLUMNS,
    ).na.drop(subset=DRIVER)
    race_best_aggs = {
        f"best_{name}": expr(f"max({name})") for name in _STANDINGS_TOTAL_COLUMNS
    } | {
        f"best_{name}": expr(f"min({name}) FILTER (WHERE {name} > 0)")
        for name in _TIME_COLUMNS
    }
    features_expr = f"array({', '.join(_feature_expressions())}) AS inputs"
    return with_group_aggregates(entries, RACE, **race_best_aggs).selectExpr(
        *ENTRY, "label", features_expr
    )


def _feature_expressions() -> list[str]:
    """Return bounded, non-null SQL feature expressions, so that models are robust to missing values and outliers."""
    # Qualifying and grid positions fall back to each other when null. A grid position of 0 is a pit lane start.
    raw_positions = [
        "coalesce(quali_position, grid)",
        "coalesce(grid, quali_position)",
        *_POSITION_COLUMNS[2:],
    ]
    positions = [
        f"if({pos} BETWEEN 1 AND {BACK_OF_FIELD_POSITION}, {pos}, {BACK_OF_FIELD_POSITION})"
        for pos in raw_positions
    ]
    return [
        *positions,
        *(f"ln({pos})" for pos in positions),
        *(
            f"if({pos} BETWEEN 1 AND {BACK_OF_FIELD_POSITION}, 1, 0)"
            for pos in raw_positions
        ),
        *(
            f"least(greatest(try_divide({name}, best_{name}), 0), 1)"
            for name in _STANDINGS_TOTAL_COLUMNS
        ),
        *(
            f"if({name} > 0, least(100 * ({name} / best_{name} - 1), {MAX_GAP_PERCENT}), 0)"
            for name in _TIME_COLUMNS
        ),
        *(f"if({name} > 0, 1, 0)" for name in _TIME_COLUMNS),
    ]


def logistic_regression() -> GeneralizedLinearRegression:
    """Return the logistic regression estimator for binary targets."""
    return GeneralizedLinearRegression(family="binomial", regParam=0.05, tol=1e-3)


def predict_podium(df: DataFrame, output_dir: str) -> DataFrame:
    """Predict podium probabilities for recent races. Report the Brier score against a training base-rate baseline."""
    train_df, test_df = split_by_season(build_race_examples(df, "target_podium"))
    fit_and_save(logistic_regression(), train_df, f"{output_dir}/model")
    predictions = score_with_saved_model(test_df, f"{output_dir}/model")
    base_rate = train_df.agg(avg("label")).scalar()
    metrics = predictions.withColumn("baseline", base_rate).selectExpr(
        "count(*) AS scored_rows",
        "avg(pow(prediction - label, 2)) AS brier_score",
        "avg(pow(baseline - label, 2)) AS baseline_brier_score",
    )
    save_report(metrics, f"{output_dir}/report")
    return predictions.selectExpr(
        *ENTRY, "label AS target_podium", "prediction AS probability"
    )


def predict_fastest_lap(df: DataFrame, output_dir: str) -> DataFrame:
    """Predict fastest-lap probabilities for recent races. Report the ROC AUC."""
    train_df, test_df = split_by_season(build_race_examples(df, "target_fastest_lap"))
    fit_and_save(logistic_regression(), train_df, f"{output_dir}/model")
    predictions = score_with_saved_model(test_df, f"{output_dir}/model")
    save_report(rightly_ordered_share(predictions), f"{output_dir}/report")
    return predictions.selectExpr(
        *ENTRY, "label AS target_fastest_lap", "prediction AS probability"
    )


def predict_finish(df: DataFrame, output_dir: str) -> DataFrame:
    """Predict finishing positions and order for recent races. Report the MAE against a training-median baseline."""
    train_df, test_df = split_by_season(build_race_examples(df, "target_finish_pos"))
    clamped_train_df = train_df.withColumn(
        "label", clamp(col("label"), 1.0, MAX_FINISH_POSITION)
    )
    fit_and_save(
        LinearRegression(solver="normal", regParam=0.05),
        clamped_train_df,
        f"{output_dir}/model",
    )
    predictions = with_rank(
        score_with_saved_model(test_df, f"{output_dir}/model"),
        RACE,
        ["prediction", DRIVER],
        "predicted_order",
    )
    median_position = train_df.agg(percentile_approx("label", 0.5)).scalar()
    metrics = predictions.withColumn("baseline", median_position).selectExpr(
        "count(label) AS scored_rows",
        "avg(abs(prediction - label)) AS mean_absolute_error",
        "avg(abs(baseline - label)) AS baseline_mean_absolute_error",
    )
    save_report(metrics, f"{output_dir}/report")
    return predictions.selectExpr(
        *ENTRY,
        "label AS target_finish_pos",
        "prediction AS predicted_pos",
        "predicted_order",
    )
