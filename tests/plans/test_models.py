"""Tests that evaluate the models on held-out seasons."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lapforge.keys import DRIVER, ENTRY, RACE
from lapforge.plans.models import queries, race_outcomes
from lapforge.plans.models.lap_times import build_lap_examples
from lapforge.plans.models.styles import cluster_styles
from lapforge.plans.results.queries import feature_left_joins
from lapforge.plans.timing.features import FEATURE_SCHEMA
from lapforge.plans.timing.sql import CAR, LATEST_LAPS, SESSION, SESSION_FEATURES
from lapforge.runtime import materialize
from tests import sessions
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    table,
)


def read_report(folder) -> dict:
    [file] = folder.glob("*/report/*.json")
    return json.loads(file.read_text())


@pytest.fixture(scope="module")
def modelling(spark, data_dir):
    return materialize(feature_left_joins(spark, data_dir))


@pytest.fixture(scope="module")
def past(modelling):
    return modelling.where(f"season < 2024 AND {DRIVER} IS NOT NULL").toPandas()


def scored_to_pandas(scored_df, modelling, target: str):
    holdout_df = modelling.where(f"season >= 2024 AND {DRIVER} IS NOT NULL")
    assert collect_sorted_rows(scored_df, *ENTRY, target) == collect_sorted_rows(
        holdout_df, *ENTRY, target
    )
    return scored_df.toPandas()


def test_podium_model_beats_base_rate_baseline(
    spark, data_dir, modelling, past, tmp_path
):
    scored = scored_to_pandas(
        queries.podium_model(spark, data_dir, str(tmp_path)), modelling, "target_podium"
    )
    assert scored.probability.between(0, 1).all()
    brier_score = ((scored.probability - scored.target_podium) ** 2).mean()
    baseline_score = ((past.target_podium.mean() - scored.target_podium) ** 2).mean()
    assert brier_score <= 0.95 * baseline_score
    assert read_report(tmp_path) == pytest.approx(
        {
            "scored_rows": len(scored),
            "brier_score": brier_score,
            "baseline_brier_score": baseline_score,
        }
    )


def test_finish_position_model_beats_median_baseline(
    spark, data_dir, modelling, past, tmp_path
):
    predictions_df = queries.finish_position_model(spark, data_dir, str(tmp_path))
    scored = scored_to_pandas(predictions_df, modelling, "target_finish_pos")
    mae = (scored.predicted_pos - scored.target_finish_pos).abs().mean()
    assert (
        mae
        <= 0.9
        * (past.target_finish_pos.median() - scored.target_finish_pos).abs().mean()
    )
    assert read_report(tmp_path)["mean_absolute_error"] == pytest.approx(mae)
    ordered = scored.sort_values(["predicted_pos", DRIVER])
    assert (ordered.predicted_order == ordered.groupby(RACE).cumcount() + 1).all()


def test_fastest_lap_model_meets_roc_auc_threshold(
    spark, data_dir, modelling, tmp_path
):
    scored = scored_to_pandas(
        queries.fastest_lap_model(spark, data_dir, str(tmp_path)),
        modelling,
        "target_fastest_lap",
    )
    negatives, positives = (
        group.to_numpy()
        for _, group in scored.groupby("target_fastest_lap").probability
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert read_report(tmp_path)["rightly_ordered_share"] == pytest.approx(roc_auc)


def test_holdout_targets_do_not_leak_into_predictions(modelling, tmp_path):
    flipped_df = modelling.withColumn(
        "target_podium", expr("if(season < 2024, target_podium, 1 - target_podium)")
    )
    expected = collect_sorted_rows(
        race_outcomes.predict_podium(modelling, str(tmp_path)), *ENTRY, "probability"
    )
    assert_rows(
        race_outcomes.predict_podium(flipped_df, str(tmp_path)).drop("target_podium"),
        expected,
    )


@pytest.mark.parametrize("learnable", ["false", "target_podium = 0"])
def test_scores_rows_when_training_set_is_empty_or_single_class(
    modelling, tmp_path, learnable
):
    scored_df = race_outcomes.predict_podium(
        modelling.where(f"season >= 2024 OR {learnable}"), str(tmp_path)
    )
    assert set(collect_sorted_rows(scored_df, "probability")) == {(0.0,)}


def test_lap_time_model_beats_median_baseline(spark, data_dir, tmp_path):
    examples_sql = f"""(
        SELECT row_id, season, lap_time_us / 1e6 AS lap_time_s FROM {LATEST_LAPS}
        WHERE track_status = '1' AND pit_in_us IS NULL AND pit_out_us IS NULL AND lap_time_us IS NOT NULL
        QUALIFY lap_number > min(lap_number) OVER (PARTITION BY {CAR}))"""
    predictions_df = queries.lap_time_model(spark, data_dir, str(tmp_path))
    holdout_sql = f"SELECT row_id, lap_time_s FROM {examples_sql} WHERE season >= 2024"
    assert_matches_sql(predictions_df.drop("predicted_s"), holdout_sql, data_dir)
    with connect_duckdb(data_dir) as connection:
        [(median,)] = connection.sql(
            f"SELECT median(lap_time_s) FROM {examples_sql} WHERE season < 2024"
        ).fetchall()
    scored = predictions_df.toPandas()
    assert np.isfinite(scored.predicted_s).all()
    median_abs_error = (scored.predicted_s - scored.lap_time_s).abs().median()
    assert median_abs_error <= 0.6 * (median - scored.lap_time_s).abs().median()
    assert read_report(tmp_path)["median_absolute_error"] == pytest.approx(
        median_abs_error, rel=0.02
    )


def test_lap_time_does_not_leak_into_features(spark):
    def collect_third_lap_features(seconds: float) -> list[tuple]:
        laps_df = table(
            spark,
            "session_laps",
            [
                *sessions.make_stint(2),
                sessions.make_lap(3, 300, 300 + seconds, seconds),
            ],
        )
        weather_df = table(
            spark,
            "weather_readings",
            [sessions.make_weather_reading(at, rainfall=at > 300) for at in (0, 350)],
        )
        return collect_sorted_rows(
            build_lap_examples(laps_df, weather_df).where("row_id = 3"),
            "best_so_far_s",
            "inputs",
        )

    assert collect_third_lap_features(10) == collect_third_lap_features(200) != []


def test_driving_styles_form_compact_z_score_clusters(spark, data_dir):
    channels = {
        "throttle_z": "mean_throttle",
        "brake_z": "mean_brake",
        "speed_z": "max_speed",
    }
    z_scores_sql = ", ".join(
        f"coalesce(({source} - avg({source}) OVER field) / nullif(stddev({source}) OVER field, 0), 0) AS {name}"
        for name, source in channels.items()
    )
    expected_sql = f"""SELECT {SESSION}, driver_id, {z_scores_sql} FROM ({SESSION_FEATURES})
        WHERE mean_throttle + mean_brake + max_speed IS NOT NULL WINDOW field AS (PARTITION BY {SESSION})"""
    clustered_df = queries.driving_style_clusters(spark, data_dir)
    assert_matches_sql(clustered_df.drop("cluster_no"), expected_sql, data_dir)

    styles = clustered_df.toPandas()
    points = styles[list(channels)].to_numpy()
    centroids = styles.groupby("cluster_no")[list(channels)].mean()
    assert list(centroids.index) == [0, 1, 2]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == styles.cluster_no).mean() >= 0.98
    assert (
        sq_distances[styles.index, styles.cluster_no].sum()
        <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_single_driver_session_has_zero_z_scores(spark):
    row = sessions.CAR | {
        "driver_id": "ANA",
        "mean_throttle": 50,
        "mean_brake": 0.2,
        "max_speed": 300,
    }
    styles_df = cluster_styles(
        make_df(
            spark, FEATURE_SCHEMA, [row, row | {"driver_id": "BO", "max_speed": None}]
        )
    )
    assert_rows(styles_df, [(2023, 1, "FP2", "ANA", 0.0, 0.0, 0.0, 0)])
