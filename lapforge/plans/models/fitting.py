"""Helpers to train a model on past seasons, save it, score recent seasons and report evaluation metrics."""

import logging

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lapforge.operators.ordered import OrderedScan, running_sum
from lapforge.paths import exists
from lapforge.runtime import materialize
from lapforge.sources.publishing import publish

logger = logging.getLogger(__name__)

FIRST_SCORED_SEASON = 2024


def split_by_season(
    examples: DataFrame, first_scored_season: int = FIRST_SCORED_SEASON
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (labelled rows before ``first_scored_season``) and a test set (all rows from then on).

    ``examples`` must have ``season``, ``label`` and ``inputs``, an array of finite feature values.
    """
    examples = materialize(examples).withColumn("inputs", array_to_vector("inputs"))
    is_test = col("season") >= first_scored_season
    return examples.filter(~is_test).filter("label IS NOT NULL"), examples.filter(
        is_test
    )


def fit_and_save(estimator: Estimator, train_df: DataFrame, path: str) -> None:
    """Fit a model that adds a ``prediction`` column and save it to ``path``, overwriting any existing model.

    Constant features are dropped because they would make the normal equations singular. If the label or all
    features are constant, fall back to a model that predicts the mean label.
    """
    labels_vary, mean_label = train_df.selectExpr(
        "min(label) < max(label)", "coalesce(avg(label), 0)"
    ).first()
    if labels_vary and (feature_indices := _non_constant_feature_indices(train_df)):
        slicer = VectorSlicer(
            inputCol="inputs", outputCol="features", indices=feature_indices
        )
        model = Pipeline(stages=[slicer, estimator]).fit(
            train_df.select("inputs", "label")
        )
    else:
        model = PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {mean_label}D AS prediction FROM __THIS__"
                )
            ]
        )
    model_exists = exists(train_df.sparkSession, f"{path}/metadata")
    (model.write().overwrite() if model_exists else model.write()).save(path)


def _non_constant_feature_indices(train_df: DataFrame) -> list[int]:
    [(min_values, max_values)] = train_df.agg(
        Summarizer.metrics("min", "max").summary(col("inputs"))
    ).first()
    return np.flatnonzero(min_values.toArray() < max_values.toArray()).tolist()


def score_with_saved_model(examples: DataFrame, path: str) -> DataFrame:
    """Add a ``prediction`` column using the model saved at ``path``, and drop the feature vectors."""
    return PipelineModel.load(path).transform(examples).drop("inputs", "features")


def save_report(metrics: DataFrame, path: str) -> None:
    """Write a single-row metrics DataFrame as JSON and log it."""
    publish(
        metrics,
        path,
        lambda df, output_dir: df.write.json(output_dir, ignoreNullFields=False),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", path, metrics.sparkSession.read.text(path).first()[0])


def rightly_ordered_share(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC: the fraction of positive-negative pairs that ``prediction`` ranks correctly.

    Ties count as half. A cumulative count of negatives avoids generating the pairs.
    """
    label_counts = predictions.groupBy("prediction").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    cumulative_counts = OrderedScan.fit(predictions, [], ["prediction"]).apply(
        label_counts, negatives_so_far=running_sum("negatives")
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS scored_rows",
        """try_divide(sum(positives * (negatives_so_far - negatives / 2)), double(sum(positives)) * sum(negatives))
           AS rightly_ordered_share""",
    )
