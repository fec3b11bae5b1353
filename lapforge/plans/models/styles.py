"""Cluster drivers' sessions by driving style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, try_divide

from lapforge.functions.values import zero_if_tiny
from lapforge.keys import SESSION
from lapforge.operators.joins import with_group_aggregates
from lapforge.plans.timing.features import SESSION_DRIVER
from lapforge.runtime import materialize

STYLE_COUNT = 3
_Z_SCORE_COLUMNS = {
    "throttle_z": "mean_throttle",
    "brake_z": "mean_brake",
    "speed_z": "max_speed",
}


def style_scores(features: DataFrame) -> DataFrame:
    """Compute z-scores of throttle, brake and top speed within each session, using 0 where there is no variance."""

    def compute_z_score(name: str) -> Column:
        session_stats = col(f"field_{name}")
        z_score = try_divide(
            col(name) - session_stats["mean"], zero_if_tiny(session_stats["deviation"])
        )
        return coalesce(zero_if_tiny(z_score), lit(0.0))

    non_null_df = features.select(*SESSION_DRIVER, *_Z_SCORE_COLUMNS.values()).na.drop()
    session_aggs = {
        f"field_{name}": expr(
            f"struct(avg({name}) AS mean, stddev_samp({name}) AS deviation)"
        )
        for name in _Z_SCORE_COLUMNS.values()
    }
    z_scores = (
        compute_z_score(feature).alias(name)
        for name, feature in _Z_SCORE_COLUMNS.items()
    )
    return with_group_aggregates(non_null_df, SESSION, **session_aggs).select(
        *SESSION_DRIVER, *z_scores
    )


def cluster_styles(features: DataFrame, num_clusters: int = STYLE_COUNT) -> DataFrame:
    """Run k-means on ``style_scores`` and add a zero-based ``cluster_no``. Cluster numbering is arbitrary."""
    z_scores = materialize(style_scores(features))
    has_nonzero_score = " OR ".join(f"{name} != 0" for name in _Z_SCORE_COLUMNS)
    if z_scores.filter(has_nonzero_score).isEmpty():
        return z_scores.withColumn("cluster_no", lit(0))
    vectorized_df = z_scores.withColumn(
        "features", array_to_vector(array(*_Z_SCORE_COLUMNS))
    )
    kmeans = KMeans(
        k=num_clusters,
        solver="row",
        seed=7,
        maxIter=100,
        tol=5e-3,
        predictionCol="cluster_no",
    )
    return kmeans.fit(vectorized_df).transform(vectorized_df).drop("features")
