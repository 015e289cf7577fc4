"""Cluster reps into selling styles by calls per contact, conversion rate and order value."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialrank.config import HIGH_CONFIDENCE
from dialrank.functions.labels import meets_threshold
from dialrank.functions.measures import rate_columns, ratio, zero_if_null
from dialrank.operators.groups import with_group_totals
from dialrank.reports.rows import aggregate_by_rep
from dialrank.session import run_concurrently

STYLE_FEATURES = ("calls_per_contact", "orders_per_100_contacts", "revenue_per_order")


def cluster_selling_styles(
    df: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Assign a k-means ``cluster_no`` to every high-confidence rep with orders in a segment.

    Features are standardised within each segment, so clusters are comparable across segments with
    different price levels. Fits ``n_init`` seeded models and uses the one with the lowest cost.
    """
    reps = (
        aggregate_by_rep(df, "calls", "contacted", "orders", "revenue")
        .filter(meets_threshold(HIGH_CONFIDENCE) & (F.col("orders") > 0))
        .select("segment", "rep_id", *rate_columns(*STYLE_FEATURES))
    )
    feature_stats = {}
    for name in STYLE_FEATURES:
        feature_stats[f"mean_{name}"] = F.avg(name)
        feature_stats[f"spread_{name}"] = F.when(
            F.min(name) < F.max(name), F.stddev_pop(name)
        )
    z_scores = (
        ratio(F.col(c) - F.col(f"mean_{c}"), f"spread_{c}") for c in STYLE_FEATURES
    )
    features = array_to_vector(
        F.array(*(zero_if_null(z_score) for z_score in z_scores))
    )
    features_df = with_group_totals(reps, ["segment"], feature_stats).withColumn(
        "features", features
    )
    if features_df.isEmpty():
        return features_df.select(*reps.columns, F.lit(1).alias("cluster_no"))

    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=40, tol=1e-2) for seed in range(n_init)
    ]
    models = run_concurrently(
        df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_no = (F.col("prediction") + 1).alias("cluster_no")
    return best_model.transform(features_df).select(*reps.columns, cluster_no)
