"""Cluster facilities by usage pattern, regardless of their listed type."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.clock import date_of
from spanpanel.models.features import completed_stints
from spanpanel.sources.checkpoints import checkpoint

log = logging.getLogger(__name__)

FEATURES = ("log_stints", "mean_log_hours", "same_day_share")

_MAX_STARTS = 10


def facility_clusters(
    raw: DataFrame, num_clusters: int = 4, min_stints: int = 5
) -> DataFrame:
    """Run k-means on standardized volume, typical length and same-day share of completed stints.

    Clusters are numbered from 1, ordered by their smallest facility code.
    """
    same_day = date_of(c.BOOK_IN) == date_of(c.BOOK_OUT)
    usage = (
        completed_stints(raw)
        .groupBy(c.FACILITY)
        .agg(
            F.count("*").alias("stints"),
            F.ln(F.count("*")).alias("log_stints"),
            F.avg("log_hours").alias("mean_log_hours"),
            F.avg(same_day.cast("int")).alias("same_day_share"),
        )
    )
    # K-means initialization depends on row order, so sort to make the result deterministic.
    usage = checkpoint(usage.where(F.col("stints") >= min_stints).orderBy(c.FACILITY))
    assigned = _assign_clusters(
        usage.withColumn("point", _standardize_features(usage)), num_clusters
    )
    min_codes = (
        assigned.groupBy("prediction").agg(F.min(c.FACILITY).alias("code")).collect()
    )
    cluster_order = [
        row["prediction"] for row in sorted(min_codes, key=lambda row: row["code"])
    ]
    cluster_id = F.array_position(
        F.lit(cluster_order).cast("array<int>"), F.col("prediction")
    )
    return assigned.select(
        c.FACILITY, *FEATURES, cluster_id.cast("int").alias("cluster_id")
    )


def _standardize_features(usage: DataFrame) -> Column:
    moments = usage.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return F.array(
        *(
            (F.col(name) - mean) / stddev if (stddev or 0) > 1e-12 else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        )
    )


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add each point's cluster as ``prediction``. Restart until half the variance is explained."""
    squared_norm = F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x)
    num_distinct, total_sum_squares = points.agg(
        F.count_distinct("point"), F.sum(squared_norm)
    ).first()
    if min(num_distinct, num_clusters) < 2:
        return points.withColumn("prediction", F.lit(0))
    points = points.withColumn("features", array_to_vector("point"))
    models = []
    for seed in range(_MAX_STARTS):
        k_means = KMeans(
            k=min(num_distinct, num_clusters), seed=seed, tol=1e-4, maxIter=500
        )
        models.append(k_means.fit(points))
        has_all_clusters = len(models[-1].clusterCenters()) == k_means.getK()
        if (
            has_all_clusters
            and models[-1].summary.trainingCost <= total_sum_squares / 2
        ):
            break
    else:
        log.warning(
            "In %d starts, no %d clusters explained half the variance; the best are returned",
            _MAX_STARTS,
            num_clusters,
        )
    best = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return best.transform(points)
