"""Statistical customer segmentation bound to the ``purchases`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import clustering, rfm
from tablecraft.plans.customers import AS_OF, RFM_SEGMENTS_SQL
from tablecraft.session import read_table

log = logging.getLogger(__name__)


def _features(spark, base):
    return rfm.rfm_features(read_table(spark, base, "purchases"), AS_OF)


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    return clustering.standardize_features(_features(spark, base))


def bisecting_kmeans(spark: SparkSession, base: str) -> DataFrame:
    fit = clustering.bisecting_kmeans(clustering.standardize_features(_features(spark, base)), k=4, seed=1)
    log.info("bisecting k-means training cost: %s", fit.training_cost)
    return fit.assignments


def silhouette_score(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base)
    points = clustering.standardize_features(feats)
    tiers = rfm.rfm_recency_tier(feats).select("customer_id", "segment")
    value = clustering.silhouette(points.join(tiers, "customer_id"), "segment")
    return spark.createDataFrame([(value,)], "silhouette double")


def choose_cluster_count(spark: SparkSession, base: str) -> DataFrame:
    points = clustering.standardize_features(_features(spark, base)).cache()
    try:
        return clustering.choose_cluster_count(points, 3, 4, 3)
    finally:
        points.unpersist()


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    return clustering.cluster_profile(rfm.rfm_segments(_features(spark, base)), "segment")


CLUSTER_PROFILE_SQL = """
SELECT segment, count(*) AS customers,
       min(recency) AS min_recency, avg(recency) AS avg_recency, max(recency) AS max_recency,
       min(frequency) AS min_frequency, avg(frequency) AS avg_frequency, max(frequency) AS max_frequency,
       min(amount) AS min_amount, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM (""" + RFM_SEGMENTS_SQL + """) s GROUP BY segment
"""


def rfm_statistical_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Whole job: features, scaling, k chosen by silhouette, divisive k-means, profile."""
    feats = _features(spark, base).cache()
    points = clustering.standardize_features(feats).cache()
    try:
        choice, fits = clustering.choose_and_fit(points, 3, 4, 3)
        k = choice.where(F.col("best")).first()["k"]
        fit = fits[(k, 1)]
        log.info("statistical segmentation: k=%d, training cost %s", k, fit.training_cost)
        means = [F.avg(c).alias(f"avg_{c}") for c in ("recency", "frequency", "amount")]
        profile = fit.assignments.join(feats, "customer_id").groupBy("cluster").agg(F.count("*").alias("customers"), *means)
        return spark.createDataFrame(profile.collect(), profile.schema)  # one row for each of k clusters
    finally:
        points.unpersist()
        feats.unpersist()
