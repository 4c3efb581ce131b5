"""Statistical customer segmentation: standardized RFM features and divisive k-means.

Feature scaling needs two numbers per column (mean, sample deviation); they
come from one distributed aggregate. Clusters and their silhouette come from
MLlib, which brings only sums per cluster to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Z_COLUMNS = ["recency_z", "frequency_z", "log_amount_z"]

#: Added to every coordinate before a fit. MLlib starts the two halves of a cluster apart by a share
#: of its centre's length, and standardized points are centred on zero, where they would coincide.
#: Distances stay as they are.
SHIFT = 10.0


def standardize_features(features: DataFrame) -> DataFrame:
    """Recency, frequency and ln(amount) scaled to mean 0 and sample deviation 1.

    Customers whose amount is not above 0 are left out; a constant column
    scales to 0.
    """
    kept = features.where(F.col("amount") > 0).select(
        "customer_id",
        F.col("recency").cast("double").alias("r"),
        F.col("frequency").cast("double").alias("f"),
        F.log(F.col("amount")).alias("a"),
    )
    stats = kept.agg(
        *[F.avg(c).alias(f"m_{c}") for c in "rfa"], *[F.stddev_samp(c).alias(f"s_{c}") for c in "rfa"]
    ).first()

    def z(c: str) -> F.Column:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd == 0:
            return F.lit(0.0)
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    return kept.select(
        "customer_id", z("r").alias("recency_z"), z("f").alias("frequency_z"), z("a").alias("log_amount_z")
    )


def assemble(points: DataFrame, columns=Z_COLUMNS) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(points)


@dataclass
class BisectingFit:
    assignments: DataFrame
    training_cost: float
    clusters: int
    labelled: DataFrame


def bisecting_kmeans(points: DataFrame, k: int = 4, seed: int = 1, columns=Z_COLUMNS, max_iter: int = 20) -> BisectingFit:
    """Divisive k-means with at most k clusters, numbered from 0 without gaps.

    Points are put in a fixed order first, so that the same seed and data give the same clusters.
    The training cost is the summed squared distance of the points to their cluster's mean.
    """
    shifted = [f"shifted_{c}" for c in columns]
    ordered = points.repartition("customer_id").sortWithinPartitions("customer_id", *columns)
    data = assemble(ordered.select("*", *[(F.col(c) + SHIFT).alias(s) for c, s in zip(columns, shifted)]), shifted)
    if k > 1:
        model = BisectingKMeans(k=k, seed=seed, maxIter=max_iter, predictionCol="leaf").fit(data)
        data = model.transform(data)
    else:
        data = data.withColumn("leaf", F.lit(0))
    squares = sum((F.var_pop(c) for c in columns), F.lit(0.0)) * F.count("*")
    leaves = data.groupBy("leaf").agg(squares.alias("cost")).orderBy("leaf").collect()
    if not leaves:
        raise ValueError("no points to cluster")
    number = F.create_map(*[F.lit(x) for i, r in enumerate(leaves) for x in (r["leaf"], i)])
    labelled = data.withColumn("cluster", number[F.col("leaf")]).select(*points.columns, "cluster")
    cost = float(sum(r["cost"] for r in leaves))
    log.info("divisive k-means seed=%d: %d clusters, training cost %.6f", seed, len(leaves), cost)
    return BisectingFit(labelled.select("customer_id", "cluster"), cost, len(leaves), labelled)


def silhouette(points: DataFrame, label_col: str, columns=Z_COLUMNS) -> float:
    """Mean squared-Euclidean silhouette of a grouping; 0 when fewer than two groups."""
    labels = [r[0] for r in points.select(label_col).distinct().collect()]
    if len(labels) < 2:
        return 0.0
    index = F.create_map(*[x for i, lab in enumerate(sorted(labels, key=str)) for x in (F.lit(lab), F.lit(float(i)))])
    data = assemble(points, columns).withColumn("__label", index[F.col(label_col)])
    evaluator = ClusteringEvaluator(
        featuresCol="features", predictionCol="__label", metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(data))


def choose_cluster_count(points: DataFrame, k_min: int = 3, k_max: int = 4, runs: int = 3) -> DataFrame:
    """Mean silhouette over seeds 1..runs for each k; best marks the highest (ties to smaller k)."""
    return choose_and_fit(points, k_min, k_max, runs)[0]


def choose_and_fit(
    points: DataFrame, k_min: int = 3, k_max: int = 4, runs: int = 3
) -> tuple[DataFrame, dict[tuple[int, int], BisectingFit]]:
    """Score every k in [k_min, k_max] over seeds 1..runs; also return the fits by (k, seed)."""
    spark = points.sparkSession
    fits = {(k, seed): bisecting_kmeans(points, k, seed) for k in range(k_min, k_max + 1) for seed in range(1, runs + 1)}
    scores: dict[int, list[float]] = {k: [] for k in range(k_min, k_max + 1)}
    for (k, _), fit in fits.items():
        scores[k].append(silhouette(fit.labelled, "cluster"))
    rows = [(k, sum(v) / len(v)) for k, v in scores.items()]
    best_k = max(rows, key=lambda r: (r[1], -r[0]))[0]
    data = [(k, s, k == best_k) for k, s in rows]
    return spark.createDataFrame(data, "k int, mean_silhouette double, best boolean"), fits


def cluster_profile(assigned: DataFrame, group_col: str) -> DataFrame:
    """Per group: size and min / mean / max of recency, frequency and amount."""
    aggs = [F.count("*").alias("customers")]
    for c in ("recency", "frequency", "amount"):
        aggs += [F.min(c).alias(f"min_{c}"), F.avg(c).alias(f"avg_{c}"), F.max(c).alias(f"max_{c}")]
    return assigned.groupBy(group_col).agg(*aggs)
