"""Labelled samples and the logistic calibration that the classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of the hash range that picks a sample.
STEPS = 1_000_000


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts with a 0/1 ``label``: about ``per_class`` rows of each class, picked by a hash of the id.

    The picked ids number twice ``per_class`` at most (but for the sampling error), so they
    are broadcast and the documents are scanned without a shuffle. Null or empty texts, and
    labels that are null or not 0 or 1, take no part; an id labelled twice counts once, as 1
    if any of its labels is.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = {k: min(STEPS, int(STEPS * per_class / n)) for k, n in sizes.items()}
    most = F.when(F.col("label") == 1, share.get(1, 0)).otherwise(share.get(0, 0))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)) < most)
    texts = documents.select("doc_id", "text").where(F.length("text") > 0)
    return texts.join(F.broadcast(picked), "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (intercept first) of a ridge-penalised logistic regression, by Newton's method.

    Without rows the weights are 0, which scores everything 0.5.
    """
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty + 1e-9 * np.eye(len(w)), x.T @ (labels - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
