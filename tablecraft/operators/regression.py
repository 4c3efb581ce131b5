"""Gradient-boosted regression trees on trips, with model persistence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class BoostedFit:
    predictions: DataFrame
    model: PipelineModel
    model_path: str | None


def boosted_tree_regression(
    df: DataFrame,
    features: list[str],
    label: str,
    keep: list[str],
    step_size: float = 0.1,
    max_depth: int = 2,
    rounds: int = 100,
    seed: int = 7,
    model_path: str | None = None,
) -> BoostedFit:
    """Squared-loss boosted trees; nulls in features read as 0. Saves the model when a path is given."""
    filled = df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"__f_{c}") for c in features],
                       *([] if label in keep else [label]))
    assembler = VectorAssembler(inputCols=[f"__f_{c}" for c in features], outputCol="__features")
    gbt = GBTRegressor(
        featuresCol="__features", labelCol=label, predictionCol="prediction",
        lossType="squared", stepSize=step_size, maxDepth=max_depth, maxIter=rounds, seed=seed,
    )
    model = Pipeline(stages=[assembler, gbt]).fit(filled)
    if model_path:
        model.write().overwrite().save(model_path)
    preds = model.transform(filled).select(*keep, "prediction")
    return BoostedFit(preds, model, model_path)


def load_and_predict(model_path: str, df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    model = PipelineModel.load(model_path)
    filled = df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"__f_{c}") for c in features])
    return model.transform(filled).select(*keep, "prediction")
