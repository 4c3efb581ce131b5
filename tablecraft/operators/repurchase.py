"""The chance that a customer buys again within a year, learnt from an earlier year's customers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency", "first_purchase", "frequency", "amount"]


def customers_with_outcome(purchases: DataFrame, as_of: dt.date) -> DataFrame:
    """Features of each customer at ``as_of`` and whether they bought within the year from then on.

    One aggregation gives both: a customer's later purchases count for ``bought`` alone.
    """
    date, start = F.col("date_of_purchase"), F.lit(as_of)
    days = F.when(date < start, F.datediff(start, date))
    known = purchases.where(date < F.add_months(start, 12)).groupBy("customer_id").agg(
        F.min(days).alias("recency"),
        F.max(days).alias("first_purchase"),
        F.count(days).alias("frequency"),
        F.avg(F.when(date < start, F.col("purchase_amount"))).alias("amount"),
        F.max(date >= start).alias("bought"),
    )
    return known.where("frequency > 0").select(start.alias("as_of"), "customer_id", *FEATURES, "bought")


def next_year_buyers(
    purchases: DataFrame, learn_at: dt.date, score_at: dt.date, model_path: str, depth: int = 5, smallest_leaf: int = 20
) -> tuple[DataFrame, float]:
    """Customers at both dates with the ``probability`` that they buy in the year after, and how well it ranks those of ``score_at``.

    A decision tree learns from the customers at ``learn_at``; the probability is the share of buyers
    in a customer's leaf, so its mean is that of the outcomes learnt from. The rank quality is the area under the
    ROC curve. The model is saved to ``model_path``, replacing an earlier one, and read from there to score.
    """
    # a fixed order of rows makes the tree's choice of thresholds repeatable
    past = customers_with_outcome(purchases, learn_at).repartition("customer_id").sortWithinPartitions("customer_id").checkpoint()
    both = past.union(customers_with_outcome(purchases, score_at))
    ready = lambda df: df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"__{c}") for c in FEATURES], F.col("bought").cast("double").alias("__bought"))
    tree = DecisionTreeClassifier(featuresCol="__features", labelCol="__bought", probabilityCol="__chances", rawPredictionCol="__votes", maxDepth=depth, minInstancesPerNode=smallest_leaf, seed=7)
    assembler = VectorAssembler(inputCols=[f"__{c}" for c in FEATURES], outputCol="__features")
    Pipeline(stages=[assembler, tree]).fit(ready(past)).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(ready(both))
    chances = vector_to_array("__chances")
    # a year in which nobody bought leaves the model a single class
    scored = scored.withColumn("probability", F.when(F.size(chances) > 1, F.try_element_at(chances, F.lit(2))).otherwise(0.0))
    quality = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="__bought").evaluate(scored.where(F.col("as_of") == F.lit(score_at)))
    return scored.select(*past.columns, "probability"), quality
