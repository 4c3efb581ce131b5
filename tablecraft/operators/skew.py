"""Skew-resistant joins: salting, adaptive skew splitting and null-key isolation.

Salting spreads the rows of a few hot keys over R tasks: the fact side gets a
reproducible salt in [0, R) and the dimension rows of hot keys are copied R
times, so the join on (key, salt) sees R small groups instead of one huge one.
The hot-key list stays a DataFrame (bounded by ``n``), so the whole job remains
one lazy plan.
"""

from __future__ import annotations

import contextlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import numeric_text
from tablecraft.operators.sales import top_products_by_orders

log = logging.getLogger(__name__)

DEFAULT_SPREAD = 150


def hot_keys(orders: DataFrame, n: int = 1, key: str = "product_id") -> DataFrame:
    """The n most frequent non-null keys of the fact table with their row counts."""
    if key == "product_id":
        return top_products_by_orders(orders, n)
    return (
        orders.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col(key).asc())
        .limit(n)
    )


def _flag_hot(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    # The hot list has at most n rows (a parameter), so broadcasting it is bounded.
    flags = hot.select(F.col(key).alias("__hot_key")).distinct().withColumn("__is_hot", F.lit(True))
    return df.join(F.broadcast(flags), df[key] == flags["__hot_key"], "left").drop("__hot_key")


def salt_replicate_dimension(
    dim: DataFrame, hot: DataFrame, key: str = "product_id", spread: int = DEFAULT_SPREAD
) -> DataFrame:
    """Copy each hot dimension row ``spread`` times (salt 0..spread-1); others once, salt 0."""
    flagged = _flag_hot(dim, hot, key)
    copies = F.when(
        F.col("__is_hot"), F.sequence(F.lit(0), F.lit(spread - 1))
    ).otherwise(F.array(F.lit(0)))
    return flagged.select(*dim.columns, F.explode(copies).alias("salt"))


def salt_fact_keys(
    fact: DataFrame, hot: DataFrame, key: str = "product_id", spread: int = DEFAULT_SPREAD,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Salt hot fact rows with pmod(xxhash64(``salt_by``), spread); other rows get 0.

    By default all columns are hashed; naming a few distinct ones spares the scan the rest.
    The salt depends only on the row's own values, so reruns and repeated
    rows agree, and it is uniform across [0, spread) unlike a rounded rand().
    """
    flagged = _flag_hot(fact, hot, key)
    row_hash = F.xxhash64(*[F.col(c) for c in salt_by or fact.columns])
    salt = F.when(F.col("__is_hot"), F.pmod(row_hash, F.lit(spread))).otherwise(F.lit(0))
    return flagged.select(*fact.columns, salt.cast("int").alias("salt"))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    hot: DataFrame,
    key: str = "product_id",
    spread: int = DEFAULT_SPREAD,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Inner join of fact and dimension on ``key`` through (key, salt).

    The fact side is never broadcast; the replicated dimension may be.
    """
    salted_fact = salt_fact_keys(fact, hot, key, spread, salt_by)
    replicated = salt_replicate_dimension(dim, hot, key, spread)
    dim_cols = [c for c in dim.columns if c != key]
    joined = salted_fact.join(replicated, [key, "salt"])
    return joined.select(key, *[c for c in fact.columns if c != key], *dim_cols)


def salted_join_revenue(
    orders: DataFrame,
    products: DataFrame,
    spread: int = DEFAULT_SPREAD,
    n_hot: int = 1,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Average order revenue through the salted join; equals the plain join's mean."""
    hot = hot if hot is not None else hot_keys(orders, n_hot)
    orders = orders.where(F.col("product_id").isNotNull())
    joined = salted_join(orders, products, hot, "product_id", spread, ["order_id"])
    revenue = numeric_text("price") * numeric_text("num_pieces_sold")
    return joined.agg(F.avg(revenue).alias("avg_revenue"))


def salted_count_per_key(
    orders: DataFrame, products: DataFrame, spread: int = DEFAULT_SPREAD, n_hot: int = 1
) -> DataFrame:
    """Order rows per matched product via the salted join, salt dropped before counting."""
    hot = hot_keys(orders, n_hot)
    orders = orders.where(F.col("product_id").isNotNull()).select("product_id", *[
        c for c in orders.columns if c != "product_id"
    ])
    catalogue = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    joined = salted_join(orders, catalogue, hot, "product_id", spread, ["order_id"])
    return joined.groupBy("product_id").agg(F.count("*").alias("cnt"))


@contextlib.contextmanager
def adaptive_skew_settings(
    spark: SparkSession,
    skewed_partition_threshold: str | None = None,
    skewed_partition_factor: float | None = None,
    advisory_partition_size: str | None = None,
    disable_broadcast: bool = True,
):
    """Enable adaptive skew-join splitting for the enclosed actions, restoring settings after."""
    wanted = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if skewed_partition_threshold is not None:
        wanted["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] = skewed_partition_threshold
    if skewed_partition_factor is not None:
        wanted["spark.sql.adaptive.skewJoin.skewedPartitionFactor"] = str(skewed_partition_factor)
    if advisory_partition_size is not None:
        wanted["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = advisory_partition_size
    if disable_broadcast:
        wanted["spark.sql.autoBroadcastJoinThreshold"] = "-1"
        wanted["spark.sql.adaptive.autoBroadcastJoinThreshold"] = "-1"
    saved = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def executed_plan_text(df: DataFrame) -> str:
    """The final physical plan of an executed DataFrame, adaptive stages resolved."""
    return df._jdf.queryExecution().executedPlan().toString()


def skew_join_adaptive(
    orders: DataFrame,
    products: DataFrame,
    skewed_partition_threshold: str | None = None,
    skewed_partition_factor: float | None = None,
    advisory_partition_size: str | None = None,
) -> tuple[DataFrame, dict]:
    """Average order revenue with the hot product left to adaptive skew splitting.

    The row-level join runs as a sort-merge join under adaptive execution with
    skew splitting on; the run's final plan is inspected for split partitions.
    Returns the one-row result and a report with ``skew_split`` and the plan.
    """
    spark = orders.sparkSession
    revenue = numeric_text("price") * numeric_text("num_pieces_sold")
    joined = orders.where(F.col("product_id").isNotNull()).join(
        products.where(F.col("product_id").isNotNull()), "product_id"
    )
    result = joined.agg(F.avg(revenue).alias("avg_revenue"))
    with adaptive_skew_settings(
        spark, skewed_partition_threshold, skewed_partition_factor, advisory_partition_size
    ):
        rows = result.collect()
        plan = executed_plan_text(result)
    split = "skew=true" in plan
    log.info("adaptive skew join: split=%s", split)
    out = spark.createDataFrame(rows, "avg_revenue double")
    return out, {"skew_split": split, "plan": plan}


def skew_join_null_keys(fact: DataFrame, dim: DataFrame, key: str, dim_columns: list[str], spread: int = 1024) -> DataFrame:
    """Left join that spreads the fact rows without a key over ``spread`` tasks instead of one.

    Such rows match nothing. They join on a value that no key has, chosen by a hash of the row, and
    get null dimension columns; the fact is read once.
    """
    nowhere = F.concat(F.lit("\x00"), F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(spread)).cast("string"))
    keyed = fact.withColumn("__key", F.coalesce(F.col(key).cast("string"), nowhere))
    d = dim.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("__key"), *dim_columns)
    return keyed.join(d, "__key", "left").select(*fact.columns, *dim_columns)


def full_salting_revenue(orders: DataFrame, products: DataFrame, spread: int = DEFAULT_SPREAD) -> DataFrame:
    """Matched order rows and revenue per product, with the rows of every product spread over ``spread`` groups.

    No hot product needs to be found first. A product is copied to those of its groups that hold orders, so there
    are never more copies than order rows. Each group is summed on its own before the groups of a product meet.
    """
    salt = F.pmod(F.xxhash64("order_id", "seller_id", "date", "num_pieces_sold"), F.lit(spread))
    fact = orders.where(F.col("product_id").isNotNull()).select(
        "product_id", salt.alias("salt"), numeric_text("num_pieces_sold").alias("pieces")
    )
    filled = fact.select("product_id", "salt").distinct()
    dim = products.select("product_id", numeric_text("price").alias("price")).join(filled, "product_id")
    groups = fact.join(dim, ["product_id", "salt"]).groupBy("product_id", "salt").agg(
        F.count("*").alias("order_rows"), F.sum(F.col("price") * F.col("pieces")).alias("revenue")
    )
    return groups.groupBy("product_id").agg(F.sum("order_rows").alias("order_rows"), F.sum("revenue").alias("revenue"))
