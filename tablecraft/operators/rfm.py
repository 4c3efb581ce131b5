"""Recency / frequency / monetary (RFM) customer segmentation by rule.

One aggregate per as-of date (shuffle on customer) and one projection of
``when`` chains; no self-joins and no intermediate sorts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 1, 1)
HIGH_VALUE = 100.0

TIERS = ("inactive", "cold", "warm", "active")


def _date(d) -> F.Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def days_since(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchases before ``as_of`` with their year and age in days at ``as_of``."""
    return purchases.where(F.col("date_of_purchase") < _date(as_of)).select(
        "customer_id",
        "purchase_amount",
        "date_of_purchase",
        F.year("date_of_purchase").alias("year_of_purchase"),
        F.datediff(_date(as_of), F.col("date_of_purchase")).alias("days_since"),
    )


def rfm_features(purchases: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: recency (min days), first_purchase (max days), frequency, mean amount."""
    return (
        days_since(purchases, as_of)
        .groupBy("customer_id")
        .agg(
            F.min("days_since").alias("recency"),
            F.max("days_since").alias("first_purchase"),
            F.count("*").alias("frequency"),
            F.avg("purchase_amount").alias("amount"),
        )
    )


def recency_tier(recency: F.Column | str = "recency") -> F.Column:
    r = F.col(recency) if isinstance(recency, str) else recency
    return (
        F.when(r > 1095, F.lit("inactive"))
        .when(r > 730, F.lit("cold"))
        .when(r > 365, F.lit("warm"))
        .otherwise(F.lit("active"))
    )


def rfm_recency_tier(features: DataFrame) -> DataFrame:
    return features.select("customer_id", "recency", recency_tier().alias("segment"))


def segment_label(high_value: float = HIGH_VALUE, split_new: bool = False) -> F.Column:
    """Second-level segment: warm and active split into new, high and low value."""
    tier = recency_tier()
    high = F.col("amount") >= F.lit(high_value)
    first = F.col("first_purchase")
    if split_new:
        active_new = F.when(high, F.lit("active new high value")).otherwise(F.lit("active new low value"))
    else:
        active_new = F.lit("active new")
    return (
        F.when(
            tier == "warm",
            F.when(first <= 730, F.lit("warm new"))
            .when(high, F.lit("warm high value"))
            .otherwise(F.lit("warm low value")),
        )
        .when(
            tier == "active",
            F.when(first <= 365, active_new)
            .when(high, F.lit("active high value"))
            .otherwise(F.lit("active low value")),
        )
        .otherwise(tier)
    )


def rfm_segments(
    features: DataFrame, high_value: float = HIGH_VALUE, split_new: bool = False
) -> DataFrame:
    return features.select(
        "customer_id",
        "recency",
        "first_purchase",
        "frequency",
        "amount",
        segment_label(high_value, split_new).alias("segment"),
    )


def segment_purchases(purchases: DataFrame, as_of=DEFAULT_AS_OF, **kw) -> DataFrame:
    return rfm_segments(rfm_features(purchases, as_of), **kw)


def rfm_segment_counts(features: DataFrame, high_value: float = HIGH_VALUE) -> DataFrame:
    """Customers per segment at both levels, from one scan of the features."""
    labelled = features.select(
        recency_tier().alias("tier"), segment_label(high_value).alias("segment")
    )
    levels = labelled.select(
        F.explode(
            F.array(
                F.struct(F.lit("tier").alias("level"), F.col("tier").alias("segment")),
                F.struct(F.lit("segment").alias("level"), F.col("segment").alias("segment")),
            )
        ).alias("x")
    ).select("x.level", "x.segment")
    return levels.groupBy("level", "segment").agg(F.count("*").alias("customers"))


def rfm_segment_profile(segments: DataFrame) -> DataFrame:
    """Mean recency, frequency and amount per segment, rounded half away from zero."""
    return segments.groupBy("segment").agg(
        F.round(F.avg("recency"), 2).alias("avg_r"),
        F.round(F.avg("frequency"), 2).alias("avg_f"),
        F.round(F.avg("amount"), 2).alias("avg_a"),
    )


def rfm_segment_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Percentage change of each segment's size between two segmentations."""
    b = before.groupBy("segment").agg(F.count("*").alias("before"))
    a = after.groupBy("segment").agg(F.count("*").alias("after"))
    joined = b.join(a, "segment", "full").fillna(0, ["before", "after"])
    growth = F.when(
        F.col("before") != 0, F.lit(100.0) * (F.col("after") - F.col("before")) / F.col("before")
    )
    return joined.select("segment", "before", "after", growth.alias("growth_pct"))


def customer_period_revenue(purchases: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue per customer within one calendar year; non-buyers absent."""
    return (
        purchases.where(F.year("date_of_purchase") == year)
        .groupBy("customer_id")
        .agg(F.sum("purchase_amount").alias("revenue"))
    )


def segment_revenue(segments: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per segment: customers, total revenue and mean revenue (non-buyers as 0)."""
    joined = segments.select("customer_id", "segment").join(revenue, "customer_id", "left")
    joined = joined.fillna(0.0, ["revenue"])
    return joined.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
    )


def rfm_forward_revenue(segments: DataFrame, revenue: DataFrame) -> DataFrame:
    """Mean later revenue per earlier segment, ranked best first (ties by name)."""
    per = segment_revenue(segments, revenue).select("segment", "customers", "avg_revenue")
    # At most one row per segment (a handful), so the global ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("avg_revenue").desc(), F.col("segment").asc()))
    return per.select("segment", "customers", "avg_revenue", rank.alias("rank"))


def yearly_purchase_stats(purchases: DataFrame) -> DataFrame:
    return (
        purchases.groupBy(F.year("date_of_purchase").alias("year"))
        .agg(
            F.count("*").alias("purchases"),
            F.sum("purchase_amount").alias("total_amount"),
        )
        .withColumn("avg_amount", F.col("total_amount") / F.col("purchases"))
    )


#: Segments whose customers can still be won over or lost within the year.
CONTESTED_SEGMENTS = (
    "warm high value", "warm low value", "active new high value", "active new low value", "active low value",
)


def least_profitable_segment(segments: DataFrame, revenue: DataFrame, listed=CONTESTED_SEGMENTS) -> DataFrame:
    """Of the ``listed`` segments, the one with the lowest mean later revenue (ties by name).

    Listed segments without customers are passed over, so there may be no row.
    """
    per = segment_revenue(segments.where(F.col("segment").isin(*listed)), revenue)
    return per.orderBy("avg_revenue", "segment").limit(1).select("segment", "avg_revenue")


def customer_lifetime_value(
    before: DataFrame, after: DataFrame, revenue: DataFrame, years: int = 10, discount: float = 0.10
) -> DataFrame:
    """What the customers of each segment are worth in each of the next ``years``.

    The movement between the segmentations ``before`` and ``after``, a year apart, repeats every year,
    and a segment earns its mean ``revenue`` per customer. Segments that were empty before keep
    their customers. Only one count per pair of segments reaches the driver.
    """
    was = before.select("customer_id", F.col("segment").alias("was"))
    moved = was.join(after.select("customer_id", "segment"), was["customer_id"].eqNullSafe(after["customer_id"]))
    moves: dict[str, dict[str, int]] = {}
    for r in moved.groupBy("was", "segment").count().collect():
        moves.setdefault(r["was"], {})[r["segment"]] = r["count"]
    today = {r["segment"]: r for r in segment_revenue(after, revenue).collect()}
    rows, held = [], {s: float(r["customers"]) for s, r in today.items()}
    for year in range(years + 1):
        for segment, customers in held.items():
            earned = customers * today[segment]["avg_revenue"]
            rows.append((year, segment, customers, earned, earned / (1 + discount) ** year))
        following = dict.fromkeys(held, 0.0)
        for segment, customers in held.items():
            goes_to = moves.get(segment, {segment: 1})
            for target, count in goes_to.items():
                following[target] += customers * count / sum(goes_to.values())
        held = following
    schema = "year int, segment string, customers double, revenue double, discounted_revenue double"
    return after.sparkSession.createDataFrame(rows, schema)
