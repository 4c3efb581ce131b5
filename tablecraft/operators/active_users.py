"""Distinct counts over any period from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Registers of a summary, as a power of two: counts err by about 0.8 % on average, and a summary has 16 KB at most.
PRECISION = 14


def summarize_days(rows: DataFrame, day: str, user: str, path: str) -> None:
    """Add a summary of the distinct users of each day in ``rows`` to the table at ``path``.

    Reads nothing that is there already. Summaries of the same day merge, so summarising a day twice changes nothing.
    """
    daily = rows.where(F.col(day).isNotNull() & F.col(user).isNotNull()).groupBy(F.col(day).cast("date").alias("day"))
    daily.agg(F.hll_sketch_agg(user, F.lit(PRECISION)).alias("users")).write.mode("append").parquet(path)


def distinct_users(summaries: DataFrame, first: str, last: str) -> int:
    """About how many users there were from the day ``first`` to the day ``last``, both included."""
    found = summaries.where(F.col("day").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0]
    return found or 0


def active_by_month(spark: SparkSession, path: str, months: int = 12) -> DataFrame:
    """For every month of the summaries at ``path``, those without rows included, about how many users the last ``months`` had."""
    monthly = spark.read.schema("day date, users binary").parquet(path).groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("users").alias("users"))
    last = monthly.agg(F.max("month")).first()[0]
    ends = F.sequence("month", F.least(F.add_months("month", months - 1), F.lit(last).cast("date")), F.expr("interval 1 month"))
    counted = monthly.select(F.explode(ends).alias("month"), "users").groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("customers"))
    first = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    calendar = first.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    return calendar.join(counted, "month", "left").select("month", F.coalesce("customers", F.lit(0)).alias("customers"))
