"""Revenue of order lines: subtotals over several groupings, and sums over tables stored by order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _revenue() -> Column:
    """Sum of price less discount, 0 if no line has both."""
    return F.coalesce(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))), F.lit(0.0)).alias("revenue")


def revenue_subtotals(lines: DataFrame, suppliers: DataFrame, nations: DataFrame) -> DataFrame:
    """Lines and revenue per shipping ``year`` and supplier ``nation``, with the subtotals of either and the total.

    ``level`` names what a row is grouped by: a dimension that it doesn't name is null, as is an unknown year or
    nation. The lines are read once and summed per supplier and year, and only those sums are joined and grouped at each level.
    """
    sums = lines.groupBy(F.col("l_suppkey"), F.year("l_shipdate").alias("year")).agg(F.count("*").alias("lines"), _revenue())
    names = nations.where("n_nationkey is not null").groupBy("n_nationkey").agg(F.min("n_name").alias("nation"))
    homes = suppliers.join(names, F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey", "nation")
    placed = sums.join(homes, F.col("l_suppkey") == F.col("s_suppkey"), "left")
    levels = {0: "year and nation", 1: "year", 2: "nation", 3: "total"}  # a bit for each dimension left out
    level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.grouping_id().cast("int"))
    totals = placed.cube("year", "nation").agg(level.alias("level"), F.sum("lines").alias("order_lines"), F.sum("revenue").alias("revenue"))
    return totals.select("level", "year", "nation", "order_lines", "revenue")


def revenue_by_priority(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, lines and revenue per order priority and year, of orders that have lines.

    If both tables are bucketed by order key into equally many buckets, no row of either moves between tasks:
    buckets are merged with each other, and only the sums per priority and year are shuffled.
    """
    sums = lines.groupBy("l_orderkey").agg(F.count("*").alias("lines"), _revenue())
    joined = sums.join(orders.hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"))
    per_order = joined.groupBy("o_orderkey", "o_orderpriority", F.year("o_orderdate").alias("year")).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return per_order.groupBy("o_orderpriority", "year").agg(F.count("*").alias("orders"), F.sum("lines").alias("order_lines"), F.sum("revenue").alias("revenue"))
