"""Revenue jobs bound to the ``orders``, ``lineitem``, ``supplier`` and ``nation`` tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import revenue
from tablecraft.session import read_table
from tablecraft.sinks.tables import save_bucketed_table


def revenue_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by shipping year and supplier nation, with all subtotals and the total."""
    return revenue.revenue_subtotals(*[read_table(spark, base, t) for t in ("lineitem", "supplier", "nation")])


REVENUE_SUBTOTALS_SQL = """
WITH l AS (SELECT year(l_shipdate) AS year, n_name AS nation, l_extendedprice * (1 - l_discount) AS revenue
           FROM lineitem LEFT JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN nation ON s_nationkey = n_nationkey)
SELECT CASE grouping_id(year, nation) WHEN 0 THEN 'year and nation' WHEN 1 THEN 'year' WHEN 2 THEN 'nation' ELSE 'total' END AS level,
       year, nation, count(*) AS order_lines, coalesce(sum(revenue), 0) AS revenue
FROM l GROUP BY CUBE (year, nation)
"""


def revenue_by_priority(spark: SparkSession, base: str, buckets: int = 8) -> DataFrame:
    """Revenue per order priority and year, from copies of both tables that are bucketed by order.

    The copies are managed tables with new names, which stay in the session's warehouse for later joins.
    """
    run = uuid.uuid4().hex[:12]
    stored = [save_bucketed_table(read_table(spark, base, t), f"{t}_by_order_{run}", key, buckets) for t, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey"))]
    return revenue.revenue_by_priority(*stored)


REVENUE_BY_PRIORITY_SQL = """
SELECT o_orderpriority, year(o_orderdate) AS year, count(DISTINCT o_orderkey) AS orders, count(*) AS order_lines,
       coalesce(sum(l_extendedprice * (1 - l_discount)), 0) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY 1, 2
"""
