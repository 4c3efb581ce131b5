"""Sales jobs bound to the ``shop_orders``, ``products`` and ``sellers`` tables.

Each function takes (spark, base_dir) and returns a lazy DataFrame. The SQL
constants state the same results in DuckDB over views named like the tables;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import rules, sales, skew
from tablecraft.session import read_table, scratch_dir


def _t(spark, base, name):
    return read_table(spark, base, name)


def avg_order_revenue(spark: SparkSession, base: str) -> DataFrame:
    return sales.avg_order_revenue(_t(spark, base, "shop_orders"), _t(spark, base, "products"))


AVG_ORDER_REVENUE_SQL = """
SELECT avg(TRY_CAST(trim(p.price) AS DOUBLE) * TRY_CAST(trim(o.num_pieces_sold) AS DOUBLE)) AS avg_revenue
FROM shop_orders o JOIN products p ON o.product_id = p.product_id
"""


def products_sold_count(spark: SparkSession, base: str) -> DataFrame:
    return sales.products_sold_count(_t(spark, base, "products"), _t(spark, base, "shop_orders"))


PRODUCTS_SOLD_COUNT_SQL = """
SELECT count(DISTINCT p.product_id) AS products_sold FROM products p
WHERE p.product_id IN (SELECT product_id FROM shop_orders WHERE product_id IS NOT NULL)
"""


def distinct_products_per_day(spark: SparkSession, base: str) -> DataFrame:
    return sales.distinct_products_per_day(_t(spark, base, "shop_orders"))


DISTINCT_PRODUCTS_PER_DAY_SQL = """
SELECT date, count(DISTINCT product_id) AS sold_cnt FROM shop_orders GROUP BY date
"""


def approx_distinct_products_per_day(spark: SparkSession, base: str) -> DataFrame:
    return sales.approx_distinct_products_per_day(_t(spark, base, "shop_orders"))


def top_product_by_orders(spark: SparkSession, base: str) -> DataFrame:
    return sales.top_product_by_orders(_t(spark, base, "shop_orders"))


TOP_PRODUCT_BY_ORDERS_SQL = """
SELECT product_id, count(*) AS order_count FROM shop_orders WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY order_count DESC, product_id ASC LIMIT 1
"""


def orders_per_product(spark: SparkSession, base: str) -> DataFrame:
    return sales.orders_per_product(_t(spark, base, "shop_orders"), _t(spark, base, "products"))


ORDERS_PER_PRODUCT_SQL = """
SELECT o.product_id, count(*) AS cnt FROM shop_orders o
JOIN (SELECT DISTINCT product_id FROM products) p ON o.product_id = p.product_id
GROUP BY o.product_id
"""


def seller_quota_contribution(spark: SparkSession, base: str) -> DataFrame:
    return sales.seller_quota_contribution(_t(spark, base, "shop_orders"), _t(spark, base, "sellers"))


SELLER_QUOTA_CONTRIBUTION_SQL = """
SELECT o.seller_id,
       avg(TRY_CAST(trim(o.num_pieces_sold) AS DOUBLE)
           / nullif(TRY_CAST(trim(s.daily_target) AS DOUBLE), 0)) AS percent_contribution
FROM shop_orders o JOIN sellers s ON o.seller_id = s.seller_id
GROUP BY o.seller_id
"""


def seller_dense_ranks(spark: SparkSession, base: str) -> DataFrame:
    return sales.seller_dense_ranks(_t(spark, base, "shop_orders"))


SELLER_DENSE_RANKS_SQL = """
WITH t AS (
  SELECT product_id, seller_id,
         CAST(sum(TRY_CAST(trim(num_pieces_sold) AS DOUBLE)) AS BIGINT) AS tot_num_pieces_sold
  FROM shop_orders
  WHERE product_id IS NOT NULL AND seller_id IS NOT NULL
    AND TRY_CAST(trim(num_pieces_sold) AS DOUBLE) IS NOT NULL
  GROUP BY product_id, seller_id)
SELECT product_id, seller_id, tot_num_pieces_sold,
       CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY tot_num_pieces_sold ASC) AS INTEGER) AS rank_asc,
       CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY tot_num_pieces_sold DESC) AS INTEGER) AS rank_desc
FROM t
"""


def seller_categories(spark: SparkSession, base: str) -> DataFrame:
    return sales.seller_categories(_t(spark, base, "shop_orders"))


SELLER_CATEGORIES_SQL = (
    "WITH r AS (" + SELLER_DENSE_RANKS_SQL + """)
SELECT product_id, seller_id,
  CASE WHEN rank_asc = 1 AND rank_desc = 1 THEN 'Only seller or multiple sellers with the same results'
       WHEN rank_desc = 2 THEN 'Second top seller'
       WHEN rank_asc = 1 THEN 'Least seller' END AS type
FROM r
WHERE (rank_asc = 1) OR (rank_desc = 2)
"""
)


def bill_hash(spark: SparkSession, base: str) -> DataFrame:
    return sales.bill_hash(_t(spark, base, "shop_orders"))


BILL_HASH_SQL = """
SELECT order_id, bill_raw_text,
  CASE WHEN TRY_CAST(trim(order_id) AS HUGEINT) % 2 = 0 THEN 'md5' ELSE 'sha256' END AS hash_type,
  CASE WHEN bill_raw_text IS NULL THEN NULL
       WHEN TRY_CAST(trim(order_id) AS HUGEINT) % 2 = 0 THEN md5(bill_raw_text)
       ELSE sha256(bill_raw_text) END AS hash
FROM shop_orders
"""


def duplicate_hashes(spark: SparkSession, base: str) -> DataFrame:
    return sales.duplicate_hashes(sales.bill_hash(_t(spark, base, "shop_orders")))


DUPLICATE_HASHES_SQL = (
    "SELECT hash, count(*) AS count FROM (" + BILL_HASH_SQL + ") h "
    "WHERE hash IS NOT NULL GROUP BY hash HAVING count(*) > 1"
)


def bill_hash_iterated(spark: SparkSession, base: str) -> DataFrame:
    return sales.bill_hash_iterated(_t(spark, base, "shop_orders"))


BILL_HASH_ITERATED_SQL = """
WITH RECURSIVE base AS (
  SELECT row_number() OVER () AS rid, order_id, bill_raw_text,
         TRY_CAST(trim(order_id) AS HUGEINT) % 2 = 0 AS even,
         greatest(length(bill_raw_text) - length(replace(bill_raw_text, 'A', '')), 1) AS n
  FROM shop_orders),
it(rid, k, h) AS (
  SELECT rid, 1, md5(bill_raw_text) FROM base WHERE even AND bill_raw_text IS NOT NULL
  UNION ALL
  SELECT it.rid, it.k + 1, md5(it.h) FROM it JOIN base USING (rid) WHERE it.k < base.n)
SELECT b.order_id, b.bill_raw_text,
  CASE WHEN b.even THEN 'md5' ELSE 'sha256' END AS hash_type,
  CASE WHEN b.bill_raw_text IS NULL THEN NULL
       WHEN b.even THEN (SELECT h FROM it WHERE it.rid = b.rid AND it.k = b.n)
       ELSE sha256(b.bill_raw_text) END AS hash
FROM base b
"""


def join_anti(spark: SparkSession, base: str) -> DataFrame:
    return sales.join_anti(_t(spark, base, "shop_orders"), _t(spark, base, "products"))


JOIN_ANTI_SQL = """
SELECT o.* FROM shop_orders o
WHERE o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""


def hot_keys(spark: SparkSession, base: str) -> DataFrame:
    return skew.hot_keys(_t(spark, base, "shop_orders"), 1)


HOT_KEYS_SQL = """
SELECT product_id, count(*) AS cnt FROM shop_orders WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY cnt DESC, product_id ASC LIMIT 1
"""


def salt_replicate_dimension(spark: SparkSession, base: str) -> DataFrame:
    orders = _t(spark, base, "shop_orders")
    return skew.salt_replicate_dimension(_t(spark, base, "products"), skew.hot_keys(orders, 1))


SALT_REPLICATE_DIMENSION_SQL = (
    "WITH hot AS (" + HOT_KEYS_SQL + """)
SELECT p.product_id, p.product_name, p.price, CAST(s.salt AS INTEGER) AS salt
FROM products p, LATERAL (SELECT unnest(CASE WHEN p.product_id IN (SELECT product_id FROM hot)
                                      THEN range(0, 150) ELSE [0] END) AS salt) s
"""
)


def salt_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    orders = _t(spark, base, "shop_orders")
    return skew.salt_fact_keys(orders, skew.hot_keys(orders, 1))


def salted_join_revenue(spark: SparkSession, base: str) -> DataFrame:
    return skew.salted_join_revenue(_t(spark, base, "shop_orders"), _t(spark, base, "products"))


def salted_count_per_key(spark: SparkSession, base: str) -> DataFrame:
    return skew.salted_count_per_key(_t(spark, base, "shop_orders"), _t(spark, base, "products"))


def skew_join_adaptive(spark: SparkSession, base: str, report_to: str | None = None) -> DataFrame:
    """Average revenue; whether a partition was split, and the plan that ran, are written to ``report_to`` as JSON.

    By default the report lies in a new folder below the checkpoint folder.
    """
    out, report = skew.skew_join_adaptive(_t(spark, base, "shop_orders"), _t(spark, base, "products"))
    rows = [(report["skew_split"], report["plan"])]
    spark.createDataFrame(rows, "skew_split boolean, plan string").write.json(report_to or scratch_dir(spark, "skew-report"))
    return out


def skew_join_null_keys(spark: SparkSession, base: str) -> DataFrame:
    return skew.skew_join_null_keys(
        _t(spark, base, "shop_orders"), _t(spark, base, "sellers"), "seller_id",
        ["seller_name", "daily_target"],
    )


SKEW_JOIN_NULL_KEYS_SQL = """
SELECT o.*, s.seller_name, s.daily_target FROM shop_orders o LEFT JOIN sellers s ON o.seller_id = s.seller_id
"""


def full_salting_revenue(spark: SparkSession, base: str) -> DataFrame:
    return skew.full_salting_revenue(_t(spark, base, "shop_orders"), _t(spark, base, "products"))


FULL_SALTING_REVENUE_SQL = """
SELECT o.product_id, count(*) AS order_rows,
       sum(TRY_CAST(trim(p.price) AS DOUBLE) * TRY_CAST(trim(o.num_pieces_sold) AS DOUBLE)) AS revenue
FROM shop_orders o JOIN products p ON o.product_id = p.product_id GROUP BY o.product_id
"""


def sales_cube_limited(spark: SparkSession, base: str) -> DataFrame:
    return sales.sales_cube_limited(_t(spark, base, "shop_orders"))


def _limited_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL OR {column} IN (
    SELECT {column} FROM shop_orders WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 100)
  THEN {column} ELSE '(other)' END"""


SALES_CUBE_LIMITED_SQL = f"""
SELECT {_limited_sql('date')} AS date, {_limited_sql('product_id')} AS product_id, {_limited_sql('seller_id')} AS seller_id,
       count(*) AS order_rows,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(num_pieces_sold), '[+-]?[0-9]+') THEN TRY_CAST(trim(num_pieces_sold) AS INTEGER) END), 0) AS BIGINT) AS pieces
FROM shop_orders GROUP BY 1, 2, 3
"""


def order_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Failures of the rules that the order table should keep."""
    orders = _t(spark, base, "shop_orders")
    return rules.quality_report(
        orders, unique=["order_id"], filled=orders.columns, valid={"date": "date", "num_pieces_sold": "int"},
        known={"product_id": _t(spark, base, "products"), "seller_id": _t(spark, base, "sellers")},
    )


_ORDER_COLUMNS = ["order_id", "product_id", "seller_id", "date", "num_pieces_sold", "bill_raw_text"]

ORDER_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT 'unique' AS rule, 'order_id' AS column_name, count(*) AS failed
  FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL {" UNION ALL ".join(f"SELECT 'filled', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM shop_orders" for c in _ORDER_COLUMNS)}
  UNION ALL SELECT 'valid', 'date', count(*) FILTER (WHERE date IS NOT NULL AND (NOT regexp_full_match(trim(date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST(trim(date) AS DATE) IS NULL)) FROM shop_orders
  UNION ALL SELECT 'valid', 'num_pieces_sold', count(*) FILTER (WHERE num_pieces_sold IS NOT NULL AND (NOT regexp_full_match(trim(num_pieces_sold), '[+-]?[0-9]+') OR TRY_CAST(trim(num_pieces_sold) AS INTEGER) IS NULL)) FROM shop_orders
  UNION ALL SELECT 'known', 'product_id', count(*) FROM shop_orders o WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
  UNION ALL SELECT 'known', 'seller_id', count(*) FROM shop_orders o WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = o.seller_id))
SELECT rule, column_name, failed, failed = 0 AS passed FROM r
"""
