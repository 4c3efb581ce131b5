"""Table-upkeep jobs bound to the order, product and survey tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.columns import strict_date_text
from tablecraft.operators import stats, upkeep
from tablecraft.session import read_table, scratch_dir

log = logging.getLogger(__name__)


def _t(spark, base, name):
    return read_table(spark, base, name)


def cast_columns(spark: SparkSession, base: str) -> DataFrame:
    return upkeep.cast_columns(_t(spark, base, "shop_orders"), ["num_pieces_sold", "date"], ["int", "date"])


CAST_COLUMNS_SQL = r"""
SELECT order_id, product_id, seller_id,
       CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(trim(date) AS DATE) END AS date,
       CASE WHEN regexp_full_match(trim(num_pieces_sold), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(num_pieces_sold) AS INTEGER) END AS num_pieces_sold,
       bill_raw_text
FROM shop_orders
"""


def delete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Delete products without a price and rewrite the table to a new location."""
    kept = upkeep.delete_rows(_t(spark, base, "products"), F.col("price").isNull())
    path = scratch_dir(spark, "products-after-delete")
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DELETE_ROWS_SQL = "SELECT * FROM products WHERE price IS NOT NULL"


def enforce_not_null(spark: SparkSession, base: str) -> DataFrame:
    counts, written = upkeep.enforce_not_null(
        _t(spark, base, "products"), ["product_id", "product_name"], scratch_dir(spark, "products-not-null")
    )
    log.info("not-null write %s", "done" if written else "refused")
    return counts


ENFORCE_NOT_NULL_SQL = """
SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM products
UNION ALL
SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM products
"""


def refine_raw_table(spark: SparkSession, base: str) -> DataFrame:
    """Whole raw-to-refined job: clean, cast, de-duplicate, quarantine, check schema, write."""
    good, bad = upkeep.refine_orders(_t(spark, base, "shop_orders"))
    upkeep.check_schema(good, upkeep.REFINED_ORDER_SCHEMA)
    out = scratch_dir(spark, "refined-orders")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    good.write.mode("overwrite").parquet(f"{out}/refined")
    return spark.read.parquet(f"{out}/refined")


REFINE_RAW_TABLE_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM shop_orders),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(date) AS DATE) END AS d2,
    CASE WHEN regexp_full_match(trim(num_pieces_sold), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(num_pieces_sold) AS INTEGER) END AS n2
  FROM d)
SELECT order_id, product_id, seller_id, d2 AS order_date, n2 AS num_pieces_sold, bill_raw_text
FROM c WHERE NOT (date IS NOT NULL AND d2 IS NULL) AND NOT (num_pieces_sold IS NOT NULL AND n2 IS NULL)
"""


def business_key_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Daily batches are the order rows with a valid date; track each product id over them."""
    orders = _t(spark, base, "shop_orders")
    batches = orders.select("product_id", strict_date_text("date").alias("batch_date"))
    return upkeep.business_key_tracking(batches, "product_id", "batch_date", "shop_orders", gap_days=7)


BUSINESS_KEY_TRACKING_SQL = r"""
WITH b AS (
  SELECT product_id, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN TRY_CAST(trim(date) AS DATE) END AS d
  FROM shop_orders),
k AS (SELECT * FROM b WHERE product_id IS NOT NULL AND d IS NOT NULL)
SELECT product_id, md5(product_id) AS hash_key, min(d) AS first_load_date, max(d) AS last_seen_date,
       'shop_orders' AS source, (SELECT max(d) FROM k) - max(d) > 7 AS deleted
FROM k GROUP BY product_id
"""


def records_per_partition(spark: SparkSession, base: str) -> DataFrame:
    return stats.records_per_partition(_t(spark, base, "shop_orders"))


def resize_partitions(spark: SparkSession, base: str) -> DataFrame:
    return stats.resize_partitions(_t(spark, base, "shop_orders"), spark.sparkContext.defaultParallelism * 2)
