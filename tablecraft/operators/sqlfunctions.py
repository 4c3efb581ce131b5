"""Named functions callable from SQL: digests, parity, combined bill hash, file base name.

They are SQL functions of the session, which Spark expands into built-in expressions. Their
prefix keeps them from shadowing Spark's own ``md5`` or ``hash``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PREFIX = "tc_"

#: Signature and body of each function; ``{p}`` stands for the prefix.
FUNCTIONS = {
    "md5": "(t STRING) RETURNS STRING RETURN md5(t)",
    "sha256": "(t STRING) RETURNS STRING RETURN sha2(t, 256)",
    "is_even": "(t STRING) RETURNS BOOLEAN RETURN pmod(try_cast(trim(t) AS DECIMAL(38, 0)), 2) = 0",
    "hash": """(order_id STRING, bill STRING) RETURNS STRING RETURN CASE
        WHEN {p}is_even(order_id) THEN aggregate(
            array_repeat(0, greatest(length(bill) - length(replace(bill, 'A', '')), 1) - 1), md5(bill), (h, i) -> md5(h))
        ELSE sha2(bill, 256) END""",
    "file_base_name": "(path STRING) RETURNS STRING RETURN split_part(element_at(split(trim(TRAILING '/' FROM path), '/'), -1), '.', 1)",
}


def register(spark: SparkSession, prefix: str = PREFIX) -> list[str]:
    """Register the functions for SQL in this session; returns the registered names."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{name}{body.replace('{p}', prefix)}")
    return [prefix + n for n in FUNCTIONS]


BILL_HASH_VIEW_SQL = """
SELECT order_id, bill_raw_text,
       CASE WHEN tc_is_even(order_id) THEN 'md5' ELSE 'sha256' END AS hash_type,
       tc_hash(order_id, bill_raw_text) AS hash
FROM {orders}
"""


def bill_hash_sql(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """The iterated bill hash as one SQL statement over the registered functions."""
    register(spark)
    return spark.sql(BILL_HASH_VIEW_SQL, orders=orders)
