"""Sales jobs over string-typed order, product and seller tables.

Every column arrives as text. Numbers are read once, at the scan, with
``numeric_text`` (trimmed, non-numbers null), so the later arithmetic never
fails under ANSI mode.

Scale notes: the order table is the only large input and one product holds a
large share of its rows. Jobs that only need per-product or per-seller totals
aggregate the orders first (map-side partial aggregation), so the join that
follows sees one row per key and skew cannot pile rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import numeric_text, whole_number_text
from tablecraft.functions.hashing import bill_digest, bill_digest_iterated, hash_type


def avg_order_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Mean of price x pieces over order rows whose product is in the catalogue.

    Orders are first reduced to per-product sums of pieces and counts of rows
    with numeric pieces; the mean is then sum(price x pieces) / count over the
    matched products, which equals the row-level mean.
    """
    per_product = (
        orders.where(F.col("product_id").isNotNull())
        .select("product_id", numeric_text("num_pieces_sold").alias("pieces"))
        .where(F.col("pieces").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("pieces").alias("pieces"), F.count("*").alias("n"))
    )
    priced = products.select("product_id", numeric_text("price").alias("price")).where(
        F.col("price").isNotNull()
    )
    joined = per_product.join(priced, "product_id")
    return joined.agg(
        (F.sum(F.col("price") * F.col("pieces")) / F.sum("n")).alias("avg_revenue")
    )


def products_sold_count(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct catalogue products named by at least one order row."""
    ordered = orders.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    catalogue = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return catalogue.join(ordered, "product_id", "left_semi").agg(
        F.count("*").alias("products_sold")
    )


def distinct_products_per_day(orders: DataFrame) -> DataFrame:
    """Exact distinct non-null products per raw date text (null and bad dates kept)."""
    return orders.groupBy("date").agg(F.count_distinct("product_id").alias("sold_cnt"))


def approx_distinct_products_per_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per date; fixed memory per date."""
    return orders.groupBy("date").agg(
        F.approx_count_distinct("product_id", rsd).alias("sold_cnt")
    )


def product_order_counts(orders: DataFrame) -> DataFrame:
    """Order rows per non-null product id, partially aggregated before the shuffle."""
    return (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("cnt"))
    )


def top_products_by_orders(orders: DataFrame, n: int = 1) -> DataFrame:
    """The n products with most order rows; ties to the smaller id text."""
    return (
        product_order_counts(orders)
        .orderBy(F.col("cnt").desc(), F.col("product_id").asc())
        .limit(n)
    )


def top_product_by_orders(orders: DataFrame) -> DataFrame:
    return top_products_by_orders(orders, 1).select(
        "product_id", F.col("cnt").alias("order_count")
    )


def orders_per_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows per catalogue product (inner join semantics)."""
    catalogue = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return product_order_counts(orders).join(catalogue, "product_id")


def seller_quota_contribution(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller, mean of pieces / daily_target over its order rows, as a fraction.

    The target is constant per seller, so the mean equals sum(pieces) / n / target
    over the rows with numeric pieces; a zero or null target gives null.
    """
    per_seller = (
        orders.where(F.col("seller_id").isNotNull())
        .select("seller_id", numeric_text("num_pieces_sold").alias("pieces"))
        .groupBy("seller_id")
        .agg(F.sum("pieces").alias("pieces"), F.count("pieces").alias("n"))
    )
    targets = sellers.select("seller_id", numeric_text("daily_target").alias("target"))
    joined = per_seller.join(targets, "seller_id")
    usable = (F.col("target") != 0) & (F.col("n") > 0)
    return joined.select(
        "seller_id",
        F.when(usable, F.col("pieces") / F.col("n") / F.col("target")).alias("percent_contribution"),
    )


def seller_dense_ranks(orders: DataFrame) -> DataFrame:
    """Total pieces per (product, seller) with dense ranks both ways within a product.

    The window runs over the already aggregated pairs, so a hot product holds
    at most one row per seller.
    """
    totals = (
        orders.where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
        .select("product_id", "seller_id", numeric_text("num_pieces_sold").alias("pieces"))
        .where(F.col("pieces").isNotNull())
        .groupBy("product_id", "seller_id")
        .agg(F.sum("pieces").cast("bigint").alias("tot_num_pieces_sold"))
    )
    by_product = Window.partitionBy("product_id")
    return totals.select(
        "product_id",
        "seller_id",
        "tot_num_pieces_sold",
        F.dense_rank().over(by_product.orderBy(F.col("tot_num_pieces_sold").asc())).alias("rank_asc"),
        F.dense_rank().over(by_product.orderBy(F.col("tot_num_pieces_sold").desc())).alias("rank_desc"),
    )


ONLY_OR_TIED = "Only seller or multiple sellers with the same results"
SECOND_TOP = "Second top seller"
LEAST = "Least seller"


def seller_categories(orders: DataFrame) -> DataFrame:
    """One label per (product, seller): only/tied, second top, or least seller."""
    ranks = seller_dense_ranks(orders)
    label = (
        F.when((F.col("rank_asc") == 1) & (F.col("rank_desc") == 1), F.lit(ONLY_OR_TIED))
        .when(F.col("rank_desc") == 2, F.lit(SECOND_TOP))
        .when(F.col("rank_asc") == 1, F.lit(LEAST))
    )
    return ranks.select("product_id", "seller_id", label.alias("type")).where(
        F.col("type").isNotNull()
    )


def bill_hash(orders: DataFrame, strip_zeros: bool = False) -> DataFrame:
    """Digest of each bill: MD5 for even order ids, SHA-256 for odd ones."""
    return orders.select(
        "order_id",
        "bill_raw_text",
        hash_type("order_id").alias("hash_type"),
        bill_digest("order_id", "bill_raw_text", strip_zeros).alias("hash"),
    )


def bill_hash_iterated(orders: DataFrame) -> DataFrame:
    """As bill_hash, but even ids apply MD5 once per capital 'A' (at least once)."""
    return orders.select(
        "order_id",
        "bill_raw_text",
        hash_type("order_id").alias("hash_type"),
        bill_digest_iterated("order_id", "bill_raw_text").alias("hash"),
    )


def duplicate_hashes(hashed: DataFrame) -> DataFrame:
    """Digests occurring on two or more rows."""
    return (
        hashed.where(F.col("hash").isNotNull())
        .groupBy("hash")
        .agg(F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )


def join_anti(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows whose product id matches no catalogue product (null ids kept)."""
    catalogue = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return orders.join(catalogue, "product_id", "left_anti").select(*orders.columns)


OTHER = "(other)"


def sales_cube_limited(orders: DataFrame, k: int = 100) -> DataFrame:
    """Order rows and pieces by date, product and seller, each with its ``k`` most frequent values and one for the rest.

    Ties go to the smaller text, and null stays a value of its own. The kept values, at most ``k`` for
    each dimension, are broadcast, so the orders are shuffled only as partial sums.
    """
    dimensions = ["date", "product_id", "seller_id"]
    cube = orders.select(*dimensions, whole_number_text("num_pieces_sold").alias("pieces"))
    for c in dimensions:
        counts = orders.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("__kept")).agg(F.count("*").alias("__n"))
        kept = counts.orderBy(F.desc("__n"), "__kept").limit(k).select("__kept")
        cube = cube.join(F.broadcast(kept), F.col(c) == F.col("__kept"), "left")
        cube = cube.withColumn(c, F.when(F.col(c).isNotNull(), F.coalesce("__kept", F.lit(OTHER)))).drop("__kept")
    return cube.groupBy(*dimensions).agg(
        F.count("*").alias("order_rows"), F.coalesce(F.sum("pieces"), F.lit(0)).cast("bigint").alias("pieces")
    )
