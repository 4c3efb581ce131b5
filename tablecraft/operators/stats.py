"""General statistics: describe, histogram, sampling, partition sizes, map-reduce totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric column, as numbers.

    One aggregate pass over the data, then the single row is unpivoted with
    ``stack`` into a row per column.
    """
    cols = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    parts = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', n{i}, mean{i}, sd{i}, lo{i}, hi{i}" for i, c in enumerate(cols)
    )
    stacked = one.selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, count, mean, stddev, min, max)")
    return stacked.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        F.when(F.col("count") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def histogram(df: DataFrame, column: str, buckets: int = 15) -> DataFrame:
    """Equal-width buckets from min to max; empty buckets included, max in the last.

    Only the two bounds reach the driver; bucket counts are a distributed
    aggregate joined to the bucket list (``buckets`` rows).
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return spark.createDataFrame([], "bucket int, lower double, upper double, count bigint")
    if lo == hi:
        n = 1
        width = 0.0
        b = F.lit(1)
    else:
        n = buckets
        width = (hi - lo) / n
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(n))
        # the division may round across an edge, so the edges as returned decide
        b = F.when(x < F.lit(lo) + (b - 1) * F.lit(width), b - 1).when((x >= F.lit(lo) + b * F.lit(width)) & (b < n), b + 1).otherwise(b)
    counts = df.where(x.isNotNull()).groupBy(b.alias("bucket")).agg(F.count("*").alias("count"))
    frame = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bucket"))
    upper = F.lit(lo) + F.col("bucket") * F.lit(width) if n > 1 else F.lit(hi)
    return (
        frame.join(counts, "bucket", "left")
        .select(
            "bucket",
            (F.lit(lo) + (F.col("bucket") - 1) * F.lit(width)).alias("lower"),
            upper.cast("double").alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def sample_fixed_size(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, fixed by seed and data.

    Rows are ranked by a seeded hash of their values (top-n per partition, then
    a final merge of n rows per partition); equal rows rank together, so the
    choice is reproducible.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(key, *[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def records_per_partition(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition, with the smallest and largest count as skew measure."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count("*").alias("record_count")
    )
    # One row per partition, so the frame-less window is small.
    from pyspark.sql import Window

    w = Window.partitionBy()
    return counts.select(
        "partition_id",
        "record_count",
        F.min("record_count").over(w).alias("min_count"),
        F.max("record_count").over(w).alias("max_count"),
    )


def resize_partitions(df: DataFrame, n: int) -> DataFrame:
    """n == 1 coalesces to one partition, n > 1 redistributes evenly, else unchanged."""
    if n == 1:
        return df.coalesce(1)
    if n > 1:
        return df.repartition(n)
    return df


def spread_partitions(df: DataFrame, factor: int = 2) -> DataFrame:
    """Redistribute rows of an unsplittable input (gzip) over parallelism x factor tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, parallelism * factor))


def map_reduce_totals(spark: SparkSession, n: int) -> DataFrame:
    """sum(cos(x)) and count(cos(x) > 0) over x = 0..n-1, from one cached input."""
    xs = spark.range(0, n).select(F.cos(F.col("id").cast("double")).alias("c")).cache()
    totals = xs.agg(
        F.coalesce(F.sum("c"), F.lit(0.0)).alias("total"),
        F.count_if(F.col("c") > 0).alias("positives"),
    ).collect()
    xs.unpersist()
    return spark.createDataFrame(totals, "total double, positives bigint")


def grouped_median(df: DataFrame, keys: list[str], value: str, bin_width: float = 1.0) -> DataFrame:
    """The exact median of a number per group; for an even count, the mean of the middle two.

    Values are counted in bins first, and only those in the bins around the middle are ranked, so
    no task sorts a whole group. Keys and values that are null take no part.
    """
    known = df.dropna(subset=[*keys, value]).select(*keys, value, F.floor(F.col(value) / bin_width).alias("__bin"))
    ordered = Window.partitionBy(*keys).orderBy("__bin")
    bins = known.groupBy(*keys, "__bin").agg(F.count("*").alias("n"))
    bins = bins.withColumn("upto", F.sum("n").over(ordered)).withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = bins.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).withColumn("before", F.col("upto") - F.col("n"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*keys, "__bin").orderBy(value))
    ranked = known.join(middle, [*keys, "__bin"]).withColumn("rank", rank).where(F.col("rank").isin(low, high))
    return ranked.groupBy(*keys).agg(F.avg(value).alias("median"))
