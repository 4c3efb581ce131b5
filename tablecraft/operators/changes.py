"""Differences between two versions of a table without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row of either version with how often it was ``kept``, ``removed`` and ``added``.

    Rows are equal if all columns are, null being equal to null; both versions have the same columns. Each
    row is counted on both sides in one grouping, in which copies meet already before the shuffle.
    """
    columns = before.columns
    count = lambda df, old, new: df.select(*columns, F.lit(old).cast("long").alias("_old"), F.lit(new).cast("long").alias("_new"))
    counted = count(before, 1, 0).unionByName(count(after, 0, 1)).groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    kept = F.least("_old", "_new")
    return counted.select(*columns, kept.alias("kept"), (F.col("_old") - kept).alias("removed"), (F.col("_new") - kept).alias("added"))
