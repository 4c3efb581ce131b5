"""A broadcast join for tables that are too large to be broadcast at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.session import scratch_dir


def slice_count(dimension: DataFrame, key: str, slice_size: int) -> int:
    """The least power of two of slices by a hash of ``key``, none of which has more than ``slice_size`` rows."""
    most = dimension.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if most > slice_size:
        raise ValueError(f"{most} rows have the same {key}: more than the {slice_size} of a slice")
    slices = 1
    while (dimension.groupBy(_slice(key, slices)).count().agg(F.max("count")).first()[0] or 0) > slice_size:
        slices *= 2
    return slices


def _slice(key: str | Column, slices: int) -> Column:
    """Also a number, never null, for a null key."""
    return F.pmod(F.xxhash64(key), F.lit(slices))


def join_in_slices(facts: DataFrame, dimension: DataFrame, fact_key: str, key: str, slice_size: int) -> DataFrame:
    """``facts`` with the other columns of the row of ``dimension`` whose ``key`` equals ``fact_key``, null without one.

    At most ``slice_size`` rows of ``dimension`` are broadcast at a time. Slice by slice, the facts whose key belongs
    to it are read, joined and written; they are never shuffled, so frequent keys do no harm. ``facts`` are read once
    for each slice: prune their columns first. Those with a null key go with one of them.
    """
    spark, folder = facts.sparkSession, scratch_dir(facts.sparkSession, "sliced-join")
    dimension = dimension.where(F.col(key).isNotNull())
    slices, same_type = slice_count(dimension, key, slice_size), F.col(fact_key).cast(dimension.schema[key].dataType)
    for i in range(slices):
        part = dimension.where(_slice(key, slices) == i).withColumnRenamed(key, "_key")
        mine = facts.where(_slice(same_type, slices) == i)
        joined = mine.join(F.broadcast(part), F.col(fact_key) == F.col("_key"), "left").drop("_key")
        joined.write.parquet(f"{folder}/slice={i}")
    return spark.read.schema(joined.schema).parquet(*[f"{folder}/slice={i}" for i in range(slices)])
