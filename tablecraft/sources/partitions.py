"""Reads of directory-partitioned datasets that touch only the wanted partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partition_range(
    spark: SparkSession, path: str, column: str, start, end=None, fmt: str = "parquet"
) -> DataFrame:
    """Rows whose partition value v has start <= v < end; a single value when end is None.

    The predicate is on the partition column only, so the scan lists and
    reads just the matching folders (``PartitionFilters`` in the plan).
    """
    if end is None:
        end = start + dt.timedelta(days=1) if isinstance(start, dt.date) else None
    df = spark.read.format(fmt).load(path)
    cond = F.col(column) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    else:
        cond = F.col(column) == F.lit(start)
    return df.where(cond)
