"""Joins of events with the row that was valid at their time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slices that take rows which can't match, so that they don't meet in one task.
IDLE = 1000


def join_valid_at(events: DataFrame, versions: DataFrame, keys: list[str], at: str, valid_from: str = "valid_from", valid_to: str = "valid_to", slice_days: int = 7) -> DataFrame:
    """``events`` with the other columns of the version that has equal ``keys`` and was valid on the day ``at``.

    A version is valid from ``valid_from`` until the day before ``valid_to``, or for good if that is null. An event
    without such a version, without a date or with a null key gets nulls; one with several gets a row for each.

    Time is cut into slices, and a version is copied into each slice that it touches between the first and the
    last event, so the join compares an event with the versions of its own slice only, however many the key
    has, and the events of a frequent key are dealt over as many tasks as it has slices. Only the two
    outer dates of the events reach the driver.
    """
    number = lambda c: F.floor(F.unix_date(c) / slice_days).cast("long")
    first, last = events.agg(F.min(at), F.max(at)).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    end = F.coalesce(F.date_sub(valid_to, 1), last)
    touched = versions.where((F.col(valid_from) <= end) & (F.col(valid_from) <= last) & (end >= first))
    copies = F.sequence(number(F.greatest(valid_from, first)), number(F.least(end, last)))
    right = touched.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in versions.columns if c not in keys], F.explode(copies).alias("_slice"))
    able = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, at]])
    idle = F.lit(-(1 << 40)) - F.pmod(F.xxhash64(*events.columns), F.lit(IDLE))
    left = events.withColumn("_at_slice", F.when(able, number(at)).otherwise(idle))
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    valid = (F.col(at) >= F.col(valid_from)) & (F.col(valid_to).isNull() | (F.col(at) < F.col(valid_to)))
    return left.join(right, reduce(lambda a, b: a & b, [F.col("_at_slice") == F.col("_slice"), *same, valid]), "left").drop("_at_slice", "_slice", *[f"_{k}" for k in keys])
