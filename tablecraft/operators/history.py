"""Every version of each row of a table, kept from snapshots of the whole table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def empty_history(snapshot: DataFrame) -> DataFrame:
    return snapshot.where("false").select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("valid_from", "date"), ("valid_to", "date"), ("is_current", "boolean"))])


def merge_snapshot(history: DataFrame, snapshot: DataFrame, day: dt.date, keys: list[str]) -> DataFrame:
    """``history`` (the snapshot's columns, valid_from, valid_to, is_current) after the snapshot of ``day``.

    A row that is new, or differs in any column from its current version, starts a version; the version
    that it replaces, or whose row is missing, ends on that day. Null equals null. What an earlier load of
    the same day did is undone first, so loading a snapshot again changes nothing; days before the last
    one are refused. Of rows with equal keys in a snapshot, the smallest counts.
    """
    late = history.where((F.col("valid_from") > F.lit(day)) | (F.col("valid_to") > F.lit(day)))
    if late.limit(1).count():
        raise ValueError(f"the history already holds days after {day}")
    history = history.where(F.col("valid_from") < F.lit(day)).withColumn("valid_to", F.when(F.col("valid_to") < F.lit(day), F.col("valid_to")))
    history = history.withColumn("is_current", F.col("valid_to").isNull())
    values = [c for c in snapshot.columns if c not in keys]
    one_each = snapshot.groupBy(*keys).agg(F.min(F.struct(*values)).alias("v")).select(*keys, "v.*")
    new = one_each.select(F.struct(*snapshot.columns).alias("new"))
    old = history.where("is_current").select(F.struct(*history.columns).alias("old"))
    both = lambda columns: reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns], F.lit(True))
    has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    same = has_old & has_new & both(values)

    def version(side: str, valid_from, valid_to, current: bool):
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in snapshot.columns], valid_from.alias("valid_from"), valid_to.cast("date").alias("valid_to"), F.lit(current).alias("is_current"))

    versions = F.array_compact(F.array(
        F.when(same, version("old", F.col("old.valid_from"), F.lit(None), True)),
        F.when(has_old & ~same, version("old", F.col("old.valid_from"), F.lit(day), False)),
        F.when(has_new & ~same, version("new", F.lit(day), F.lit(None), True)),
    ))
    merged = old.join(new, both(keys), "full").select(F.inline(versions))
    return history.where("not is_current").unionByName(merged)
