"""Declared data-quality rules and a report of their failures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.upkeep import cast_columns


def quality_report(
    df: DataFrame, unique: list[str] = (), filled: list[str] = (), valid: dict[str, str] | None = None,
    known: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per rule and column with its number of failures; a failed rule stops nothing.

    ``unique`` counts values on more than one row. The others count rows: ``filled`` those with
    null, ``valid`` those whose text isn't of the given type, ``known`` those whose value isn't in
    the column of that name of the given table. Null fails ``filled`` alone.
    """
    valid, known = valid or {}, known or {}
    parts = []
    if filled or valid:
        typed = cast_columns(df.select("*", *[F.col(c).alias(f"__{c}") for c in valid]), [f"__{c}" for c in valid], list(valid.values()))
        failures = [("filled", c, F.col(c).isNull()) for c in filled]
        failures += [("valid", c, F.col(c).isNotNull() & F.col(f"__{c}").isNull()) for c in valid]
        counts = typed.agg(*[F.count_if(failed).alias(f"{rule}:{c}") for rule, c, failed in failures])
        rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(f"`{rule}:{c}`").alias("failed")) for rule, c, _ in failures])
        parts.append(counts.select(F.inline(rows)))
    for rule, columns in (("unique", unique), ("known", known)):
        for c in columns:
            # one row per value, so that a frequent value weighs no more than others
            values = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("__rows"))
            if rule == "unique":
                failed = values.agg(F.count_if(F.col("__rows") > 1))
            else:
                failed = values.join(known[c].select(c), c, "left_anti").agg(F.coalesce(F.sum("__rows"), F.lit(0)))
            parts.append(failed.toDF("failed").select(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), "failed"))
    return reduce(DataFrame.union, parts).withColumn("passed", F.col("failed") == 0)
