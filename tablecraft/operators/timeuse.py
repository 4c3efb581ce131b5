"""Time-use survey: minute columns grouped into activity families, demographic means."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Activity-code prefixes of each family (longest matching prefix wins).
PRIMARY_PREFIXES = ("t01", "t03", "t11", "t1801", "t1803")
WORK_PREFIXES = ("t05", "t1805")
OTHER_PREFIXES = ("t02", "t04", "t06", "t07", "t08", "t09", "t10",
                  "t12", "t13", "t14", "t15", "t16", "t18")


def classify_columns(names: list[str]) -> tuple[list[str], list[str], list[str]]:
    """Split activity columns into primary-needs, work and other families by prefix."""
    families = (
        [(p, "primary") for p in PRIMARY_PREFIXES]
        + [(p, "work") for p in WORK_PREFIXES]
        + [(p, "other") for p in OTHER_PREFIXES]
    )
    families.sort(key=lambda pf: -len(pf[0]))
    out = {"primary": [], "work": [], "other": []}
    for name in names:
        for prefix, family in families:
            if name.startswith(prefix):
                out[family].append(name)
                break
    return out["primary"], out["work"], out["other"]


def _hours(cols: list[str]) -> F.Column:
    if not cols:
        return F.lit(0.0)
    return reduce(add, [F.col(c).cast("double") for c in cols]) / F.lit(60.0)


def sum_column_families(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    primary, work, other = classify_columns(df.columns)
    return df.select(
        id_col,
        _hours(primary).alias("primary_needs"),
        _hours(work).alias("work"),
        _hours(other).alias("other"),
    )


def timeuse_summary(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """Labour-force respondents (telfs <= 4) labelled by working status, sex and age band."""
    primary, work, other = classify_columns(df.columns)
    telfs, sex, age = F.col("telfs"), F.col("tesex"), F.col("teage")
    return df.where(telfs <= 4).select(
        id_col,
        F.when((telfs >= 1) & (telfs < 3), F.lit("working")).otherwise(F.lit("not working")).alias("working"),
        F.when(sex == 1, F.lit("male")).otherwise(F.lit("female")).alias("sex"),
        F.when((age >= 15) & (age <= 22), F.lit("young"))
        .when((age >= 23) & (age <= 55), F.lit("active"))
        .otherwise(F.lit("elder"))
        .alias("age"),
        _hours(primary).alias("primary_needs"),
        _hours(work).alias("work"),
        _hours(other).alias("other"),
    )


def timeuse_grouped(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("working", "sex", "age")
        .agg(
            F.round(F.avg("primary_needs"), 1).alias("primary_needs"),
            F.round(F.avg("work"), 1).alias("work"),
            F.round(F.avg("other"), 1).alias("other"),
        )
        .orderBy("working", "sex", "age")
    )


TIMEUSE_GROUPED_VIEW_SQL = """
SELECT working, sex, age,
       round(avg(primary_needs), 1) AS primary_needs,
       round(avg(work), 1) AS work,
       round(avg(other), 1) AS other
FROM {summary}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def timeuse_grouped_sql(spark: SparkSession, summary: DataFrame) -> DataFrame:
    return spark.sql(TIMEUSE_GROUPED_VIEW_SQL, summary=summary)


_TYPES = {
    "int": T.IntegerType(), "integer": T.IntegerType(), "long": T.LongType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "string": T.StringType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def cast_by_type(df: DataFrame, from_type: str, to_type: str) -> DataFrame:
    """Cast every column of one type to another; other columns untouched."""
    src = _TYPES[from_type.lower()]
    return df.select(
        *[
            F.col(f.name).cast(to_type).alias(f.name) if f.dataType == src else F.col(f.name)
            for f in df.schema.fields
        ]
    )
