"""Time-use survey jobs bound to the ``timeuse`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import timeuse
from tablecraft.session import read_table

# Activity columns of the survey table, in table order.
ACTIVITY_COLUMNS = [
    "t010101", "t010102", "t010201", "t010301", "t020101", "t020201", "t020301", "t030101",
    "t030201", "t040101", "t050101", "t050102", "t050201", "t060101", "t070101", "t080101",
    "t090101", "t100101", "t110101", "t110201", "t120101", "t120301", "t120303", "t130101",
    "t140101", "t150101", "t160101", "t180101", "t180301", "t180501", "t180601", "t180701",
    "t500101",
]


def _timeuse(spark, base):
    return read_table(spark, base, "timeuse")


def _sum_sql(cols):
    return "(" + " + ".join(cols) + ") / 60.0" if cols else "0.0"


_P, _W, _O = timeuse.classify_columns(ACTIVITY_COLUMNS)


def sum_column_families(spark: SparkSession, base: str) -> DataFrame:
    return timeuse.sum_column_families(_timeuse(spark, base))


SUM_COLUMN_FAMILIES_SQL = f"""
SELECT tucaseid, {_sum_sql(_P)} AS primary_needs, {_sum_sql(_W)} AS work, {_sum_sql(_O)} AS other
FROM timeuse
"""


def timeuse_summary(spark: SparkSession, base: str) -> DataFrame:
    return timeuse.timeuse_summary(_timeuse(spark, base))


TIMEUSE_SUMMARY_SQL = f"""
SELECT tucaseid,
  CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
  {_sum_sql(_P)} AS primary_needs, {_sum_sql(_W)} AS work, {_sum_sql(_O)} AS other
FROM timeuse WHERE telfs <= 4
"""


def timeuse_grouped(spark: SparkSession, base: str) -> DataFrame:
    return timeuse.timeuse_grouped(timeuse.timeuse_summary(_timeuse(spark, base)))


TIMEUSE_GROUPED_SQL = f"""
SELECT working, sex, age, round(avg(primary_needs), 1) AS primary_needs, round(avg(work), 1) AS work,
       round(avg(other), 1) AS other
FROM ({TIMEUSE_SUMMARY_SQL}) s GROUP BY working, sex, age ORDER BY working, sex, age
"""


def timeuse_grouped_sql(spark: SparkSession, base: str) -> DataFrame:
    return timeuse.timeuse_grouped_sql(spark, timeuse.timeuse_summary(_timeuse(spark, base)))


def cast_by_type(spark: SparkSession, base: str) -> DataFrame:
    return timeuse.cast_by_type(_timeuse(spark, base), "double", "int")


CAST_BY_TYPE_SQL = (
    "SELECT tucaseid, "
    + ", ".join(
        f"CAST(trunc({c}) AS INTEGER) AS {c}" for c in ["gemetsta", "telfs", "tesex", "teage"] + ACTIVITY_COLUMNS
    )
    + " FROM timeuse"
)
