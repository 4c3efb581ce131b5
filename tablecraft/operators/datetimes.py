"""Date and time helpers: calendar parts, time zones, construction from parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

DEFAULT_ZONES = ("UTC", "America/New_York", "Europe/London", "Asia/Kolkata", "Australia/Sydney")


def epoch_millis_ntz(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a wall-clock UTC time, independent of session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), c.cast("timestamp_ntz"))


def ntz_from_epoch_millis(ms: Column | str) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", c, F.expr(EPOCH_NTZ))


def date_part_features(df: DataFrame, ts: str, country_code: str = "US") -> DataFrame:
    """Adds date, month, day of month, day of week (Sunday 1), hour and a country code."""
    t = F.col(ts)
    return df.select(
        "*",
        F.to_date(t).alias("date"),
        F.month(t).alias("month_num"),
        F.dayofmonth(t).alias("day_of_month"),
        F.dayofweek(t).alias("day_of_week"),
        F.hour(t).alias("hour_of_day"),
        F.lit(country_code).alias("country_code"),
    )


def convert_time_zones(df: DataFrame, ts: str, keep: list[str], zones=DEFAULT_ZONES) -> DataFrame:
    """One row per input row and zone: the UTC instant as local wall time, and epoch ms."""
    zone_list = F.array(*[F.lit(z) for z in zones])
    exploded = df.select(*dict.fromkeys([*keep, ts]), F.explode(zone_list).alias("zone"))
    return exploded.select(
        *keep,
        "zone",
        F.convert_timezone(F.lit("UTC"), F.col("zone"), F.col(ts).cast("timestamp_ntz")).alias("local_time"),
        epoch_millis_ntz(ts).alias("epoch_ms"),
    )


def construct_datetimes(df: DataFrame, date_col: str = "date_of_purchase", id_col: str = "customer_id") -> DataFrame:
    """Date parts, the date of the following day number (null if invalid), epoch ms and back."""
    d = F.col(date_col)
    y, m, day = F.year(d), F.month(d), F.dayofmonth(d)
    made = F.to_date(F.try_make_timestamp_ntz(y, m, day + 1, F.lit(0), F.lit(0), F.lit(0)))
    ms = (F.unix_date(d).cast("bigint") * F.lit(86_400_000)).alias("ms")
    return df.select(
        id_col,
        y.alias("y"),
        m.alias("m"),
        day.alias("d"),
        made.alias("made_date"),
        ms,
    ).withColumn("from_ms", ntz_from_epoch_millis("ms"))
