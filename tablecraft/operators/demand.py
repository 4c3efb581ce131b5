"""Forecasts of hourly demand from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hours of the week.
WEEK = 168

#: How many trips of the whole area's pattern count as much as a zone's own: few trips say little about an hour.
PRIOR = 30.0


def hourly_counts(rows: DataFrame, zone: str, time: str) -> DataFrame:
    """(zone, hour, trips) of hours with trips; rows equal in every column are one trip."""
    return rows.distinct().groupBy(F.col(zone), F.date_trunc("hour", time).cast("timestamp_ntz").alias("hour")).agg(F.count("*").alias("trips"))


def fit_demand(counts: DataFrame, zone: str, start: dt.datetime, weeks: int) -> DataFrame:
    """(zone, hour_of_week, forecast): the trips to expect in each hour of a week after ``weeks`` from ``start``.

    A zone's weekly mean is spread over the hours as its own trips were, drawn towards the pattern of all zones
    where they are few, so the forecasts of a zone sum to its mean. Later counts are not looked at.
    """
    hours = F.timestamp_diff("HOUR", F.lit(start).cast("timestamp_ntz"), F.col("hour"))
    learnt = counts.where(F.col(zone).isNotNull() & (hours >= 0) & (hours < weeks * WEEK)).select(zone, F.pmod(hours, F.lit(WEEK)).cast("int").alias("hour_of_week"), "trips")
    own = learnt.groupBy(zone, "hour_of_week").agg(F.sum("trips").alias("own"))
    pattern = own.groupBy("hour_of_week").agg(F.sum("own").alias("everyone"))
    total = pattern.agg(F.sum("everyone")).first()[0] or 1
    slots = counts.sparkSession.range(WEEK).select(F.col("id").cast("int").alias("hour_of_week"))
    shares = slots.join(pattern, "hour_of_week", "left").select("hour_of_week", (F.coalesce("everyone", F.lit(0)) / total).alias("share"))
    zones = own.groupBy(zone).agg(F.sum("own").alias("all"))
    spread = zones.withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1)))).join(F.broadcast(shares), "hour_of_week").join(own, [zone, "hour_of_week"], "left")
    share = (F.coalesce("own", F.lit(0)) + PRIOR * F.col("share")) / (F.col("all") + PRIOR)
    return spread.select(zone, "hour_of_week", (F.col("all") / weeks * share).alias("forecast"))


def compare_demand(model: DataFrame, counts: DataFrame, zone: str, week: dt.datetime) -> DataFrame:
    """(zone, hour, trips, forecast, week_before) for every hour of the ``week`` that begins then."""
    begin = F.lit(week).cast("timestamp_ntz")
    hours = model.select(zone, F.timestamp_add("HOUR", F.col("hour_of_week"), begin).alias("hour"), "forecast")
    earlier = counts.select(zone, F.timestamp_add("HOUR", F.lit(WEEK), F.col("hour")).alias("hour"), F.col("trips").alias("week_before"))
    joined = hours.join(counts, [zone, "hour"], "left").join(earlier, [zone, "hour"], "left")
    return joined.select(zone, "hour", F.coalesce("trips", F.lit(0)).alias("trips"), "forecast", F.coalesce("week_before", F.lit(0)).alias("week_before"))


def forecast_error(compared: DataFrame) -> tuple[float, float]:
    """Mean squared difference of the trips from the forecast, and from the same hour one week before."""
    error = lambda c: F.avg(F.pow(F.col("trips") - F.col(c), 2))
    return tuple(compared.agg(error("forecast"), error("week_before")).first())
