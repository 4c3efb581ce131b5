"""Taxi trips enriched with calendar parts, public holidays and daily weather.

Holidays and daily weather are per-day dimensions: their size grows with the
number of days covered, not with the trip volume, so they are broadcast after
their row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.datetimes import date_part_features

# Inclusive latitude / longitude box of the readings kept for enrichment.
DEFAULT_BOX = (40.53, 40.88, -74.09, -73.72)

HOLIDAY_COLUMNS = ["countryRegionCode", "holidayName", "normalizeHolidayName", "isPaidTimeOff"]

TRIP_COLUMNS_DROPPED = [
    "lpepDropoffDatetime", "puLocationId", "doLocationId", "rateCodeID", "storeAndFwdFlag",
    "paymentType", "fareAmount", "extra", "mtaTax", "improvementSurcharge", "tollsAmount",
    "ehailFee", "tripType",
]


def trip_date_parts(trips: DataFrame, ts: str = "lpepPickupDatetime", country_code: str = "US") -> DataFrame:
    return date_part_features(trips, ts, country_code)


def enrich_holidays(trips_with_parts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join on (calendar date, country code); two holidays on a day give two rows."""
    h = holidays.select(
        F.to_date("date").alias("__hdate"),
        *[F.col(c) for c in HOLIDAY_COLUMNS],
    )
    cond = (trips_with_parts["date"] == h["__hdate"]) & (
        trips_with_parts["country_code"] == h["countryRegionCode"]
    )
    return trips_with_parts.join(h, cond, "left").select(*trips_with_parts.columns, *HOLIDAY_COLUMNS)


def weather_in_box(weather: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """Readings inside an inclusive box that have a temperature; date added."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    kept = weather.where(
        F.col("latitude").between(lat_lo, lat_hi)
        & F.col("longitude").between(lon_lo, lon_hi)
        & F.col("temperature").isNotNull()
    )
    keep = [c for c in weather.columns if c not in ("usaf", "wban", "latitude", "longitude", "datetime")]
    return kept.select(
        F.col("datetime").alias("datetime_full"), *keep, F.to_date("datetime").alias("date")
    )


def daily_weather_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy("date").agg(
        F.avg("snowDepth").alias("avg_snowDepth"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("precipTime").alias("max_precipTime"),
        F.max("precipDepth").alias("max_precipDepth"),
    )


def enrich_trips(
    trips: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    min_tip: float = 0.0,
    min_total: float = 0.0,
    box=DEFAULT_BOX,
) -> DataFrame:
    """Trips with calendar parts, holidays and daily weather; tip and total above bounds."""
    with_holidays = enrich_holidays(trip_date_parts(trips), holidays)
    slim = with_holidays.drop(*TRIP_COLUMNS_DROPPED)
    # Trip filters do not depend on the joined columns, so Catalyst pushes
    # them below both joins and into the scan.
    daily = daily_weather_stats(weather_in_box(weather, box))
    joined = slim.join(daily, "date", "left")
    cols = slim.columns + [c for c in daily.columns if c != "date"]
    return joined.where((F.col("tipAmount") > min_tip) & (F.col("totalAmount") > min_total)).select(*cols)


def peak_trips_under_way(
    trips: DataFrame, zone: str = "puLocationId", start: str = "lpepPickupDatetime", end: str = "lpepDropoffDatetime"
) -> DataFrame:
    """The most trips under way at once per ``zone``, and the first instant at which they were.

    A trip counts from its start until just before its end; those that don't end later than they start
    are ignored, and equal rows are one trip. The running number is summed hour by hour, on top of
    the total of the hours before, so that a busy zone spreads over many tasks.
    """
    lasting = trips.where(F.col(end) > F.col(start)).distinct()
    changes = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    instants = lasting.select(zone, F.inline(changes)).groupBy(zone, "at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("hour", F.date_trunc("hour", "at"))
    earlier = Window.partitionBy(zone).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy(zone, "hour").agg(F.sum("change").alias("change"))
    hours = hours.select(F.col(zone).alias("__zone"), F.col("hour").alias("__hour"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy(zone, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.join(hours, F.col(zone).eqNullSafe(F.col("__zone")) & (F.col("hour") == F.col("__hour")))
    running = running.select(zone, "at", (F.col("before") + F.sum("change").over(so_far)).alias("under_way"))
    firsts = running.groupBy(zone, "under_way").agg(F.min("at").alias("at"))
    return firsts.groupBy(zone).agg(F.max("under_way").alias("peak_trips"), F.max_by("at", "under_way").alias("peak_at"))


def trip_weather_as_of(trips: DataFrame, readings: DataFrame, keep: list[str], at: str = "lpepPickupDatetime", spread: int = 16) -> DataFrame:
    """Each trip's columns ``keep`` with the latest reading at or before ``at``: its time and mean temperature.

    ``readings`` are as in :func:`weather_in_box`. Trips meet the readings of their own day in one of ``spread``
    groups, each with a copy of these; where the day had none before the trip, the last of an earlier day counts.
    """
    known = readings.groupBy(F.col("datetime_full").alias("time")).agg(F.avg("temperature").alias("temperature"))
    known = known.select(F.to_date("time").alias("day"), F.struct("time", "temperature").alias("reading")).where("day is not null")
    # one row per day on either side, so this ordering is small whatever the number of trips
    days = known.groupBy("day").agg(F.max("reading").alias("reading")).unionByName(trips.select(F.to_date(at).alias("day")).distinct(), allowMissingColumns=True)
    days = days.groupBy("day").agg(F.max("reading").alias("reading"))
    earlier = F.last("reading", ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("day", earlier.alias("carried"))

    group = F.pmod(F.xxhash64(*keep), F.lit(spread)).cast("int")
    asked = trips.select(F.to_date(at).alias("day"), group.alias("part"), F.col(at).alias("time"), F.struct(*keep).alias("trip"))
    copies = known.select("day", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"), F.col("reading.time").alias("time"), "reading")
    merged = copies.unionByName(asked, allowMissingColumns=True)
    order = Window.partitionBy("day", "part").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = merged.withColumn("reading", F.last("reading", ignorenulls=True).over(order)).where("trip is not null")
    found = F.coalesce("reading", "carried")
    return latest.join(days, "day", "left").select("trip.*", found["time"].alias("reading_time"), found["temperature"].alias("temperature"))
