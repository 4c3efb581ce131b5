"""Trip jobs bound to the ``trips``, ``holidays`` and ``weather`` tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tablecraft.operators import datetimes, demand, regression, stats, trips
from tablecraft.operators.upkeep import clean_column_names as _clean
from tablecraft.session import read_table, scratch_dir
from tablecraft.sinks.archive import search_archive, write_archive

log = logging.getLogger(__name__)

TRIP_COLUMNS = [
    "vendorID", "lpepPickupDatetime", "lpepDropoffDatetime", "passengerCount", "tripDistance",
    "puLocationId", "doLocationId", "rateCodeID", "storeAndFwdFlag", "paymentType", "fareAmount",
    "extra", "mtaTax", "improvementSurcharge", "tipAmount", "tollsAmount", "ehailFee", "totalAmount",
    "tripType",
]
NUMERIC_TRIP_COLUMNS = [
    "vendorID", "passengerCount", "tripDistance", "rateCodeID", "paymentType", "fareAmount", "extra",
    "mtaTax", "improvementSurcharge", "tipAmount", "tollsAmount", "ehailFee", "totalAmount", "tripType",
]


def _t(spark, base, name):
    return read_table(spark, base, name)


def date_part_features(spark: SparkSession, base: str) -> DataFrame:
    return trips.trip_date_parts(_t(spark, base, "trips"))


_PARTS_SQL = """
SELECT *, CAST(lpepPickupDatetime AS DATE) AS date, CAST(month(lpepPickupDatetime) AS INTEGER) AS month_num,
       CAST(day(lpepPickupDatetime) AS INTEGER) AS day_of_month,
       CAST(dayofweek(lpepPickupDatetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(lpepPickupDatetime) AS INTEGER) AS hour_of_day, 'US' AS country_code
FROM trips
"""
DATE_PART_FEATURES_SQL = _PARTS_SQL


def enrich_holidays(spark: SparkSession, base: str) -> DataFrame:
    return trips.enrich_holidays(trips.trip_date_parts(_t(spark, base, "trips")), _t(spark, base, "holidays"))


ENRICH_HOLIDAYS_SQL = f"""
SELECT t.*, h.countryRegionCode, h.holidayName, h.normalizeHolidayName, h.isPaidTimeOff
FROM ({_PARTS_SQL}) t LEFT JOIN holidays h
  ON CAST(h.date AS DATE) = t.date AND h.countryRegionCode = t.country_code
"""


def weather_in_box(spark: SparkSession, base: str) -> DataFrame:
    return trips.weather_in_box(_t(spark, base, "weather"))


WEATHER_IN_BOX_SQL = """
SELECT datetime AS datetime_full, elevation, windAngle, windSpeed, temperature, seaLvlPressure,
       precipTime, precipDepth, snowDepth, countryOrRegion, CAST(datetime AS DATE) AS date
FROM weather
WHERE latitude BETWEEN 40.53 AND 40.88 AND longitude BETWEEN -74.09 AND -73.72 AND temperature IS NOT NULL
"""


def daily_weather_stats(spark: SparkSession, base: str) -> DataFrame:
    return trips.daily_weather_stats(trips.weather_in_box(_t(spark, base, "weather")))


DAILY_WEATHER_STATS_SQL = f"""
SELECT date, avg(snowDepth) AS avg_snowDepth, avg(temperature) AS avg_temperature,
       max(precipTime) AS max_precipTime, max(precipDepth) AS max_precipDepth
FROM ({WEATHER_IN_BOX_SQL}) w GROUP BY date
"""


def _enriched(spark, base):
    return trips.enrich_trips(_t(spark, base, "trips"), _t(spark, base, "holidays"), _t(spark, base, "weather"))


def enrich_trips(spark: SparkSession, base: str) -> DataFrame:
    """Whole job: enrich, save as a managed table, log per-column summary statistics."""
    from tablecraft.sinks.tables import save_managed_table

    import uuid

    enriched = _enriched(spark, base)
    # A fresh name per run: the catalogue may not know a table whose folder a
    # previous session left in the warehouse.
    table = save_managed_table(enriched, f"enriched_trips_{uuid.uuid4().hex[:8]}")
    summary = stats.describe_columns(table).collect()
    log.info("enriched trips summary: %s", [r.asDict() for r in summary])
    return table


ENRICH_TRIPS_SQL = f"""
SELECT e.vendorID, e.lpepPickupDatetime, e.passengerCount, e.tripDistance, e.tipAmount, e.totalAmount,
       e.date, e.month_num, e.day_of_month, e.day_of_week, e.hour_of_day, e.country_code,
       e.countryRegionCode, e.holidayName, e.normalizeHolidayName, e.isPaidTimeOff,
       d.avg_snowDepth, d.avg_temperature, d.max_precipTime, d.max_precipDepth
FROM ({ENRICH_HOLIDAYS_SQL}) e LEFT JOIN ({DAILY_WEATHER_STATS_SQL}) d ON e.date = d.date
WHERE e.tipAmount > 0 AND e.totalAmount > 0
"""


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    return stats.describe_columns(_t(spark, base, "trips"))


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM trips"
    for c in NUMERIC_TRIP_COLUMNS
)


def convert_time_zones(spark: SparkSession, base: str) -> DataFrame:
    return datetimes.convert_time_zones(
        _t(spark, base, "trips"), "lpepPickupDatetime", ["vendorID", "lpepPickupDatetime"]
    )


def clean_column_names(spark: SparkSession, base: str) -> DataFrame:
    return _clean(_t(spark, base, "trips"))


CLEAN_COLUMN_NAMES_SQL = "SELECT " + ", ".join(f"{c} AS {c.lower()}" for c in TRIP_COLUMNS) + " FROM trips"


def boosted_tree_regression(spark: SparkSession, base: str) -> DataFrame:
    """Fit, save (replacing any earlier model), reload and predict every trip."""
    data = _t(spark, base, "trips")
    features = ["tripDistance", "fareAmount", "passengerCount"]
    keep = ["vendorID", "lpepPickupDatetime", "tipAmount"]
    path = scratch_dir(spark, "gbt-model")
    regression.boosted_tree_regression(data, features, "tipAmount", keep, model_path=path)
    return regression.load_and_predict(path, data, features, keep)


def peak_trips_under_way(spark: SparkSession, base: str) -> DataFrame:
    return trips.peak_trips_under_way(_t(spark, base, "trips"))


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips WHERE lpepDropoffDatetime > lpepPickupDatetime),
e AS (SELECT puLocationId, lpepPickupDatetime AS moment, 1 AS change FROM t
      UNION ALL SELECT puLocationId, lpepDropoffDatetime, -1 FROM t),
r AS (SELECT puLocationId, moment, sum(change) OVER (PARTITION BY puLocationId ORDER BY moment) AS n FROM e)
SELECT puLocationId, CAST(n AS BIGINT) AS peak_trips, min(moment) AS peak_at FROM r
GROUP BY puLocationId, n QUALIFY row_number() OVER (PARTITION BY puLocationId ORDER BY n DESC) = 1
"""


def trip_weather_as_of(spark: SparkSession, base: str) -> DataFrame:
    readings = trips.weather_in_box(_t(spark, base, "weather"))
    return trips.trip_weather_as_of(
        _t(spark, base, "trips"), readings, ["vendorID", "lpepPickupDatetime", "puLocationId", "totalAmount"]
    )


TRIP_WEATHER_AS_OF_SQL = f"""
WITH r AS (SELECT datetime_full AS reading_time, avg(temperature) AS temperature FROM ({WEATHER_IN_BOX_SQL}) w GROUP BY 1)
SELECT t.vendorID, t.lpepPickupDatetime, t.puLocationId, t.totalAmount, r.reading_time, r.temperature
FROM trips t ASOF LEFT JOIN r ON t.lpepPickupDatetime >= r.reading_time
"""


def weather_box_search(
    spark: SparkSession, base: str, latitude: tuple | None = (40.53, 40.88), longitude: tuple | None = (-74.09, -73.72),
    period: tuple | None = (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)), files: int = 64,
) -> DataFrame:
    """Readings of an area and a period (its end excluded), from an archive that both narrow; None limits nothing."""
    archive = scratch_dir(spark, "weather-archive")
    write_archive(read_table(spark, base, "weather"), archive, ["latitude", "longitude", "datetime"], files)
    area = {c: r for c, r in (("latitude", latitude), ("longitude", longitude)) if r}
    found = search_archive(spark, archive, area, {"datetime": period} if period else None)
    return found.select("usaf", "wban", "datetime", "latitude", "longitude", "temperature")


WEATHER_BOX_SEARCH_SQL = """
SELECT usaf, wban, datetime, latitude, longitude, temperature FROM weather
WHERE latitude BETWEEN 40.53 AND 40.88 AND longitude BETWEEN -74.09 AND -73.72 AND datetime >= '2024-02-01' AND datetime < '2024-03-01'
"""


def trip_demand_forecast(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Trips per pick-up zone and hour of the last week of March 2024, forecast from the twelve weeks before.

    The fitted model and the errors of the forecast and of repeating the week before are saved at ``model_path``, by
    default in a new folder below the checkpoint folder.
    """
    path, week = model_path or scratch_dir(spark, "trip-demand"), dt.datetime(2024, 3, 25)
    counts = demand.hourly_counts(read_table(spark, base, "trips"), "puLocationId", "lpepPickupDatetime").persist()
    demand.fit_demand(counts, "puLocationId", week - dt.timedelta(weeks=12), 12).write.parquet(f"{path}/model")
    compared = demand.compare_demand(spark.read.parquet(f"{path}/model"), counts, "puLocationId", week)
    compared.write.parquet(f"{path}/week")
    counts.unpersist()
    compared = spark.read.parquet(f"{path}/week")
    errors = demand.forecast_error(compared)
    spark.createDataFrame([errors], "forecast_error double, week_before_error double").write.json(f"{path}/errors")
    log.info("squared error of the forecast %s, of the week before %s", *errors)
    return compared.select("puLocationId", "hour", "trips", "forecast")
