"""Snapshot histories, quality rules, medians, as-of joins, outages and repurchase chances, on rows made up for these tests."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import history, repurchase, rules, skew, stats, text, trips
from tablecraft.session import scratch_dir, session_settings
from tablecraft.sinks import writers
from tablecraft.streaming.files import read_stream_table


def day(n):
    return dt.date(2025, 1, n)


def test_history_of_snapshots(spark):
    snapshot = lambda *rows: spark.createDataFrame(rows, "id int, name string")
    kept = history.empty_history(snapshot((1, "a")))
    loads = [(1, [(1, "a"), (2, None), (3, "x")]), (2, [(1, "wrong")]), (2, [(1, "b"), (2, None), (2, None)]), (3, [(1, "a"), (2, None), (3, "x")])]
    for n, rows in loads:
        kept = history.merge_snapshot(kept, snapshot(*rows), day(n), ["id"]).checkpoint()
    expected = {
        (1, "a", day(1), day(2), False), (1, "b", day(2), day(3), False), (1, "a", day(3), None, True),
        (2, None, day(1), None, True), (3, "x", day(1), day(2), False), (3, "x", day(3), None, True),
    }
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    with pytest.raises(ValueError):
        history.merge_snapshot(kept, snapshot((1, "a")), day(2), ["id"])


def test_quality_report_counts_each_rule(spark):
    rows = spark.createDataFrame([("1", "5"), ("1", "x"), (None, None), (None, "7"), ("2", "5")], "id string, n string")
    report = rules.quality_report(rows, unique=["id"], filled=["id", "n"], valid={"n": "int"}, known={"n": spark.createDataFrame([("5",)], "n string")})
    assert {(r["rule"], r["column_name"]): (r["failed"], r["passed"]) for r in report.collect()} == {
        ("unique", "id"): (1, False), ("filled", "id"): (2, False), ("filled", "n"): (1, False), ("valid", "n"): (1, False), ("known", "n"): (2, False),
    }
    assert rules.quality_report(rows.where("false"), unique=["id"], filled=["n"]).where("passed").count() == 2


def test_grouped_median_equals_the_engines(spark):
    rows = spark.range(3000).selectExpr("id % 7 AS k", "double(pmod(hash(id), 1000)) / 8 - 40 AS v").union(spark.createDataFrame([(9, None), (10, -2.5)], "k bigint, v double"))
    expected = {r["k"]: r["m"] for r in rows.groupBy("k").agg(F.median("v").alias("m")).where("m is not null").collect()}
    assert {r["k"]: r["median"] for r in stats.grouped_median(rows, ["k"], "v", bin_width=10).collect()} == expected


def test_weather_is_never_later_than_the_trip(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    readings = spark.createDataFrame([(at(2, 6), 1.0), (at(2, 6), 3.0), (at(2, 9), 8.0)], "datetime_full timestamp_ntz, temperature double")
    starts = [at(2, 5), at(2, 6), at(2, 8), at(2, 9), at(5, 1), at(5, 1), None]
    rides = spark.createDataFrame([(i // 6 * 6, t) for i, t in enumerate(starts)], "n int, lpepPickupDatetime timestamp_ntz")
    for spread in (1, 5):
        found = trips.trip_weather_as_of(rides, readings, ["n", "lpepPickupDatetime"], spread=spread).collect()
        assert sorted((str(r["lpepPickupDatetime"]), r["temperature"]) for r in found) == sorted(zip(map(str, starts), [None, 2.0, 2.0, 8.0, 8.0, 8.0, None]))


def test_trips_that_touch_do_not_overlap(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    rows = [("a", at(1, 1), at(1, 2)), ("a", at(1, 2), at(1, 3)), ("b", at(1, 23), at(3, 1)), ("b", at(2, 5), at(2, 6)), ("b", at(2, 5), at(2, 6)), ("c", at(1, 2), at(1, 2)), (None, at(1, 1), at(1, 2))]
    found = trips.peak_trips_under_way(spark.createDataFrame(rows, "puLocationId string, lpepPickupDatetime timestamp_ntz, lpepDropoffDatetime timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == {("a", 1, at(1, 1)), ("b", 2, at(2, 5)), (None, 1, at(1, 1))}


def test_chances_are_calibrated_and_ignore_later_purchases(spark, data_dir):
    purchases = spark.read.parquet(f"{data_dir}/purchases.parquet")
    score = lambda rows: repurchase.next_year_buyers(rows, dt.date(2024, 1, 1), dt.date(2025, 1, 1), scratch_dir(spark, "buyers"))
    scored, quality = score(purchases)
    past = scored.where("as_of = DATE'2024-01-01'").selectExpr("avg(probability) p", "avg(int(bought)) share", "avg(pow(probability - int(bought), 2)) error").first()
    assert abs(past["p"] - past["share"]) < 0.001 and past["error"] < past["share"] * (1 - past["share"]) and quality > 0.55
    earlier, _ = score(purchases.where("date_of_purchase < DATE'2025-02-01'"))
    chances = lambda df: df.select("as_of", "customer_id", "probability")
    assert chances(scored).exceptAll(chances(earlier)).count() == 0
    assert scored.groupBy(repurchase.FEATURES).agg(F.count_distinct("probability").alias("n")).where("n > 1").count() == 0


def test_full_salting_equals_the_plain_join_at_any_spread(spark):
    orders = spark.createDataFrame([("1", "p", "s", "d", "2"), ("1", "p", "s", "d", "2"), ("2", "p", "s", "d", "n/a"), ("3", "q", "s", "d", "1"), ("4", "z", "s", "d", "1"), ("5", None, "s", "d", "1")], "order_id string, product_id string, seller_id string, date string, num_pieces_sold string")
    products = spark.createDataFrame([("p", "3"), ("q", None), ("r", "1")], "product_id string, price string")
    for spread in (1, 40):
        assert {tuple(r) for r in skew.full_salting_revenue(orders, products, spread).collect()} == {("p", 3, 12.0), ("q", 1, None)}


def test_keywords_ignore_letter_case(spark):
    rows = [("a", "Tea tea pot"), ("a", "Tea tea pot"), ("b", "pot LID"), ("c", ""), ("d", None)]
    articles = spark.createDataFrame(rows, "title string, text string")
    found = text.article_keywords(articles, 1).collect()
    assert {(r["title"], r["word"]) for r in found} == {("a", "tea"), ("b", "lid")}
    assert text.article_keywords(articles.withColumn("text", F.lower("text")), 1).collect() == found


def test_keywords_split_each_text_once(spark):
    articles = spark.createDataFrame([("a", "tea pot"), ("b", "pot")], "title string, text string")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = text.article_keywords(articles)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate explode") == 1 and plan.count("ReusedExchange") == 1


def test_keywords_of_odd_articles(spark):
    rows = [("a", "x x y"), ("a", "x x y"), ("a", "Y z"), (None, "q"), (None, "q"), (None, None), ("e", ""), ("w", " \t\n")]
    found = text.article_keywords(spark.createDataFrame(rows, "title string, text string")).collect()
    # Six articles: two under one title, and three without words.
    once, twice, shared = (round(v, 6) for v in (math.log(6), 2 * math.log(6), math.log(3)))
    assert sorted(map(tuple, found), key=str) == sorted([("a", 1, "x", twice), ("a", 2, "y", shared), ("a", 1, "z", once), ("a", 2, "y", shared), (None, 1, "q", once)], key=str)


def test_append_keeps_what_is_there(spark):
    path = scratch_dir(spark, "appended")
    table = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k int, name string, v double")
    table.write.partitionBy("k").parquet(path)
    batch = spark.createDataFrame([(9.0, 2, "b"), (3.0, 3, "c")], "v double, k int, name string")
    writers.append_to_partitions(batch, path, ["k"])
    found = spark.read.parquet(path).select("k", "name", "v")
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1.0), (2, "b", 2.0), (2, "b", 9.0), (3, "c", 3.0)]
    with pytest.raises(ValueError):
        writers.append_to_partitions(batch.drop("v"), path, ["k"])


def test_products_are_copied_only_to_groups_that_hold_orders(spark):
    orders = spark.createDataFrame([(str(i), "p", "s", "d", "2") for i in range(5)], "order_id string, product_id string, seller_id string, date string, num_pieces_sold string")
    products = spark.createDataFrame([("p", "1.5"), ("unsold", "9")], "product_id string, price string")
    # No machine could hold that many copies of each product.
    assert [tuple(r) for r in skew.full_salting_revenue(orders, products, 10**12).collect()] == [("p", 5, 15.0)]
