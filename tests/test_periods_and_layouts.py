"""Validity joins, table differences, sliced joins, summaries, archives, bucketed tables and event streams, on rows made up for these tests."""

import datetime as dt
import itertools
import random
import uuid

import pytest
from oracle import compare, duck
from pyspark.sql import functions as F

from tablecraft.operators import active_users, expertise, revenue
from tablecraft.operators.changes import table_changes
from tablecraft.operators.ranges import join_valid_at
from tablecraft.operators.sliced_join import join_in_slices, slice_count
from tablecraft.plans import customers, forum, trips, warehouse
from tablecraft.session import scratch_dir
from tablecraft.sinks import archive, tables
from tablecraft.streaming import events

DAY = dt.date(2025, 1, 1)


@pytest.mark.parametrize("name, job", [
    ("WEATHER_BOX_SEARCH_SQL", trips.weather_box_search), ("POST_AUTHORS_SQL", forum.post_authors), ("SUGGEST_ANSWERERS_SQL", forum.suggest_answerers),
    ("REVENUE_SUBTOTALS_SQL", warehouse.revenue_subtotals), ("REVENUE_BY_PRIORITY_SQL", warehouse.revenue_by_priority),
])
def test_jobs_equal_their_sql(spark, data_dir, name, job):
    sql = next(getattr(m, name) for m in (trips, forum, warehouse) if hasattr(m, name))
    same, difference = compare(job(spark, data_dir), sql, data_dir)
    assert same, difference


def test_prices_are_those_valid_on_the_day(spark):
    rng = random.Random(1)
    day = lambda n: DAY + dt.timedelta(days=n)
    versions, orders = [], [(i, rng.choice("abcz") if i % 9 else None, day(rng.randint(-40, 90)) if i % 7 else None) for i in range(400)]
    for key in "abc":  # versions that touch, with gaps, the last open for one key
        borders = sorted(rng.sample(range(-60, 100), 12))
        versions += [(key, str(a), day(a), day(b)) for a, b in itertools.pairwise(borders) if a % 3]
    versions.append(("a", "open", day(101), None))
    versions.append(("c", "always", day(-500), day(-100)))
    orders += [(900, "a", day(101)), (901, "a", day(4000)), (900, "a", day(101))]
    expected = []
    for n, key, at in orders:
        found = [v[1] for v in versions if at and key == v[0] and v[2] <= at and (v[3] is None or at < v[3])]
        expected += [(n, key, at, price) for price in found or [None]]
    left, right = spark.createDataFrame(orders, "n int, k string, d date"), spark.createDataFrame(versions, "k string, price string, valid_from date, valid_to date")
    for width in (1, 7, 400):
        joined = join_valid_at(left, right, ["k"], "d", slice_days=width).select("n", "k", "d", "price")
        assert sorted(map(str, map(tuple, joined.collect()))) == sorted(map(str, expected))
    assert join_valid_at(left.where("false"), right, ["k"], "d").count() == 0


def test_changes_count_repeated_and_null_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a string, b int")
    before, after = frame([("x", 1), ("x", 1), ("x", 1), (None, None), ("gone", 2)]), frame([("x", 1), (None, None), (None, None), ("new", 2)])
    changes = lambda a, b: {tuple(r) for r in table_changes(a, b).collect()}
    assert changes(before, after) == {("x", 1, 1, 2, 0), (None, None, 1, 0, 1), ("gone", 2, 0, 1, 0), ("new", 2, 0, 0, 1)}
    assert changes(after, before) == {(a, b, kept, added, removed) for a, b, kept, removed, added in changes(before, after)}


def test_slices_bound_what_is_broadcast(spark):
    users = spark.range(500).select(F.col("id").alias("user"), F.concat(F.lit("u"), "id").alias("name"))
    posts = spark.range(2000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 700).cast("int").alias("owner"))
    n = slice_count(users, "user", 60)
    assert users.groupBy(F.pmod(F.xxhash64("user"), F.lit(n))).count().agg(F.max("count")).first()[0] <= 60 and n >= 9
    sliced, plain = (join_in_slices(posts, users, "owner", "user", size) for size in (60, 10_000))
    assert sliced.count() == 2000 and sliced.exceptAll(plain).count() == 0
    assert plain.where("name is null").count() == posts.where("owner is null or owner >= 500").count()
    with pytest.raises(ValueError):
        slice_count(users.union(users), "user", 1)


def test_summaries_estimate_active_customers(spark, data_dir):
    exact = dict(duck(data_dir).execute(customers.ACTIVE_CUSTOMERS_BY_MONTH_SQL).fetchall())
    found = {r["month"]: r["customers"] for r in customers.active_customers_by_month(spark, data_dir).collect()}
    assert found.keys() == exact.keys() and all(abs(n - exact[m]) <= max(2, 0.05 * exact[m]) for m, n in found.items())


def test_summaries_may_be_added_again(spark):
    path = scratch_dir(spark, "summaries")
    rows = spark.createDataFrame([(dt.date(2024, 1, 31), "a"), (dt.date(2024, 1, 31), "b"), (dt.date(2024, 4, 1), "a"), (None, "c")], "day date, who string")
    for part in (rows, rows.where("day > '2024-02-01'")):
        active_users.summarize_days(part, "day", "who", path)
    months = {r["month"].month: r["customers"] for r in active_users.active_by_month(spark, path, months=2).collect()}
    assert months == {1: 2, 2: 2, 3: 0, 4: 1}
    assert active_users.distinct_users(spark.read.parquet(path), "2024-01-31", "2024-04-01") == 2


def test_archive_searches_open_few_files_and_miss_nothing(spark):
    rows = spark.range(20_000).select(
        (F.pmod(F.hash("id"), F.lit(1000)) / 10).alias("x"), (F.pmod(F.hash(F.col("id") + 7), F.lit(1000)) / 10).alias("y"),
        F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit(dt.datetime(2024, 1, 1))).cast("timestamp_ntz").alias("t"), "id",
    ).union(spark.createDataFrame([(None, 1.0, None, -1)], "x double, y double, t timestamp_ntz, id long"))
    path = scratch_dir(spark, "archive")
    archive.write_archive(rows, path, ["x", "y", "t"], 64)
    assert spark.read.parquet(f"{path}/rows").exceptAll(rows).count() == 0 and spark.read.parquet(f"{path}/rows").count() == 20_001
    period = (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 8))
    searches = [({"x": (10, 20)}, None, "x between 10 and 20"), ({}, {"t": period}, "t >= '2024-01-05' and t < '2024-01-08'"), ({"x": (10, 20), "y": (50.0, 60)}, {"t": period}, "x between 10 and 20 and y between 50 and 60 and t >= '2024-01-05' and t < '2024-01-08'")]
    for (within, before, plain), most in zip(searches, (0.6, 0.6, 0.2)):
        found = archive.search_archive(spark, path, within, before)
        assert found.count() == rows.where(plain).count() > 0 and found.exceptAll(rows.where(plain)).count() == 0
        assert len(archive.files_for(spark, path, within, before)) <= most * 64
    assert archive.search_archive(spark, path, {}).count() == 20_001
    assert archive.search_archive(spark, path, {"x": (1000, 2000)}).count() == 0


def test_bucketed_tables_join_without_a_shuffle(spark, data_dir):
    run = uuid.uuid4().hex[:8]
    orders, lines = (tables.save_bucketed_table(spark.read.parquet(f"{data_dir}/{t}.parquet"), f"{t}_{run}", key, 4) for t, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey")))
    joined = lines.join(orders.hint("merge"), F.col("l_orderkey") == F.col("o_orderkey"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    totals = revenue.revenue_by_priority(orders, lines)._jdf.queryExecution().executedPlan().toString()
    assert totals.count("Exchange hashpartitioning") == 1  # of the sums per priority and year
    for table in ("orders", "lineitem"):
        spark.sql(f"DROP TABLE {table}_{run}")


def _event_stream(spark, folder):
    return spark.readStream.schema("ts timestamp_ntz, user_id long, event_type string").option("maxFilesPerTrigger", 1).parquet(folder)


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, "ts timestamp_ntz, user_id long, event_type string").coalesce(1).write.mode("append").parquet(folder)


def test_late_events_are_counted_and_kept_apart(spark):
    at = lambda h, m, us=0: dt.datetime(2024, 1, 1, h, m, 0, us)
    folder, table, marks = (scratch_dir(spark, n) for n in ("arrivals", "windows", "marks"))
    files = [
        [(at(12, 0), 1, "a"), (at(9, 0), 1, "a"), (None, 1, "a")],  # nothing is late before the first file is over
        [(at(10, 59, 999), 2, "a"), (at(10, 50), 2, None), (at(11, 0), 2, "a"), (at(11, 9), 2, "a")],
        [(at(10, 49), 3, "a"), (at(12, 0), 3, "a"), (at(12, 0), 3, "a")],
    ]
    for rows in files:  # a restart after each file
        _arrive(spark, folder, rows)
        events.count_event_windows(_event_stream(spark, folder), table, marks).awaitTermination()
    found = {tuple(r) for r in events.read_event_windows(spark, table).collect()}
    assert found == {(at(12, 0), "a", 3, 0), (at(9, 0), "a", 1, 0), (at(10, 50), "a", 0, 1), (at(10, 50), None, 0, 1), (at(11, 0), "a", 2, 0), (at(10, 40), "a", 0, 1)}
    assert {tuple(r)[:3] for r in spark.read.parquet(f"{table}/late").collect()} == {files[1][0], files[1][1], files[2][0]}


def test_visits_span_files_and_late_events_join_them(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 22) + dt.timedelta(seconds=s)
    folder, table, marks = (scratch_dir(spark, n) for n in ("arrivals", "visits", "marks"))
    for seconds in ([0, 0, 3600], [7200.000001, 50_000, 10_800], [7200]):  # the last one closes the gap
        _arrive(spark, folder, [(at(s), 1, "a") for s in seconds] + [(None, 1, "a"), (at(0), None, "a"), (at(seconds[0]), 2, "a")])
        events.follow_visits(_event_stream(spark, folder), table, marks, pause=3600).awaitTermination()
        if seconds[0] == 7200.000001:
            assert events.read_visits(spark, table, 3600).where("user_id = 1").count() == 3
    found = {tuple(r) for r in events.read_visits(spark, table, 3600).collect()}
    assert found == {(1, at(0), at(10_800), 10_800.0, 6), (1, at(50_000), at(50_000), 0.0, 1), (2, at(0), at(0), 0.0, 1), (2, at(7200), at(7200.000001), 0.000001, 2)}


def test_long_visit_parts_hold_shorter_ones(spark):
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    parts = spark.createDataFrame([(1, at(0), at(100), 5), (1, at(10), at(12), 2), (1, at(105), at(105), 1), (1, at(116), at(116), 1)], "u int, started_at timestamp_ntz, ended_at timestamp_ntz, events long")
    assert {tuple(r) for r in events.merge_visits(parts, ["u"], 10).collect()} == {(1, at(0), at(105), 8), (1, at(116), at(116), 1)}


def test_authority_equals_plain_rounds(spark):
    rng = random.Random(8)
    posts = [(i, 1, None, rng.choice([None, *range(6)])) for i in range(30)] + [(100 + i, 2, rng.randrange(35), rng.choice([None, *range(9)])) for i in range(90)]
    asker = {i: who for i, kind, _, who in posts if kind == 1}
    links = [(asker[parent], who) for _, kind, parent, who in posts if kind == 2 and None not in (asker.get(parent), who) and asker[parent] != who]
    users = {u for link in links for u in link}
    now = dict.fromkeys(users, 1 / len(users))
    for _ in range(5):
        new = dict.fromkeys(users, 0.15 / len(users))
        for u in users:
            to = [b for a, b in links if a == u] or list(users)
            for b in to:
                new[b] += 0.85 * now[u] / len(to)
        now = new
    frame = spark.createDataFrame(posts, "Id long, PostTypeId int, ParentId long, OwnerUserId long")
    found = dict(map(tuple, expertise.authority(frame, rounds=5).collect()))
    assert found == pytest.approx(now) and sum(found.values()) == pytest.approx(1)
    assert expertise.authority(frame.where("false")).count() == 0


def test_demand_forecast_keeps_its_laws(spark, data_dir):
    path = scratch_dir(spark, "demand")
    found = trips.trip_demand_forecast(spark, data_dir, path)
    rows = spark.read.parquet(f"{data_dir}/trips.parquet").distinct()
    learnt = rows.where("lpepPickupDatetime >= '2024-01-01' and lpepPickupDatetime < '2024-03-25'")
    zones, mean = learnt.select("puLocationId").distinct().count(), learnt.count() / 12
    total = found.agg(F.count("*").alias("n"), F.sum("forecast").alias("f"), F.min("forecast").alias("least"), F.sum("trips").alias("t")).first()
    known = rows.where("lpepPickupDatetime >= '2024-03-25' and lpepPickupDatetime < '2024-04-01'").join(learnt.select("puLocationId").distinct(), "puLocationId")
    assert total["n"] == zones * 168 and total["f"] == pytest.approx(mean) and total["least"] >= 0 and total["t"] == known.count()
    errors = spark.read.json(f"{path}/errors").first()
    assert errors["forecast_error"] < errors["week_before_error"]


def test_only_likely_answerers_meet_the_sets_of_tags(spark):
    rng = random.Random(3)
    known = {(u, t): max(1, 300 // (u + 1) + rng.randint(-1, 1)) for u in range(400) for t in "abcdef" if rng.random() < 0.6}
    known |= {(u, "rare"): 1 for u in (390, 395)}
    sets = [list(c) for n in (1, 2, 3) for c in itertools.combinations(["a", "b", "c", "d", "e", "f", "rare"], n)]
    standing = spark.createDataFrame([(u, t, s) for (u, t), s in known.items()], "user_id int, tag string, standing long")
    found = {}
    for tags, user in expertise.contenders(spark.createDataFrame([(s,) for s in sets], "tags array<string>"), standing, 4).collect():
        found.setdefault(tuple(tags), set()).add(user)
    for tags in map(tuple, sets):
        scores = {u: sum(known.get((u, t), 0) for t in tags) for u in range(400)}
        best = sorted((u for u in scores if scores[u]), key=lambda u: (-scores[u], u))[:4]
        assert set(best) <= found[tags] and len(found[tags]) < 60


def test_users_just_below_the_bar_in_every_tag_are_no_contenders(spark):
    standing = spark.createDataFrame([(1, "a", 4), (1, "b", 4), (2, "a", 2), (2, "b", 1), (3, "b", 4), (3, "a", 4)], "user_id long, tag string, standing long")
    sets = spark.createDataFrame([(["a", "b"],), (["b", "none"],)], "tags array<string>")
    found = {(*r["tags"], r["user_id"]) for r in expertise.contenders(sets, standing, 1).collect()}
    assert found == {("a", "b", 1), ("a", "b", 3), ("b", "none", 1), ("b", "none", 3)}


def test_answerers_of_odd_posts(spark):
    posts = spark.createDataFrame([
        (1, 1, 11, None, 5, "<a><a><b>"), (11, 2, None, 1, 7, None), (11, 2, None, 1, 7, None), (12, 2, None, 1, None, None),
        (2, 1, 12, None, 5, "<a>"), (3, 1, None, None, 7, "<a><b>"), (4, 1, None, None, None, "<b><b>"), (5, 1, None, None, 5, None), (6, 1, None, None, 5, "<c>"),
    ], "Id long, PostTypeId int, AcceptedAnswerId long, ParentId long, OwnerUserId long, Tags string").withColumn("ClosedDate", F.lit(None).cast("timestamp"))
    users = spark.createDataFrame([(7,), (7,), (5,)], "Id long")
    found = expertise.suggest_answerers(posts, users).collect()
    assert sorted(map(tuple, found)) == [(2, 1, 7, 2), (4, 1, 7, 2)]
