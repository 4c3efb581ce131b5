"""Exact results of readers, catalogue tables and small jobs, on files and rows made up for these tests."""

import collections
import datetime as dt
import json
import math
import os
import uuid
import zipfile

import pytest
from oracle import duck
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.operators import datetimes, forum, regression, stats, text
from tablecraft.plans import articles
from tablecraft.plans import forum as forum_jobs
from tablecraft.session import local_path, scratch_dir
from tablecraft.sinks import tables, writers
from tablecraft.sources import commit_log, parquet_meta, partitions, workbooks
from tablecraft.streaming import files as streams

rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)


def folder(spark, contents):
    """A new folder with these files."""
    root = local_path(scratch_dir(spark, "values"))
    for name, content in contents.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as f:
            f.write(content.encode())
    return root


def table_name(label):
    return f"{label}_{uuid.uuid4().hex[:8]}"


# --- readers ----------------------------------------------------------------


def test_article_dump_lines(spark):
    dump = folder(spark, {"d.txt": "<page><title>A b</title><text>x, (Java) <b></text></page>\n<page><title></title><text></text></page>\n"})
    assert rows(text.parse_articles(text.read_text_lines(spark, dump))) == [("", ""), ("A b", "x, (Java) <b>")]


def test_partition_range_reads_only_its_folders(spark):
    day = lambda n: dt.date(2024, 2, n)
    path = scratch_dir(spark, "days")
    spark.createDataFrame([(day(n), n) for n in (1, 2, 2, 3)], "day date, n int").write.partitionBy("day").parquet(path)
    read = lambda *range_: partitions.read_partition_range(spark, path, "day", *range_)
    assert rows(read(day(2), day(3)).select("n")) == [(2,), (2,)] and rows(read(day(3)).select("n")) == [(3,)]
    assert len(read(day(1), day(3)).inputFiles()) >= 2 and "PartitionFilters: [isnotnull(day" in read(day(2))._jdf.queryExecution().executedPlan().toString()


def _workbook(path, sheets):
    main, rel, pkg = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships", "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">' + "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(1, len(sheets) + 1)) + "</Relationships>")
        for i, cells in enumerate(sheets.values(), 1):
            by_row = collections.defaultdict(str)
            for ref, value in cells.items():
                inline = isinstance(value, str)
                by_row[ref.strip("ABCDEFG")] += f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>' if inline else f'<c r="{ref}"><v>{value}</v></c>'
            z.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{main}"><sheetData>' + "".join(f'<row r="{n}">{c}</row>' for n, c in by_row.items()) + "</sheetData></worksheet>")


def test_workbook_rows_from_a_start_cell(spark):
    root = folder(spark, {"keep.txt": ""})
    _workbook(f"{root}/b.xlsx", {"notes": {"A1": "x"}, "data": {"A1": "junk", "B2": "name", "C2": "n", "B3": "é", "C3": 4, "C5": 7.5}})
    schema = T.StructType([T.StructField("n", T.DoubleType()), T.StructField("name", T.StringType())])
    assert rows(workbooks.read_workbooks(spark, root, "data", schema, "B2")) == [("b.xlsx", 3, 4.0, "é"), ("b.xlsx", 5, 7.5, None)]
    assert rows(workbooks.sheet_names(spark, root)) == [("b.xlsx", 0, "notes"), ("b.xlsx", 1, "data")]


def test_statistics_from_parquet_footers(spark):
    path = scratch_dir(spark, "footers")
    spark.createDataFrame([(9, "b"), (10, None), (None, "a")], "n int, s string").repartition(2).write.parquet(path)
    found = {r["column_name"]: r for r in parquet_meta.column_stats(parquet_meta.list_parquet_files(spark, {"t": path})).collect()}
    summary = {c: (r["num_values"], r["null_count"], r["min_value"], r["max_value"]) for c, r in found.items()}
    assert summary == {"n": (3, 1, "9", "10"), "s": (3, 1, "a", "b")} and found["n"]["compressed_bytes"] > 0


def test_actions_of_a_commit_log(spark):
    commits = [[{"protocol": {"minReaderVersion": 1}}, {"add": {"path": "a.parquet", "size": 7}}], [{"commitInfo": {"operation": "WRITE"}}, {"add": {"path": "b.parquet", "size": 8}}]]
    root = folder(spark, {f"{i:020}.json": "\n".join(map(json.dumps, actions)) for i, actions in enumerate(commits)})
    found = {(r["version"], r["action"], r["path"], r["size"]) for r in commit_log.read_actions(spark, root).collect()}
    assert found == {(0, "protocol", None, None), (0, "add", "a.parquet", 7), (1, "commitInfo", None, None), (1, "add", "b.parquet", 8)}


# --- tables -----------------------------------------------------------------

def test_partitioned_write_leaves_an_existing_target(spark):
    path, df = scratch_dir(spark, "once"), spark.createDataFrame([(1, 2, "x")], "y int, m int, v string")
    writers.write_parquet_partitioned(df, path, ["y", "m"])
    writers.write_parquet_partitioned(df.union(df), path, ["y", "m"])
    assert rows(spark.read.parquet(path)) == [("x", 1, 2)] and os.path.isdir(f"{local_path(path)}/y=1/m=2")


def test_partitions_are_found_again_and_files_loaded(spark):
    path, name = scratch_dir(spark, "external"), table_name("t")
    spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string").write.partitionBy("k").parquet(path)
    assert tables.create_external_table(spark, name, path, "v string, k int", partition_by=["k"]).count() == 0
    assert rows(tables.recover_partitions(spark, name)) == [("x", 1), ("y", 2)]
    more, other = scratch_dir(spark, "more"), table_name("u")
    spark.createDataFrame([(3, "z")], "k int, v string").write.parquet(more)
    spark.sql(f"CREATE TABLE {other} (v STRING, k INT) USING parquet")
    for _ in range(2):
        tables.load_files_into_table(spark, other, more)
    assert rows(spark.table(other)) == [("z", 3)] * 2
    for t in (name, other):
        spark.sql(f"DROP TABLE {t}")


def test_old_dates_come_back_unshifted(spark):
    path, setting = scratch_dir(spark, "old"), "spark.sql.parquet.datetimeRebaseModeInWrite"
    before, old = spark.conf.get(setting), (dt.date(1500, 2, 28), dt.datetime(1850, 1, 1, 0, 0, 1))
    writers.write_ancient_datetimes(spark.createDataFrame([old], "d date, t timestamp_ntz"), path)
    assert rows(writers.read_ancient_datetimes(spark, path)) == [old] and spark.conf.get(setting) == before


# --- small jobs -------------------------------------------------------------

def test_totals_over_a_range(spark):
    found = stats.map_reduce_totals(spark, 1000).first()
    waves = [math.cos(i) for i in range(1000)]
    assert found["total"] == pytest.approx(sum(waves)) and found["positives"] == sum(w > 0 for w in waves)
    assert tuple(stats.map_reduce_totals(spark, 0).first()) == (0.0, 0)


def test_histogram_counts_values_on_every_edge(spark):
    for low, high in ((0.1, 7.3), (-3.7, 11.9)):
        edges = [low + i * ((high - low) / 15) for i in range(15)]
        found = stats.histogram(spark.createDataFrame([(e,) for e in [*edges, high, None]], "v double"), "v").orderBy("bucket").collect()
        assert [r["count"] for r in found] == [1] * 14 + [2] and [r["lower"] for r in found] == edges


def test_local_times_across_summer_time(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 10, 7, 0))], "id int, t timestamp_ntz")
    found = rows(datetimes.convert_time_zones(df, "t", ["id"], ["UTC", "America/New_York", "Asia/Kolkata"]))
    at = lambda h, m=0: dt.datetime(2024, 3, 10, h, m)
    assert {(r[1], r[2], r[3]) for r in found} == {("UTC", at(7), 1710054000000), ("America/New_York", at(3), 1710054000000), ("Asia/Kolkata", at(12, 30), 1710054000000)}


def test_word_count_variants(spark):
    tokens = text.tokenize_words(spark.createDataFrame([("Tea  tea\tpot",), ("",), (None,)], "line string"))
    assert sorted(r["word"] for r in tokens.collect()) == ["", "", "Tea", "pot", "tea"]
    assert set(rows(text.word_count_variants(tokens))) == {
        ("raw", "", 2), ("raw", "Tea", 1), ("raw", "tea", 1), ("raw", "pot", 1), ("non_empty", "Tea", 1), ("non_empty", "tea", 1),
        ("non_empty", "pot", 1), ("folded", "tea", 2), ("folded", "pot", 1),
    }


def test_term_titles_are_those_of_the_index(spark, data_dir):
    index = {(r["term"], t) for r in articles.inverted_index(spark, data_dir).collect() for t in r["titles"]}
    assert set(rows(text.term_titles(spark.read.parquet(f"{data_dir}/articles.parquet")))) == index


def test_boosted_trees_learn_and_load(spark):
    df = spark.range(400).select("id", (F.col("id") % 20).alias("a"), F.when(F.col("id") % 20 > 9, 10.0).otherwise(2.0).alias("y"))
    path = scratch_dir(spark, "trees")
    fit = regression.boosted_tree_regression(df, ["a"], "y", ["id"], step_size=0.5, rounds=8, model_path=path)
    learnt = rows(fit.predictions)
    assert all(abs(p - (10 if i % 20 > 9 else 2)) < 0.5 for i, p in learnt)
    assert rows(regression.load_and_predict(path, df, ["a"], ["id"])) == learnt


def test_partition_sizes_follow_the_wish(spark):
    df = spark.range(0, 90, numPartitions=3)
    assert rows(stats.records_per_partition(df)) == [(i, 30, 30, 30) for i in range(3)]
    assert stats.resize_partitions(df, 1).rdd.getNumPartitions() == 1 and stats.resize_partitions(df, 0).rdd.getNumPartitions() == 3
    spread = rows(stats.records_per_partition(stats.resize_partitions(df, 9)))
    assert len(spread) == 9 and sum(r[1] for r in spread) == 90 and spread[0][3] - spread[0][2] <= 3


def test_score_quantiles_and_tags_are_close_to_exact(spark, data_dir):
    posts = spark.read.parquet(f"{data_dir}/posts.parquet")
    scores = collections.defaultdict(list)
    for r in forum.answer_languages(posts).select("language", "score").collect():
        scores[r["language"]].append(r["score"])
    for r in forum_jobs.approx_score_quantiles(spark, data_dir).collect():
        ordered = sorted(scores[r["language"]])
        assert r["score"] in ordered[max(0, int(r["q"] * len(ordered)) - 2) : int(r["q"] * len(ordered)) + 2]
    exact = dict(duck(data_dir).execute(forum_jobs.QUESTIONS_PER_TAG_SQL).fetchall())
    top = forum_jobs.approx_top_tags(spark, data_dir).collect()
    assert top and all(exact[r[0]] == r[1] for r in top) and min(r[1] for r in top) >= sorted(exact.values())[-len(top)]


def test_events_that_break_the_contract_are_quarantined(spark):
    event = dict.fromkeys(streams.ASSET_EVENT_CONTRACT.properties, "x") | {"asset_size": 3}
    wrap = lambda payload: json.dumps({"data": {"eventDetails": payload}})
    lines = [wrap(event), wrap(event | {"asset_size": "3"}), "{broken", wrap(event | {"asset_id": "y"})]
    root, table, marks = folder(spark, {"a/1.json": "\n".join(lines) + "\n"}), scratch_dir(spark, "events"), scratch_dir(spark, "marks")
    for _ in range(2):  # nothing is written again after a restart
        streams.contract_quarantine_stream(spark, f"{root}/*/*.json", f"{table}/good", f"{table}/bad", marks).awaitTermination()
    assert rows(spark.read.parquet(f"{table}/good").select("asset_id", "asset_size")) == [("x", 3), ("y", 3)]
    assert rows(spark.read.parquet(f"{table}/bad").select("line_no", "line")) == [(2, lines[1]), (3, lines[2])]
