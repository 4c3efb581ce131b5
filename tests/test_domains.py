"""Forum, text, survey, trips and upkeep jobs: SQL comparisons and built edge cases."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tablecraft.functions.columns import numeric_text, strict_date_text
from tablecraft.operators import forum, text
from tablecraft.plans import articles, forum as forum_plans, survey, trips, upkeep as upkeep_plans
from tablecraft.session import local_path, scratch_dir, session_settings
from tablecraft.streaming import files as streams
from tablecraft.streaming.files import append_to_table, json_file_stream, read_stream_table

SQL_CASES = [
    (forum_plans, n) for n in [
        "question_answer_pairs", "question_high_score", "posting_vectors", "group_median", "table_row_counts",
        "posts_by_type", "untagged_posts_by_type", "tagged_answers", "questions_per_tag", "top_askers",
        "posts_with_owner", "tag_response_times",
    ]
] + [(articles, n) for n in ["term_document_count", "rank_terms", "rank_terms_from_index", "inverted_index", "article_keywords"]] + [
    (survey, n) for n in ["sum_column_families", "timeuse_summary", "timeuse_grouped", "cast_by_type"]
] + [
    (trips, n) for n in ["date_part_features", "enrich_holidays", "weather_in_box", "daily_weather_stats",
                         "describe_columns", "clean_column_names", "peak_trips_under_way", "trip_weather_as_of"]
] + [(upkeep_plans, n) for n in ["cast_columns", "delete_rows", "enforce_not_null", "refine_raw_table",
                                 "business_key_tracking"]]


@pytest.mark.parametrize("module,name", SQL_CASES, ids=[n for _, n in SQL_CASES])
def test_matches_sql(spark, data_dir, module, name):
    ok, msg = compare(getattr(module, name)(spark, data_dir), getattr(module, name.upper() + "_SQL"), data_dir)
    assert ok, msg


def test_grouped_sql_equals_dataframe(spark, data_dir):
    a = survey.timeuse_grouped(spark, data_dir).collect()
    b = survey.timeuse_grouped_sql(spark, data_dir).collect()
    assert a == b


def test_high_score_never_negative_and_median_truncates(spark):
    posts = spark.createDataFrame(
        [(1, 1, None, "<java>"), (2, 2, 1, None), (3, 2, 1, None), (4, 1, None, "<C#><x>"), (5, 2, 4, None),
         (6, 2, 99, None)],
        "Id long, PostTypeId int, ParentId long, Tags string",
    ).withColumn("Score", F.when(F.col("Id") == 2, -3).when(F.col("Id") == 3, 0).otherwise(7))
    hs = {r[0]: r[1] for r in forum.question_high_score(posts).collect()}
    assert hs == {1: 0, 4: 7}
    med = {r[0]: r[1] for r in forum.group_median(posts).collect()}
    assert med[1] == -1
    vec = {r[0]: (r[1], r[2]) for r in forum.posting_vectors(posts).collect()}
    assert vec[1] == (50_000, 0) and vec[4] == (4 * 50_000, 7)


def test_tokenizer_keeps_empty_tokens(spark):
    lines = spark.createDataFrame([("Red green",), ("",), ("green  RED blue",)], "line string")
    tokens = text.tokenize_words(lines)
    assert tokens.count() == 7
    assert {r[0]: r[1] for r in text.word_count(tokens).collect()} == {"red": 2, "green": 2, "blue": 1}


def test_term_ranking_examples(spark):
    # Made-up articles; only a term that stands alone between spaces counts.
    arts = spark.createDataFrame(
        [("p", "Perl beside Lua beside Perl"), ("q", "Lua, (Lua) lua LuaJIT"), ("r", "Ruby"), ("s", "Lua then Ruby then Rust"), ("t", "Lua")],
        "title string, text string",
    )
    terms = ["Rust", "Lua", "Cobol", "Ruby"]
    assert text.term_document_count(arts, "Lua").first()["documents"] == 3
    ranked = text.rank_terms(arts, terms).orderBy("rank").collect()
    assert [(r["term"], r["documents"]) for r in ranked] == [("Lua", 3), ("Ruby", 2), ("Rust", 1), ("Cobol", 0)]
    assert text.rank_terms_from_index(arts, terms).count() == 3
    assert {r[0]: r[1] for r in text.inverted_index(arts, ["Ruby", "Perl"]).collect()} == {"Ruby": ["r", "s"], "Perl": ["p"]}


def test_article_lines_without_marks_are_kept(spark):
    lines = spark.createDataFrame([("<page><title>A</title><text>b c</text></page>",), ("no marks",)], "line string")
    assert [tuple(r) for r in text.parse_articles(lines).collect()] == [("A", "b c"), (None, "no marks")]


def test_numbers_and_dates_are_read_strictly(spark):
    rows = spark.createDataFrame([("\t2025-06-03 ",), (" 1.5e2",), ("NaN",), ("10d",), ("0x1p3",), ("Infinity",), (".5",)], "t string")
    got = rows.select(numeric_text("t"), strict_date_text("t").cast("string")).collect()
    assert [tuple(r) for r in got] == [(None, "2025-06-03"), (150.0, None), (None, None), (None, None), (None, None), (None, None), (0.5, None)]


def test_a_late_file_is_read_once(spark):
    folder = local_path(scratch_dir(spark, "late"))
    os.makedirs(f"{folder}/in")
    for name, days in (("new", 0), ("late", 30)):
        with open(f"{folder}/in/{name}.json", "w") as f:
            f.write('{"device": "%s", "status": "ok"}\n' % name)
        os.utime(f"{folder}/in/{name}.json", (time.time() - days * 86400,) * 2)
        append_to_table(json_file_stream(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/marks").awaitTermination()
    assert sorted(r["device"] for r in read_stream_table(spark, f"{folder}/out").collect()) == ["late", "new"]


def test_stream_sink_restart_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="tc-stream-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    # Made-up device readings, one file per batch.
    for i in range(4):
        with open(os.path.join(src, f"f{i}.json"), "w") as fh:
            fh.write('{"device": "d1", "status": "error"}\n\n{"device": "d2", "status": "ERROR "}\n')
        os.utime(os.path.join(src, f"f{i}.json"), (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (1, 3):
            streams.append_to_table(streams.json_file_stream(spark, src), table, ckpt).awaitTermination()
    out = streams.read_stream_table(spark, table)
    assert out.count() == 8
    assert sorted(r[0] for r in out.select("batch_id").distinct().collect()) == [0, 1, 2, 3]
    assert streams.read_as_of_batch(spark, table, 1).count() == 4


def test_streams_on_local_disks_write_checkpoints_without_processes(spark, tmp_path, monkeypatch):
    key, seen = "spark.sql.streaming.checkpointFileManagerClass", []
    monkeypatch.setattr(streams, "_batch_writer", lambda table: lambda batch, i: seen.append(batch.sparkSession.conf.get(key, None)))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('{"device": "d1", "status": "ok"}\n')  # A made-up reading.
    source = streams.json_file_stream(spark, str(tmp_path / "in"))
    streams.append_to_table(source, str(tmp_path / "table"), str(tmp_path / "ckpt")).awaitTermination()
    assert len(seen) == 1 and seen[0].endswith(".FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(key, None) is None
    chosen = "org.apache.spark.sql.execution.streaming.checkpointing.FileContextBasedCheckpointFileManager"
    with session_settings(spark, {key: chosen}):
        streams.append_to_table(source, str(tmp_path / "table"), str(tmp_path / "ckpt2")).awaitTermination()
    assert seen[1:] == [chosen]


def test_streams_keep_their_settings_until_their_logs_are_open(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('{"device": "d1", "status": "ok"}\n')  # A made-up reading.
    query = streams.append_to_table(streams.json_file_stream(spark, str(tmp_path / "in")), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert query.lastProgress is not None
    query.awaitTermination()
    assert streams.read_stream_table(spark, str(tmp_path / "table")).count() == 1
    assert not (tmp_path / "table" / "batch_id=0" / "_SUCCESS").exists()


def test_partition_overwrite_keeps_other_partitions(spark):
    from tablecraft.sinks import writers

    path = tempfile.mkdtemp(prefix="tc-parts-") + "/t"
    df = spark.createDataFrame([(dt.date(2024, 1, d), float(d)) for d in (1, 2, 3)], "day date, v double")
    df.write.partitionBy("day").parquet(path)
    writers.overwrite_partitions(df.where("day = DATE'2024-01-02'").withColumn("v", F.lit(-1.0)), path, ["day"])
    got = {r["day"]: r["v"] for r in spark.read.parquet(path).collect()}
    assert got == {dt.date(2024, 1, 1): 1.0, dt.date(2024, 1, 2): -1.0, dt.date(2024, 1, 3): 3.0}


def test_small_event_files_share_a_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="tc-events-")
    os.makedirs(f"{root}/in")
    for i in range(150):  # made-up lines that break the contract
        with open(f"{root}/in/{i}.json", "w") as fh:
            fh.write('{"asset": 1}\n')
    streams.contract_quarantine_stream(spark, f"{root}/in", f"{root}/valid", f"{root}/failed", f"{root}/ckpt").awaitTermination()
    failed = spark.read.parquet(f"{root}/failed")
    assert failed.count() == 150 and failed.select("batch_id").distinct().count() == 1


def _parts_of_state(spark, start) -> int:
    root = tempfile.mkdtemp(prefix="tc-state-")
    os.makedirs(f"{root}/in")
    with open(f"{root}/in/a.json", "w") as fh:  # a made-up reading
        fh.write('{"device": "d", "status": "error"}\n')
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start(f"{root}/in", f"{root}/table", f"{root}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{root}/table").count() == 1 and spark.conf.get("spark.sql.shuffle.partitions") == before
    return sum(name.isdigit() for name in os.listdir(f"{root}/ckpt/state/0"))


def test_error_counts_keep_their_state_in_few_parts(spark):
    assert _parts_of_state(spark, lambda *paths: streams.run_error_counts(spark, paths[0], "few_parts", *paths[1:])) <= 4
