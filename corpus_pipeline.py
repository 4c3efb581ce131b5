"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate, redact, pack."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.decontamination import find_contamination, remove_contamination
from tablecraft.llm.labelled import in_fold, labelled_sample
from tablecraft.llm.near_duplicates import near_duplicates
from tablecraft.llm.packing import pack_sequences
from tablecraft.llm.personal_data import redact_personal_data
from tablecraft.llm.quality import fit_quality, score_quality
from tablecraft.session import read_table, scratch_dir


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that no operator's column meets one of the same name."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def _restored(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` after a stage."""
    return done.select(*[F.col("text" if c == "text" else f"row.`{c}`") for c in docs.columns])


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, as the changed texts have it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject. Null and empty texts have nothing to train on and go."""
    labels = read_table(spark, sf_dir, "labels").where(~in_fold(F.col("doc_id"), 3, 1))
    model = fit_quality(labelled_sample(read_table(spark, sf_dir, "documents"), labels, "quality", 3000))
    return score_quality(_apart(docs.where(F.length("text") > 0)), model).where("score >= 0.5").transform(_restored, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once.

    Rows with the same id are one document, of which the smallest text stays. Rows without an id stay.
    """
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    one_each = _apart(docs).join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(F.struct("text", "row"), F.coalesce("text", F.lit(""))).alias("one"))
    return _restored(one_each.select("one.*"), docs).union(docs.where("doc_id is null"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark; those that hold little else go."""
    found = find_contamination(_apart(docs), read_table(spark, sf_dir, "benchmark"))
    return _measured(_restored(remove_contamination(found), docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the kind of each piece of personal data in its place."""
    return _measured(_restored(redact_personal_data(_apart(docs)), docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their tokens and places in sequences of 2048.

    Workers remember fewer words than by default, since they have served the other stages too.
    """
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=["doc_id"], remember=200_000)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's rows are written below the checkpoint folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
