"""Text quality by compression: which of two dictionaries, good or bad text, shortens a text more."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import derive
from tablecraft.llm.labelled import fit_logistic, in_fold, labelled_sample, probability
from tablecraft.session import read_table

#: Bytes compressed at a time. A dictionary helps at the start of a frame, so long texts are cut to keep its effect.
FRAME_BYTES = 1024
LEVEL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Two zstandard dictionaries and the calibration of their compressed sizes."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from a list of texts to their scores."""
        measure, weights = size_features(self.bad, self.good), np.array(self.weights)
        return lambda texts: (probability(np.array([measure(t) for t in texts]).reshape(-1, 2), weights),)


def _frames(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i : i + FRAME_BYTES] for i in range(0, len(raw), FRAME_BYTES)]


def size_features(bad: bytes, good: bytes):
    """A function from a text to the difference of its two compressed sizes over their sum, and to their mean share of the raw size.

    A null or empty text has both 0.
    """
    sizes = []
    for raw in (bad, good):
        dictionary = zstandard.ZstdCompressionDict(raw)
        dictionary.precompute_compress(level=LEVEL)
        sizes.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False).compress)

    def measure(text: str | None) -> tuple[float, float]:
        frames = _frames(text or "")
        if not frames:
            return 0.0, 0.0
        b, g = (sum(len(compress(f)) for f in frames) for compress in sizes)
        return (b - g) / (b + g), (b + g) / (2 * sum(map(len, frames)))

    return measure


def fit_quality(sample: DataFrame, dictionary_bytes: int = 32_768) -> CompressionClassifier:
    """Train on whole texts: ``sample`` (text, label), whose number of rows must be bounded.

    About half of the texts, which go to the driver, build the dictionary of their class; the rest
    calibrate. With too few texts of a class for a dictionary, its raw text serves as one. Lines that several texts share, such as notices
    and copied passages, tell nothing of quality and stay out of the dictionaries.
    """
    calibrates = F.pmod(F.xxhash64("text"), F.lit(2)) == 1
    unique = sample.select("text", "label").distinct().checkpoint()
    lines = unique.select(F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    shared = {r["line"] for r in lines.groupBy("line").count().where("count > 1").select("line").collect()}
    rows = unique.where(~calibrates).orderBy(F.xxhash64("text"), "label").collect()
    raw = []
    for label in (0, 1):
        own = ["\n".join(x for x in r["text"].split("\n") if x not in shared) for r in rows if r["label"] == label]
        frames = [f for text in own for f in _frames(text) if len(f) > 8]
        try:
            raw.append(zstandard.train_dictionary(dictionary_bytes, frames).as_bytes())
        except zstandard.ZstdError:
            raw.append(b"".join(frames)[-dictionary_bytes:] or b"no text")

    def make():
        measure = size_features(*raw)
        return lambda texts: tuple(zip(*map(measure, texts))) or ((), ())

    sizes = derive(unique.where(calibrates), ["text"], "difference double, share double", make, keep=["label"])
    found = np.array(sorted(map(tuple, sizes.collect())), dtype=float).reshape(-1, 3)
    weights = fit_logistic(found[:, 1:], found[:, 0], ridge=1e-3)
    return CompressionClassifier(*raw, tuple(weights))


def score_quality(docs: DataFrame, model: CompressionClassifier, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``: the probability that a text is good.

    Null and empty texts get the score of a text that neither dictionary shortens. A column
    ``score`` of the input is replaced.
    """
    return derive(docs, ["text"], "score double", model.scorer, keep)


def quality_scores(spark: SparkSession, base_dir: str, per_class: int = 3000) -> DataFrame:
    """Score every document, having learnt from labelled ones outside the held-out third."""
    documents = read_table(spark, base_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    sample = labelled_sample(documents, read_table(spark, base_dir, "labels").where(~held_out), "quality", per_class)
    scored = score_quality(documents, fit_quality(sample), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
