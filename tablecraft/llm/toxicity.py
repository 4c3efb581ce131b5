"""Toxic passages as maximum-scoring segments of word log-odds."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import WordCache, derive, expand
from tablecraft.llm.batches import letter_words as _bytes_words
from tablecraft.llm.labelled import fit_logistic, in_fold, labelled_sample, probability
from tablecraft.llm.near_duplicates import collection_hashes, shingler
from tablecraft.session import read_table

#: Letters of a word's stem, which scores the inflected forms that were never seen.
STEM = 5


def toxic_words(text: str | None) -> list[str]:
    """Lower-case words of letters and digits."""
    return b" ".join(_bytes_words((text or "").lower())).decode().split()


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem log-odds, the score of any other word, the extreme-value parameters and the calibration."""

    odds: dict[str, float]
    drift: float
    rate: float
    scale: float
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def word_odds(self, word: str) -> float:
        return self.odds.get(word) or self.odds.get(word[:STEM] + "*") or 0.0


def segments(scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), in one pass.

    ``scores`` holds a positive number or 0 for each word; a 0 stands for the negative
    ``drift``. Segments are disjoint, and none can be extended or cut to score more.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before the segment, total after it
    total, last = 0.0, 0
    for i in np.flatnonzero(scores):
        total += drift * (i - last)
        start, before = int(i), total
        total += scores[i]
        last = end = int(i) + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                found.append((start, end, before, total))
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, after - before) for a, b, before, after in found]


def passage_scanner(model: ToxicityModel):
    """A function from a text to its significant passages (start word, end word, bits) and its number of words.

    The bits of a passage are the negative log of the number of passages that would score as
    much by chance in a harmless text of that length; those above 0 are significant.
    """
    odds = WordCache(model.word_odds)

    def scan(text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        words = toxic_words(text)
        scores = np.fromiter(map(odds.__getitem__, words), float, len(words))
        if not scores.any():
            return [], len(words)
        chance = math.log(model.scale * len(words))
        return [(a, b, bits) for a, b, s in segments(scores, model.drift) if (bits := model.rate * s - chance) > 0], len(words)

    return scan


def passage_features(found: list[tuple[int, int, float]]) -> tuple[float, float]:
    """The bits of the best passage and of all together, on a log scale."""
    return math.log1p(max((x[2] for x in found), default=0.0)), math.log1p(sum(x[2] for x in found))


def _count_words():
    """Occurrences of each word and stem in texts of either label."""

    def count(texts: list[str], labels: list[int]):
        seen: dict[str, list[int]] = {}
        for text, label in zip(texts, labels):
            words = set(toxic_words(text))
            for key in words | {w[:STEM] + "*" for w in words}:
                seen.setdefault(key, [0, 0])[label] += 1
        return list(seen), [x[0] for x in seen.values()], [x[1] for x in seen.values()]

    return count


def _copy_key():
    """A hash of several minhashes of a text's word pairs, which a text and its near copies mostly share, and no others."""
    shingles = shingler(2)
    return lambda texts: ([int(collection_hashes(shingles(t))[0]) >> 1 for t in texts],)


def fit_toxicity(sample: DataFrame, prior_share: float = 0.1, min_z: float = 2.9, max_words: int = 20_000) -> ToxicityModel:
    """Train on ``sample`` (text, label), which must be bounded.

    A word's log-odds between the classes are shrunk by a Dirichlet prior that follows the whole
    sample's frequencies with ``prior_share`` of its weight. The ``max_words`` most significant of
    those above ``min_z`` standard errors are kept. Of texts that share their copy key, as near
    copies do, one counts. Three quarters of the texts give the odds, the rest calibrate.
    """
    unique = derive(sample, ["text"], "copy bigint", _copy_key).dropDuplicates(["copy", "label"]).select("text", "label", (F.pmod(F.xxhash64("copy"), F.lit(4)) == 0).alias("calibrates")).checkpoint()
    counts = expand(unique.where(~F.col("calibrates")), ["text", "label"], "word string, clean bigint, toxic bigint", _count_words)
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 3").checkpoint()
    totals = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    clean, toxic = totals["clean"] or 1, totals["toxic"] or 1
    prior = (F.col("clean") + F.col("toxic")) * prior_share
    whole = prior_share * (clean + toxic)
    odds = lambda n, total: F.log((n + prior) / (total + whole - n - prior))
    scored = counts.withColumn("odds", odds(F.col("toxic"), toxic) - odds(F.col("clean"), clean))
    scored = scored.withColumn("z", F.col("odds") / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)))
    top = scored.where(F.col("z") >= min_z).orderBy(F.desc("z"), "word").limit(max_words).collect()
    words = {r["word"]: r["odds"] for r in top}
    # the chance of each positive score in a harmless text, and the drift that makes its sum shrink
    share = [(r["odds"], max(r["clean"], 0.5) / clean) for r in top]
    drift = -max(0.05, 4 * sum(s * p for s, p in share))
    model = ToxicityModel(words, drift, _rate(share, drift), 0.1)
    rows = unique.where("calibrates").select("text", "label").collect()
    scan = passage_scanner(model)
    x = np.array([passage_features(scan(r["text"])[0]) for r in rows]).reshape(-1, 2)
    weights = fit_logistic(x, np.array([r["label"] for r in rows], dtype=float), ridge=0.1)
    return ToxicityModel(words, drift, model.rate, model.scale, tuple(weights))


def _rate(share: list[tuple[float, float]], drift: float) -> float:
    """The positive root x of E[exp(x * score)] = 1 over the words of a harmless text."""
    rest = 1 - sum(p for _, p in share)
    low, high = 0.0, 50.0
    for _ in range(60):
        x = (low + high) / 2
        mean = rest * math.exp(x * drift) + sum(p * math.exp(min(x * s, 600)) for s, p in share)
        low, high = (x, high) if mean < 1 else (low, x)
    return min(low, 10.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``passages``, its significant passages.

    A passage has its first word, the word after its last, and its bits. Null and empty texts have
    none and get the score of a text without any. Columns of these names are replaced.
    """

    def make():
        scan, weights = passage_scanner(model), np.array(model.weights)

        def work(texts):
            found = [scan(t)[0] for t in texts]
            rows = [[{"start": a, "end": b, "bits": s} for a, b, s in x] for x in found]
            return probability(np.array([passage_features(x) for x in found]).reshape(-1, 2), weights), rows

        return work

    return derive(docs, ["text"], "score double, passages array<struct<start:int,end:int,bits:double>>", make, keep)


def toxicity_scores(spark: SparkSession, base_dir: str, per_class: int = 12_000) -> DataFrame:
    """Score every document, having learnt from labelled ones outside the held-out fifth."""
    documents = read_table(spark, base_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    sample = labelled_sample(documents, read_table(spark, base_dir, "labels").where(~held_out), "toxic", per_class)
    scored = score_toxicity(documents, fit_toxicity(sample), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
