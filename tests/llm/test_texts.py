"""Classifiers, packing, decontamination and personal data, on rows made up for these tests."""

import os
import re
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecraft.llm import decontamination, packing, personal_data, quality, toxicity
from tablecraft.llm.labelled import fit_logistic, labelled_sample, probability

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " \n ", "O'Neil's ΑΣ. İstanbul! x² 3rd été  漢字 😀ok ... l'été, end", "word " * 5000, "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, 1.0) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 2.0), (5, "same", 1.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score double")


def held_out_accuracy(frame, label):
    rows = frame.where("held_out").collect()
    return np.mean([r["predicted"] == r[label] for r in rows]), np.mean([r[label] for r in rows])


def test_quality_on_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    right, share = held_out_accuracy(quality.quality_scores(spark, data_dir).join(labels, "doc_id"), "quality")
    assert right > 0.95 > share


def test_toxicity_on_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    right, share = held_out_accuracy(toxicity.toxicity_scores(spark, data_dir).join(labels, "doc_id"), "toxic")
    assert right > 0.95 > 1 - share


def test_scores_of_odd_rows(spark, odd):
    sample = spark.createDataFrame([(f"plain words number {i} of a text", 1) for i in range(40)] + [(f"## {i} !! ## {i * 7} !!", 0) for i in range(40)], "text string, label int")
    for scored in (quality.score_quality(odd, quality.fit_quality(sample)), toxicity.score_toxicity(odd, toxicity.fit_toxicity(sample))):
        rows = scored.collect()
        assert len(rows) == odd.count() and all(0 <= r["score"] <= 1 for r in rows)
        assert scored.columns[:2] == ["doc_id", "text"] and scored.columns.count("score") == 1
        assert scored.where("false").count() == 0


def test_quality_learns_from_the_end_of_long_texts(spark):
    start = "x " * 10_500 + "\n"
    good, bad = (lambda i: f"plain words number {i} of a quiet text " * 9), (lambda i: f"## {i} !! ## {i * 7} !! " * 14)
    sample = spark.createDataFrame([(start + make(i), label) for i in range(40) for make, label in ((good, 1), (bad, 0))], "text string, label int")
    high, low = quality.fit_quality(sample).scorer()([good(50), bad(50)])[0]
    assert high > 0.9 and low < 0.1


def test_a_sample_counts_an_id_once_and_skips_null_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (2, None), (3, 1), (4, 0), (None, 1)], "doc_id bigint, good int")
    assert sorted(r["label"] for r in labelled_sample(docs, labels, "good", 100).collect()) == [0, 1]


def test_logistic_regression_separates():
    x = np.linspace(-1, 1, 50)[:, None]
    assert ((probability(x, fit_logistic(x, (x[:, 0] > 0).astype(float), 0.01)) > 0.5) == (x[:, 0] > 0)).all()


def test_only_copies_share_their_key():
    text, copy, other = toxicity._copy_key()(["one two three four", "One  two three FOUR", "four two one three"])[0]
    assert text == copy != other


def test_segments_have_the_greatest_sum():
    rng = np.random.default_rng(1)
    for _ in range(300):
        scores = np.where(rng.random(12) < 0.4, rng.integers(1, 6, 12), 0).astype(float)
        found = toxicity.segments(scores, -1.0)
        full = np.where(scores > 0, scores, -1.0)
        sums = [full[a:b].sum() for a in range(12) for b in range(a + 1, 13)]
        assert max((s for _, _, s in found), default=0) == max(0, max(sums))
        assert all(np.isclose(full[a:b].sum(), s) for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in pairwise(found))
        assert sum(b - a for a, b, _ in found) >= (scores > 0).sum()


def test_packing_is_an_exact_round_trip(odd):
    rows = packing.pack_sequences(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), VOCABULARY, length=64, open_bins=3).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(ODD_TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(p["tokens"] for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in pieces] == list(range(0, len(ids), 64))
    places = sorted((r["sequence_id"], r["offset"], len(r["tokens"]) // 4) for r in rows)
    for (s, offset, n), (t, after, m) in pairwise([(-1, 0, 0), *places]):
        assert after == (offset + n if s == t else 0) and after + m <= 64


def test_best_fit_takes_the_fullest_bin_and_closes_it_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    assert bins.place(8) == (3, 0) and bins.place(9) == (4, 0)  # closes bin 3, which has 2 places left
    assert bins.place(5) == (2, 5)


def brute_force_hits(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    doc, hit, which = words(text), set(), set()
    for item, content in items:
        w = words(content)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            for i in range(len(doc) - n + 1):
                if doc[i : i + n] == w[k : k + n]:
                    hit |= set(range(i, i + n))
                    which.add(str(item))
    return len(doc), hit, sorted(which)


@pytest.mark.parametrize("set_size", [1_000_000, 3])
def test_contamination_equals_brute_force(spark, odd, set_size):
    items = [(1, "one two three four five"), (10, "Same"), (2, "three four FIVE six"), (3, None), (4, "...")]
    texts = ["zero one, two three; four five six seven", "one two", "Same same", "three four five six one two three four", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"), 3, set_size)
    for r in found.collect():
        hit = {i for s in r["hits"] for i in range(s["start"], s["end"])}
        assert (r["n_words"], hit, r["items"]) == brute_force_hits(texts[r["doc_id"]], items, 3)
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_contamination(found, most=0.9).collect()}
    assert cleaned[0] == "zero  seven" and cleaned[1] == "one two" and 2 not in cleaned and cleaned[5] == ""
    assert decontamination.find_contamination(odd, docs.select(docs.doc_id.alias("item_id"), "text").where("false"), 3).where("size(hits) > 0").count() == 0


def test_personal_data_on_lines_with_known_spans():
    weights = personal_data.fit_span_model()
    lines = personal_data.training_lines(200, seed=123)
    assert sum(set(personal_data.model_spans(line, weights)) == set(spans) for line, spans in lines) >= 195


def test_patterns_are_leftmost_and_exact():
    text = "a@b.co_x@c.de 1.2.3.4.5.6.7.8 256.1.1.1, 4111 1111 1111 1111, +1 (202) 555-0101 @@ x@y"  # made-up data
    assert [text[a:b] for _, a, b in personal_data.pattern_spans(text)] == ["a@b.co", "_x@c.de", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (202) 555-0101"]


def test_redaction_keeps_the_rest(spark, odd):
    docs = spark.createDataFrame([(1, "mail a.b@example.com now"), (2, None), (3, "nothing")], "doc_id bigint, text string")
    assert [r["text"] for r in personal_data.redact_personal_data(docs).orderBy("doc_id").collect()] == ["mail [EMAIL] now", None, "nothing"]
    assert personal_data.redact_personal_data(odd).exceptAll(odd).count() == 0


def test_a_secret_with_a_card_number_inside_is_masked_whole():
    weights = personal_data.fit_span_model()
    text = "key = deadbeefcafe4111111111111111abcdefabcdef end"  # a made-up secret
    spans = personal_data.personal_spans(text, weights)
    assert [(s["kind"], s["start"], s["end"], s["exact"]) for s in spans] == [("card", 18, 34, True), ("secret", 6, 46, False)]
    assert personal_data._redacted(text, spans) == "key = [SECRET] end"
    text = "call (+1 (202) 555-0101) or a.b@example.com."  # made-up data, all of it found by patterns
    assert all(s["exact"] for s in personal_data.personal_spans(text, weights))
