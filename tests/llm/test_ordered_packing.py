"""Sequences of running text, on documents made up for these tests."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tablecraft.llm import ordered_packing as op

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def padding(size, length):
    return 0 if size & (size - 1) == 0 else length - size


def test_cuts_cost_as_little_as_any():
    rng = np.random.default_rng(5)
    for _ in range(200):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 9, rng.integers(1, 40)))])
        costs = np.concatenate([[0], rng.choice([1, 3, 9], len(cuts) - 1)])
        least = [0]
        for j in range(1, len(cuts)):
            least.append(min(least[i] + padding(cuts[j] - cuts[i], 32) for i in range(j) if cuts[j] - cuts[i] <= 32) + costs[j])
        found = op.cheapest_cuts(cuts, costs, 32, shortest=1)
        price = dict(zip(cuts.tolist(), costs.tolist()))
        assert found[0] == 0 and found[-1] == cuts[-1]
        assert sum(padding(b - a, 32) + price[b] for a, b in zip(found, found[1:])) == least[-1]


def test_every_token_has_one_place(spark):
    texts = [None, "", "word " * 5000, "One sentence. And more, all the same! " * 300, "x", "x", "Ένα ΑΣ. İ, 漢字?"]
    rows = [(i, t, "kept", 5) for i, t in enumerate(texts)] + [(None, "no id", "kept", 5), (5, "x", "kept", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, offset int").coalesce(1)
    found = [r.asDict() for r in op.pack_in_order(docs, VOCABULARY, 256).collect()]
    assert all(r["source"] == "kept" for r in found) and list(found[0]) == ["doc_id", "text", "source", "start", "tokens", "doc_tokens", "sequence_id", "offset"]
    plain, ids = Tokenizer.from_file(VOCABULARY), b""
    for _, text, *_ in rows:
        ids += np.array([*plain.encode(text or "", add_special_tokens=False).ids, op.END], "<u4").tobytes()
    assert b"".join(r["tokens"] for r in found) == ids  # in the order of the rows
    filled = {}
    for r in found:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + len(r["tokens"]) // 4
    assert max(filled.values()) <= 256 and sum(padding(n, 256) for n in filled.values()) < 0.02 * len(ids) / 4
    assert op.pack_in_order(docs.where("false"), VOCABULARY).count() == 0


def test_documents_are_packed_whole_with_little_padding(spark, data_dir):
    found = op.documents_in_order(spark, data_dir).toPandas()
    per_doc = found.groupby("doc_id").agg({"length": "sum", "doc_tokens": "first"})
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").toPandas()
    assert (per_doc["length"] == per_doc["doc_tokens"]).all() and set(per_doc.index) == set(docs["doc_id"])
    sizes = found.groupby("sequence_id")["length"].sum()
    assert sum(padding(int(n), 2048) for n in sizes) < 0.01 * sizes.sum()
    whole = found[found["length"] == found["doc_tokens"]].iloc[0]
    text = docs.set_index("doc_id")["text"][whole["doc_id"]]
    ids = [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, op.END]
    assert whole["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
