"""Benchmark passages inside training documents, found by a broadcast set of hashed word windows."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import derive, expand, letter_words
from tablecraft.session import read_table

#: Odd multiplier of the rolling window hash.
BASE = np.uint64(0x9E3779B97F4A7C15)


def _windows(words: list[bytes], length: int) -> list[tuple[bytes, ...]]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Each distinct window of an item: ``item`` (id as text), ``words`` (joined by spaces), ``length``, ``slot``.

    An item of fewer words than ``window`` is one window. Items without words, or without an id, have none.
    """

    def make():
        def cut(ids, texts):
            rows = []
            for item, text in zip(ids, texts):
                words = letter_words(text)
                if words and item is not None:
                    n = min(window, len(words))
                    rows += [(item, b" ".join(w).decode(), n) for w in set(_windows(words, n))]
            return tuple(zip(*rows)) or ((), (), ())

        return cut

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return expand(texts, ["item_id", "text"], "item string, words string, length int", make).distinct()


def _scanner(found: list[tuple[str, bytes, int]]):
    """A factory of functions from texts, hits and items so far to the number of words, the hits and the items with these windows."""
    vocabulary = {w: i + 1 for i, w in enumerate(sorted({w for _, words, _ in found for w in words.split(b" ")}))}
    items: dict[tuple[int, ...], list[str]] = defaultdict(list)
    for item, words, _ in found:
        items[tuple(vocabulary[w] for w in words.split(b" "))].append(item)
    lengths = sorted({len(k) for k in items})

    def make():
        code = np.array([0, *[xxhash.xxh3_64_intdigest(w) for w in vocabulary]], np.uint64)

        def rolling(ids: np.ndarray, n: int) -> np.ndarray:
            total = np.zeros(len(ids) - n + 1, np.uint64)
            for k in range(n):
                total = total * BASE + code[ids[k : k + len(total)]]
            return total

        hashes = {n: np.unique([rolling(np.array(k), n)[0] for k in items if len(k) == n]) for n in lengths}

        def scan(texts, before, known):
            counts, spans, matched = [], [], []
            for text, old, names in zip(texts, before, known):
                words = letter_words(text)
                ids = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))
                inside = np.concatenate([[0], np.cumsum(ids > 0)])
                new, which = list(old or ()), set(names or ())
                for n in lengths:
                    full = np.flatnonzero(inside[n:] - inside[:-n] == n)  # only these hold benchmark words alone
                    if len(full):
                        for i in full[np.isin(rolling(ids, n)[full], hashes[n])]:
                            if hit := items.get(tuple(ids[i : i + n].tolist())):
                                which.update(hit)
                                if new and new[-1]["start"] <= i <= new[-1]["end"]:
                                    new[-1] = {"start": new[-1]["start"], "end": max(int(i) + n, new[-1]["end"])}
                                else:
                                    new.append({"start": int(i), "end": int(i) + n})
                counts.append(len(words))
                spans.append(_merged(new))
                matched.append(sorted(which))
            return counts, spans, matched

        return scan

    return make


def _merged(spans: list[dict]) -> list[dict]:
    """Disjoint spans in order."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], s["end"])
        else:
            out.append(dict(s))
    return out


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, set_size: int = 1_000_000, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (word spans that occur in ``items``) and ``items`` (ids as sorted text).

    At most about ``set_size`` windows are broadcast at a time; a larger benchmark is dealt into
    several sets by hash and the documents pass them in turn, without a shuffle. A window that the
    hash set reports is compared word by word. Null and empty texts have no words and no hits.
    Columns of these names are replaced.
    """
    windows = benchmark_windows(items, window).checkpoint()
    sets = max(1, -(-windows.count() // set_size))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "hits", "items")]
    found = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, "text"])]).withColumns({"hits": F.lit(None).cast("array<struct<start:int,end:int>>"), "items": F.lit(None).cast("array<string>")})
    for part in range(sets):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(sets)) == part).collect()
        make = _scanner([(r["item"], r["words"].encode(), r["length"]) for r in rows])
        carried = kept if part == sets - 1 else [*dict.fromkeys([*kept, "text"])]
        found = derive(found, ["text", "hits", "items"], "n_words bigint, hits array<struct<start:int,end:int>>, items array<string>", make, carried)
    return found


#: A word as :func:`letter_words` has it, with its place.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _cut(text: str, hits: list[dict]) -> str:
    words = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for s in hits:
        out.append(text[at : words[s["start"]][0]])
        at = words[s["end"] - 1][1]
    return "".join([*out, text[at:]])


def remove_contamination(found: DataFrame, most: float = 0.8) -> DataFrame:
    """The result of :func:`find_contamination` with the ``hits`` cut out of ``text``.

    A document goes if more than the share ``most`` of its words are hits.
    """
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    make = lambda: lambda texts, hits: ([_cut(t, h) if h else t for t, h in zip(texts, hits)],)
    return derive(found.where(hit <= most * F.col("n_words")), ["text", "hits"], "text string", make)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document occur in the benchmark, and in which of its items."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (n_hit > 0).alias("contaminated"))
