"""Packing of tokenised documents into training sequences that keep the order of the text."""

from __future__ import annotations

import os
from collections import deque
from itertools import pairwise

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import derive
from tablecraft.llm.tokens import shared_encoder
from tablecraft.session import read_table

#: Closes every document.
END = 1

#: Characters of text whose tokens are cut into sequences at a time; bounds a task's memory.
CHARACTERS = 4_000_000

#: What it costs, in tokens of padding, to end a sequence with a document, with a sentence, and anywhere else.
PENALTIES = (1, 8, 64)

#: Within a sentence longer than ``LONG`` tokens, a sequence may end at every ``STEP``-th.
LONG, STEP = 128, 16

#: Shorter sequences count as padded even if they are a power of two long: each costs the trainer a row.
SHORTEST = 128


def possible_cuts(ends_document: np.ndarray, ends_sentence: np.ndarray, penalties: tuple[int, int, int] = PENALTIES) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end in a row of tokens, as numbers of tokens before the cut, and what each cut costs.

    Both arguments hold a flag per token. The first cut, before all tokens, is free.
    """
    natural = np.concatenate([[0], np.flatnonzero(ends_document | ends_sentence) + 1])
    gaps = np.diff(natural)
    inner = [np.arange(at + STEP, at + gap, STEP) for at, gap in zip(natural[:-1][gaps > LONG], gaps[gaps > LONG])]
    cuts = np.sort(np.concatenate([natural, *inner]))
    last = cuts[1:] - 1
    costs = np.where(ends_document[last], penalties[0], np.where(ends_sentence[last], penalties[1], penalties[2]))
    return cuts, np.concatenate([[0], costs])


def cheapest_cuts(cuts: np.ndarray, costs: np.ndarray, length: int = 2048, shortest: int = SHORTEST) -> list[int]:
    """Those of ``cuts`` between which all tokens form sequences with the least padding and penalties.

    A sequence shorter than ``length`` is padded to it, unless its own length is a power of two from
    ``shortest`` on. The best last sequence before a cut starts either where the cost so far, less the
    tokens that save padding, is least, which a monotone queue over the last ``length`` tokens
    knows, or exactly a power of two before. Cuts must be at most ``length`` tokens apart.
    """
    ends, starts = [cuts[:0]], [cuts[:0]]  # of the sequences that need no padding
    for size in [1 << k for k in range(length.bit_length()) if shortest <= 1 << k <= length]:
        at = np.searchsorted(cuts, cuts - size)  # the cut itself is there for sizes beyond the first token
        hits = np.flatnonzero(cuts[at] == cuts - size)
        ends.append(hits)
        starts.append(at[hits])
    ends, starts = np.concatenate(ends), np.concatenate(starts)
    order = np.argsort(ends, kind="stable")
    unpadded = zip([*ends[order].tolist(), len(cuts)], [*starts[order].tolist(), 0])
    end, k = next(unpadded)
    places, best, came_from = cuts.tolist(), [0], [0]
    queue = deque([0])  # cuts with rising cost so far + place
    keys = [0]  # that sum, by cut
    first = 0  # in the queue
    for i, (place, cost) in enumerate(zip(places[1:], costs[1:].tolist()), 1):
        while places[first] < place - length:
            queue.popleft()
            first = queue[0]
        start, least = first, keys[first] + length - place
        while end == i:
            if best[k] < least:
                least, start = best[k], k
            end, k = next(unpadded)
        least += cost
        best.append(least)
        came_from.append(start)
        key = least + place
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        if not queue:
            first = i
        keys.append(key)
        queue.append(i)
    path = [len(places) - 1]
    while path[-1]:
        path.append(came_from[path[-1]])
    return [places[i] for i in reversed(path)]


def _portions(texts: list[str | None]) -> list[list[str | None]]:
    """``texts`` in order, in lists of about ``CHARACTERS`` each."""
    portions, size = [[]], 0
    for text in texts:
        if size > CHARACTERS:
            portions.append([])
            size = 0
        portions[-1].append(text)
        size += len(text or "")
    return portions


def pack_in_order(docs: DataFrame, tokenizer_file: str, length: int = 2048, penalties: tuple[int, int, int] = PENALTIES, keep: list[str] | None = None, remember: int = 600_000) -> DataFrame:
    """Cut the running text of all documents into sequences of at most ``length`` tokens.

    Neighbouring documents stay neighbours, in the order in which a task reads them. Sequences end
    where padding and ``penalties`` (for a cut after a document, after a sentence, and elsewhere) sum
    to the least; trainers pad a sequence to ``length`` unless it is a power of two long.

    Returns the columns ``keep`` (all by default) once per piece of a document, with ``start`` (tokens
    of the document before it), ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens`` (of the
    whole document), ``sequence_id`` and ``offset`` (place in the sequence). Null and empty texts are the end id
    alone. Rows without an id and repeated rows are documents like others. Input columns of these names are replaced.
    """
    if length < LONG:
        raise ValueError(f"sequences must have room for at least {LONG} tokens")

    def make():
        encoder, made = shared_encoder(tokenizer_file, remember), TaskContext.get().partitionId() << 32

        def pack(texts):
            nonlocal made
            ids = encoder(texts, END)
            stops = np.cumsum([len(x) // 4 for x in ids])
            raw = b"".join(ids)
            ends = np.zeros(stops[-1], bool)
            ends[stops - 1] = True
            sequences = cheapest_cuts(*possible_cuts(ends, encoder.ends_sentence[np.frombuffer(raw, "<u4")], penalties), length)
            borders = np.union1d(sequences, stops)
            doc = np.searchsorted(stops, borders[:-1], "right")
            sequence = np.searchsorted(sequences, borders[:-1], "right") - 1
            firsts, sizes = np.concatenate([[0], stops[:-1]]), np.diff(stops, prepend=0)
            pieces = [[] for _ in texts]
            places = zip(pairwise(borders.tolist()), doc.tolist(), (borders[:-1] - firsts[doc]).tolist(), sizes[doc].tolist(), sequence.tolist(), (borders[:-1] - np.array(sequences)[sequence]).tolist())
            for (a, b), d, start, size, number, offset in places:
                pieces[d].append({"start": start, "tokens": raw[4 * a : 4 * b], "doc_tokens": size, "sequence_id": made + number, "offset": offset})
            made += len(sequences) - 1
            return pieces

        return lambda texts: ([doc for portion in _portions(texts) for doc in pack(portion)],)

    names = ["start", "tokens", "doc_tokens", "sequence_id", "offset"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in [*names, "pieces"]]
    packed = derive(docs, ["text"], "pieces array<struct<start:bigint,tokens:binary,doc_tokens:bigint,sequence_id:bigint,offset:bigint>>", make, kept)
    return packed.select(*[F.col(f"`{c}`") for c in kept], F.inline("pieces"))


def documents_in_order(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's place in sequences of running text, with a checksum of its ids instead of them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_in_order(read_table(spark, base_dir, "documents"), path, keep=["doc_id"])
    length = (F.octet_length("tokens") / 4).cast("long")
    return packed.select("doc_id", "start", length.alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
