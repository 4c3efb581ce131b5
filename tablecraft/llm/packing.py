"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import derive
from tablecraft.llm.tokens import shared_encoder
from tablecraft.session import read_table


class OpenBins:
    """Bounded-space best fit: at most ``limit`` bins are open, indexed by free space in a bitset.

    A piece goes to the open bin that it fills best. Without one that holds it a new bin opens,
    for which the fullest closes when ``limit`` are open.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_sizes = 0  # bit n is set if an open bin has n places left
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            self.free_sizes &= ~(1 << free)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes a piece of ``length``, and where in the bin it starts."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.made
            self.made += 1
        if rest := free - length:
            if self.open == self.limit:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free[rest].append(number)
            self.free_sizes |= 1 << rest
            self.open += 1
        return number, self.capacity - free


def pack_sequences(docs: DataFrame, tokenizer_file: str, length: int = 2048, open_bins: int = 1024, keep: list[str] | None = None, remember: int = 600_000) -> DataFrame:
    """Cut documents into pieces of at most ``length`` tokens and pack the pieces into sequences.

    Returns the columns ``keep`` (all by default) once per piece, with ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``tokens`` (little-endian unsigned 32-bit ids),
    ``sequence_id`` and ``offset``. Only documents longer than ``length`` are cut. Each task packs
    the rows that it reads, longest first among each ``open_bins`` of them, and holds no tokens of earlier
    batches. Null and empty texts are the end id alone. Input columns of these names are replaced.
    Python workers keep up to twice ``remember`` encoded words, of about 200 bytes each, between tasks.
    """

    def make():
        encode, bins = shared_encoder(tokenizer_file, remember), OpenBins(length, open_bins)
        first, size = TaskContext.get().partitionId() << 32, 4 * length

        def work(texts):
            pieces = []
            # as many documents at a time as bins may be open: more long pieces would close bins early
            for i in range(0, len(texts), open_bins):
                new = [[{"piece": at // size, "start": at // 4, "tokens": ids[at : at + size]} for at in range(0, len(ids), size)] for ids in encode(texts[i : i + open_bins])]
                for piece in sorted((p for doc in new for p in doc), key=lambda p: -len(p["tokens"])):
                    number, piece["offset"] = bins.place(len(piece["tokens"]) // 4)
                    piece["sequence_id"] = first + number
                pieces += new
            return (pieces,)

        return work

    names = ["piece", "start", "tokens", "sequence_id", "offset"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in [*names, "pieces"]]
    packed = derive(docs, ["text"], "pieces array<struct<piece:int,start:bigint,tokens:binary,sequence_id:bigint,offset:bigint>>", make, kept)
    return packed.select(*[F.col(f"`{c}`") for c in kept], F.inline("pieces"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2048 tokens, with a checksum of its ids instead of them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_sequences(read_table(spark, base_dir, "documents"), path, keep=["doc_id"])
    length = (F.octet_length("tokens") / 4).cast("long")
    return packed.select("doc_id", "piece", "start", length.alias("length"), F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
