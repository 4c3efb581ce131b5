"""Near-duplicate documents: tensored MinHash banding, then exact links on full shingle sets."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import derive
from tablecraft.llm.components import connected_components
from tablecraft.session import checkpoint_dir, read_table

#: A table key joins two of so many collections, each of so many minhashes: 48 minhashes serve 120
#: tables of 6. Sets of similarity 0.8 then meet with a chance of 0.9998, closer ones more surely.
COLLECTIONS, MINHASHES = 16, 3

#: Shingles that are compared in one task; a larger group of similar documents is compared block by block.
BLOCK_SHINGLES = 1_000_000

_ODD = np.random.default_rng(20).integers(1, 2**63, COLLECTIONS * MINHASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingler(size: int):
    """A function from a text to its sorted distinct 64-bit shingle hashes.

    Words are what stands between ASCII white space, with A-Z in lower case. A text of fewer words
    than ``size`` is one shingle; one without words, or null, has none.
    """

    def shingles(text: str | None) -> np.ndarray:
        split = (text or "").encode().lower().split()
        if not split:
            return np.empty(0, np.uint64)
        ids, n = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split)), min(size, len(split))
        total = np.full(len(ids) - n + 1, n, np.uint64)
        for k in range(n):
            total = total * _STEP + ids[k : k + len(total)]
        return np.unique(_mix(total))

    return shingles


def collection_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each collection of minhashes of a set that isn't empty."""
    least = np.full(len(_ODD), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(_ODD, shingles[i : i + 4096]).min(axis=1))
    total = np.zeros(COLLECTIONS, np.uint64)
    for part in least.reshape(COLLECTIONS, MINHASHES).T:
        total = _mix(total * _STEP + part)
    return total


def _sketches(size: int):
    def make():
        shingles = shingler(size)

        def sketch(texts):
            sets = [shingles(t) for t in texts]
            digests = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets]
            return [len(x) for x in sets], digests, [collection_hashes(x).view(np.int64) if len(x) else None for x in sets]

        return sketch

    return make


def _table_keys(tables: list[tuple[int, int]]):
    """(key, id) of a document in each table, which is a pair of collections."""
    left, right = np.array(tables).T
    table = _mix((left * COLLECTIONS + right).astype(np.uint64) + np.uint64(1))

    def keys_of(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            hashes = batch.column(1).flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(-1, COLLECTIONS)
            for i in range(0, len(ids), 4000):
                keys = _mix(hashes[i : i + 4000, left] * _STEP + hashes[i : i + 4000, right] + table)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(ids[i : i + 4000], len(left)))], names=["key", "id"])

    return keys_of


def _bucket_links(batches):
    """Links each id to the first of its key, in rows sorted by key.

    A key may go on in the next partition: the first and last row of this one are returned with
    their key, and no second id.
    """
    first = last = None
    known = np.empty(0, [("a", np.int64), ("b", np.int64)])

    def rows(links, keys=None):
        return pa.RecordBatch.from_arrays([pa.array(links["a"]), pa.array(links["b"], mask=np.full(len(links), keys is not None)), pa.array(np.zeros(len(links), np.int64) if keys is None else keys, mask=np.full(len(links), keys is None))], names=["a", "b", "key"])

    hub = None
    for batch in batches:
        keys, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(keys):
            continue
        first = first or (int(keys[0]), int(ids[0]))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        hubs = ids[starts].copy()
        if last and last[0] == keys[0]:
            hubs[0] = hub
        heads = np.repeat(hubs, np.diff(np.append(starts, len(keys))))
        linked = np.flatnonzero(heads != ids)
        links = np.empty(len(linked), known.dtype)
        links["a"], links["b"] = heads[linked], ids[linked]
        known = np.unique(np.concatenate([known, links]))
        hub, last = int(hubs[-1]), (int(keys[-1]), int(ids[-1]))
        if len(known) > 2_000_000:
            yield rows(known)
            known = known[:0]
    if first:
        yield rows(known)
        ends = np.array([(first[1], 0), (hub, 0)], known.dtype)
        yield rows(ends, np.array([first[0], last[0]]))


def _meetings(sets: DataFrame, tables: list[tuple[int, int]]) -> DataFrame:
    """Links (a, b) that connect all ids of ``sets`` (id, hashes) with a key in common.

    Rows are dealt by ranges of key and id, so that a key with many ids spreads over tasks.
    """
    keys = sets.select("id", "hashes").mapInArrow(_table_keys(tables), "key bigint, id bigint")
    met = keys.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_bucket_links, "a bigint, b bigint, key bigint").checkpoint()
    ends = met.where("b is null").select("key", "a")
    return met.where("b is not null").select("a", "b").union(ends.join(ends.groupBy("key").agg(F.min("a").alias("b")), "key").select("a", "b"))


def exact_links(ids: np.ndarray, flat: np.ndarray, ends: np.ndarray, numerator: int, denominator: int) -> list[tuple[int, int]]:
    """A spanning forest of the graph that links sets whose similarity is at least ``numerator / denominator``.

    Set i is ``flat[ends[i]:ends[i + 1]]``. Similar sets share one of their rarest shingles, so only
    sets that do are compared. Sets already reached are not compared again.
    """
    n, sizes = len(ids), np.diff(ends)
    owner = np.repeat(np.arange(n), sizes)
    _, token, frequency = np.unique(flat, return_inverse=True, return_counts=True)
    order = np.lexsort((token, frequency[token], owner))
    token = token[order]  # each set's shingles, the rarest first
    rank = np.arange(len(token)) - ends[:-1][owner]
    prefix = sizes - -(-sizes * numerator // denominator) + 1

    def postings(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by = np.argsort(token[chosen], kind="stable")
        return owner[chosen][by], np.searchsorted(token[chosen][by], np.arange(len(frequency) + 1))

    def sharing(tokens: np.ndarray, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        docs, at = index
        begin, count = at[tokens], at[tokens + 1] - at[tokens]
        return docs[np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())]

    new = np.ones(n, bool)
    rare, every, left = postings(rank < prefix[owner]), postings(np.ones(len(token), bool)), n
    links = []
    for seed in np.argsort(-np.bincount(owner, frequency[token], n) / np.maximum(sizes, 1), kind="stable"):
        if not new[seed]:
            continue
        new[seed], queue = False, [int(seed)]
        while queue:
            i = queue.pop()
            own = token[ends[i] : ends[i + 1]]
            if not new[sharing(own[: prefix[i]], rare)].any():
                continue
            shared = np.bincount(sharing(own, every), minlength=n)
            near = np.flatnonzero(new & (shared * denominator >= (sizes + sizes[i] - shared) * numerator))
            new[near] = False
            links += [(int(ids[i]), int(ids[j])) for j in near]
            queue += near.tolist()
            if new.sum() < left // 2:  # what is left is searched in shorter lists
                left = int(new.sum())
                rest = new[owner]
                rare, every = postings(rest & (rank < prefix[owner])), postings(rest)
    return links


def _compare_block(numerator: int, denominator: int):
    def compare(table: pa.Table) -> pa.Table:
        column = table.column("shingles").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        flat = column.flatten().to_numpy(zero_copy_only=False)
        links = exact_links(table.column("id").to_numpy(), flat, ends, numerator, denominator)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, keep: list[str] | None = None) -> DataFrame:
    """The group of each row of ``docs`` (doc_id, text): texts linked by a similarity of ``percent`` or more.

    Adds ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is the row's own) to the columns ``keep``, by default the id. Similarity is that of the sets
    of ``shingle_words``-word shingles. Documents without words are linked with nothing. A row
    without an id is in no group and is kept; rows with the same id are one document. Input columns of the new names are replaced.

    Equal sets are one node from the start. Tables then name candidates, whose groups are compared
    exactly; a group of more than ``BLOCK_SHINGLES`` shingles is dealt into blocks, and every two
    blocks meet in a task of their own, which returns fewer links than it has documents.
    """
    checkpoint_dir(docs.sparkSession)
    kept = [c for c in (["doc_id"] if keep is None else keep) if c not in ("n_shingles", "component_id", "kept")]
    apart = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))  # so that no name clashes below
    sketches = derive(apart, ["text"], "n_shingles bigint, digest binary, hashes array<bigint>", _sketches(shingle_words), ["doc_id", "row"]).checkpoint()
    sets = sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").cast("long").alias("id"), F.first("n_shingles").alias("n"), F.first("hashes").alias("hashes")).checkpoint()

    # a few tables give most copies the same head, which stands for them in the others: a large
    # group of copies is then linked a few times, not once for every copy and table
    tables = list(combinations(range(COLLECTIONS), 2))
    few = tables[:: COLLECTIONS - 1]
    first = _meetings(sets, few)
    heads = first.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("head"))
    headed = sets.join(heads, F.col("id") == F.col("node"), "left").select(F.coalesce("head", "id").alias("id"), "hashes")
    groups = connected_components(first.union(_meetings(headed, [t for t in tables if t not in few])))

    weighed = groups.join(sets.select(F.col("id").alias("node"), "n"), "node")
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = groups.join(blocks, "component").select("component", F.col("node").alias("doc_id"), own.alias("own"), other.alias("other"))
    tasks = members.groupBy("doc_id").agg(F.collect_set(F.struct("component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))).alias("tasks"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(tasks, "doc_id")

    def make():
        shingles = shingler(shingle_words)
        return lambda texts: ([shingles(t).view(np.int64) for t in texts],)

    full = derive(texts, ["text"], "shingles array<bigint>", make, ["doc_id", "tasks"])
    compared = full.select(F.col("doc_id").alias("id"), "shingles", F.explode("tasks").alias("task")).groupBy("task").applyInArrow(_compare_block(percent, 100), "a bigint, b bigint")
    found = connected_components(compared).select(F.col("node").alias("id"), "component")

    named = sets.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    out = sketches.join(named, "digest", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return out.select(*[F.col(f"row.`{c}`") for c in kept], "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 percent alike."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=2)
