"""The openings that conversations share, as the nodes of a prefix tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.digests import joined_digest
from tablecraft.session import scratch_dir


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) as the nodes that it passes.

    Returns ``conv_id``, ``depth`` (its number of turns) and ``path``: for each turn in order (by number, null first,
    then by role and text) the ``key`` of the opening up to there, two 64-bit hashes of its roles and texts and their places, and the
    UTF-8 ``bytes`` of the turn's text. A null role or text is empty. Rows without a ``conv_id`` are dropped.
    One row holds about 30 bytes for each turn of its conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.select("conv_id", F.row_number().over(order).alias("at"), "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = F.struct(F.bit_xor(F.xxhash64("at", "role", "text")).over(so_far).alias("a"), F.bit_xor(F.xxhash64("text", "role", "at")).over(so_far).alias("b"))
    steps = rows.select("conv_id", "at", key.alias("key"), F.octet_length("text").cast("long").alias("bytes"))
    path = F.transform(F.array_sort(F.collect_list(F.struct("at", "key", "bytes"))), lambda s: F.struct(s["key"].alias("key"), s["bytes"].alias("bytes")))
    return steps.groupBy("conv_id").agg(F.count("*").cast("int").alias("depth"), path.alias("path"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A node for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    The members of a node are the conversations that begin with it. Returns ``conv_id`` (the smallest member's), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes at or
    below it), ``saved_tokens`` (UTF-8 bytes that needn't be read again if each node at or below it is read once instead of
    once for each member) and ``ends_sha256`` (digest of the ids, in order, of members that end there).
    Conversations of ``conversations`` (conv_id) without a turn belong to the root alone. No conversation, no node.

    From the deepest level up, conversations that end there join the nodes that are left of the level below; what
    all of them share is grouped and counted, and loses its last turn. A level reads its own conversations
    and the last level's nodes only, each of which was written once.
    """
    spark, folder = turns.sparkSession, scratch_dir(turns.sparkSession, "trie")
    paths = conversation_paths(turns)
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(paths.select("conv_id"), "conv_id", "left_anti")
        paths = paths.union(silent.select("conv_id", F.lit(0), F.array().cast(paths.schema["path"].dataType)))
    paths.write.partitionBy("depth").parquet(f"{folder}/paths")
    paths = spark.read.schema(paths.schema).parquet(f"{folder}/paths")

    left = None
    for depth in range(paths.agg(F.max("depth")).first()[0] or 0, -1, -1):
        ended = paths.where(F.col("depth") == depth).select("path", "conv_id", *[F.lit(n).cast("long").alias(c) for c, n in (("n_convs", 1), ("children", 0), ("leaves", 0), ("saved", 0))])
        level = ended if left is None else ended.union(left)
        nodes = level.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("children").alias("n_children"),
            F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"),
            F.sum("saved").alias("saved"),
        )
        again = (F.col("n_convs") - 1) * F.coalesce(F.try_element_at("path", F.lit(-1))["bytes"], F.lit(0))
        at = f"{folder}/nodes/depth={depth}"
        nodes.withColumn("saved_tokens", F.col("saved") + again).drop("saved").write.parquet(at)
        shorter = F.slice("path", 1, max(depth - 1, 0))
        left = spark.read.parquet(at).select(shorter.alias("path"), "conv_id", "n_convs", F.lit(1).cast("long"), "n_leaves", "saved_tokens")

    nodes = spark.read.parquet(f"{folder}/nodes").select("*", *_last_key("path"))
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.where("depth > 0").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    deep = nodes.where("depth > 1").select("*", *[k.alias(f"parent_{c}") for c, k in zip("ab", _last_key(F.slice("path", 1, F.col("depth") - 1)))])
    top = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root and root[0])))
    ends = joined_digest(paths.select("conv_id", *_last_key("path")), ["a", "b"], ["conv_id"], F.col("conv_id"), ",", "ends_sha256")
    tree = deep.join(parents, ["parent_a", "parent_b"]).drop("parent_a", "parent_b").unionByName(top).join(ends, ["a", "b"], "left")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return tree.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))


def _last_key(path: str | Column) -> list[Column]:
    """The two hashes ``a`` and ``b`` of the opening at the end of a path; zeros for the empty one."""
    return [F.coalesce(F.try_element_at(path, F.lit(-1))["key"][c], F.lit(0)).alias(c) for c in "ab"]
