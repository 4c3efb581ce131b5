"""Dialogues as training examples from the view of each participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import read_table


def rotate_perspectives(turns: DataFrame, context_role: str = "system") -> DataFrame:
    """Every dialogue of ``turns`` (conv_id, turn, role, text) once for each participant.

    Returns a row per ``perspective`` and turn, with the ``role`` that the turn then has, the
    ``name`` of its speaker, its rendered ``text``, ``trained``: whether a model learns it, and
    ``trained_from``: the character of ``text`` from which on it does, past the mark of the role. The
    participant of the perspective is the assistant and the only one who is learnt; others are users,
    named before their words. Turns of ``context_role`` are instructions and belong to no one. In the
    order of ``turn``, the texts of a perspective form the whole dialogue.

    A ``<|`` in what was said is parted by a space, so that no speaker can write a mark.

    Turns stay rows, however long a dialogue is. A null text is empty; a turn without a role is an
    unnamed user's. Repeated turns stay. Dialogues without an id, or without a participant, have no
    perspective. Other columns are dropped.
    """
    speakers = turns.where(F.col("role") != context_role).select("conv_id", F.col("role").alias("perspective")).distinct()
    own = F.coalesce(F.col("role") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("role") == context_role, "system").otherwise("user")
    words = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    said = F.when(role == "user", F.concat(F.coalesce(F.concat(F.replace("role", F.lit("<|"), F.lit("< |")), F.lit(": ")), F.lit("")), words)).otherwise(words)
    mark = F.concat(F.lit("<|"), role, F.lit("|>\n"))
    rendered = F.concat(mark, said, F.lit("\n<|end|>\n"))
    return turns.join(speakers, "conv_id").select("conv_id", "perspective", "turn", role.alias("role"), F.col("role").alias("name"), rendered.alias("text"), own.alias("trained"), F.when(own, F.length(mark)).alias("trained_from"))


def dialogue_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations"))
