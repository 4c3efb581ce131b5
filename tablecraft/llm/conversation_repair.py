"""Repair of damaged conversations with the fewest, cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.digests import joined_digest
from tablecraft.session import scratch_dir

#: What the edits cost: delete a turn, insert an empty one, keep one, give it another role.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}

#: What a turn that breaks off costs unless it is deleted.
UNFINISHED = 3

#: Where a well-formed conversation can be: at its start, after a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)

#: The speaker who may follow, and the place reached by that.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}

#: Turns that are searched together; a longer conversation is searched part by part.
PART = 32

#: White space, and the end of a complete turn.
BLANK, FINISHED = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"


def mark_faults(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` (conv_id, turn, role, text) in order, with what is wrong with each.

    Returns ``conv_id``, ``row`` (from 0 by turn, null first, then by role and text), ``turn``, ``role``,
    ``text``, and as 0 or 1: the row's first fault of ``blank`` (nothing but white space), ``duplicate``
    (role and text occur earlier in the conversation) and ``truncated`` (no ``.!?`` at its end); ``illegal``, if
    the speaker can't follow the one before; ``new_turn``, if the turn's number is its first. Speakers are told by
    the first letter of their role. A null role or text is empty. Rows without a ``conv_id`` are dropped.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("row")
    speakers = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    rows = rows.select(
        "*",
        (F.row_number().over(order) - 1).alias("row"),
        F.coalesce(~speakers.isin("su", "ua", "au"), F.lit(False)).cast("int").alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).cast("int").alias("new_turn"),
    )
    blank, repeated = ~F.col("text").rlike(BLANK), F.row_number().over(same) > 1
    fault = F.when(blank, "blank").when(repeated, "duplicate").when(~F.col("text").rlike(FINISHED), "truncated").otherwise("none")
    rows = rows.withColumn("fault", fault)
    return rows.select("conv_id", "row", "turn", "role", "text", *[(F.col("fault") == f).cast("int").alias(f) for f in ("blank", "duplicate", "truncated")], "illegal", "new_turn")


def _search(rows: list[tuple[str, str]], start: int, after: list[int]) -> tuple[list[tuple[str, int]], int]:
    """The cheapest edits, each with the place it leads to, from ``start`` through all ``rows``, and what they cost.

    ``rows`` are pairs of a speaker's first letter and a fault's; ``after`` is what the rest
    of the conversation costs from each place. Iterative-deepening A*: a depth-first search tries
    the edits in the order of their letters and gives up beyond a bound, which then rises
    to the least cost that exceeded it. ``need`` remembers from every state that failed what it
    takes at least, so no state is searched twice with the same means.
    """
    forced = [0]
    for _, fault in reversed(rows):
        forced.append(forced[-1] + (COSTS["D"] if fault in "bd" else min(UNFINISHED, COSTS["D"]) if fault == "t" else 0))
    need = [[f + min(after)] * 4 for f in reversed(forced)]
    need[-1] = after
    path: list[tuple[str, int]] = []

    def edits(i: int, place: int) -> Iterator[tuple[str, int, int, int]]:
        speaker, fault = rows[i]
        wanted, then = NEXT[place]
        yield "D", COSTS["D"], i + 1, place
        yield "I", COSTS["I"], i, then
        if fault not in "bd":
            more = UNFINISHED if fault == "t" else 0
            if speaker == wanted[0]:
                yield "K", COSTS["K"] + more, i + 1, then
            elif speaker == "s" and place == START:
                yield "K", COSTS["K"] + more, i + 1, SYSTEM
            yield "R", COSTS["R"] + more, i + 1, then

    def reaches_end(i: int, place: int, means: int) -> bool:
        if i == len(rows):
            return True  # ``need`` has let it pass
        least = need[i][place] + 1_000_000
        for edit, cost, j, then in edits(i, place):
            if cost + need[j][then] <= means:
                path.append((edit, then))
                if reaches_end(j, then, means - cost):
                    return True
                path.pop()
            least = min(least, cost + need[j][then])
        need[i][place] = max(need[i][place], least)
        return False

    while rows and not reaches_end(0, start, need[0][start]):
        pass  # the search has raised the bound
    return path, need[0][start]


def cheapest_repair(speakers: str, faults: str) -> list[tuple[str, int]]:
    """Edits that turn a conversation into an optional system turn and pairs of a user's and an assistant's, or nothing.

    ``speakers`` holds the first letter of each turn's role (any other character if there is none) and ``faults``
    ``b``, ``d``, ``t`` or ``-`` for blank, duplicate, truncated or none. Returns each edit's letter (Delete, Insert, Keep,
    Rerole) and the place in the conversation that it leads to. Of equally cheap repairs, the first in alphabetical order counts.

    Parts of ``PART`` turns are searched from the last to the first, each from every place where it may begin,
    with the exact cost of what follows, so the work grows with the length of the conversation.
    """
    after, found = [0, 2 * COSTS["I"], COSTS["I"], 0], []
    for first in range((len(speakers) - 1) // PART * PART, -1, -PART):
        rows = list(zip(speakers[first : first + PART], faults[first : first + PART]))
        tried = [_search(rows, place, after) for place in (range(4) if first else [START])]
        found.append([path for path, _ in tried])
        after = [cost for _, cost in tried]
    place, edits = START, []
    for part in reversed(found):
        edits += part[place]
        place = edits[-1][1]
    while place in (SYSTEM, USER):
        place = NEXT[place][1]
        edits.append(("I", place))
    return edits


def plan_repairs(marked: DataFrame) -> DataFrame:
    """The edits of every conversation of :func:`mark_faults`, one row each.

    Returns ``conv_id``, ``place`` (from 0, in order), ``row`` (of the turn; null if one is inserted), ``edit``, ``cost`` and
    ``new_role`` (of inserted turns and those whose role changes). A task holds two characters for each turn of a conversation, not its text.
    """
    fault = F.when(F.col("blank") == 1, "b").when(F.col("duplicate") == 1, "d").when(F.col("truncated") == 1, "t").otherwise("-")
    speaker = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    codes = marked.select("conv_id", "row", speaker.alias("speaker"), fault.alias("fault")).repartition("conv_id").sortWithinPartitions("conv_id", "row")
    kind = marked.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, speakers, faults, known = None, [], [], {}

        def repaired() -> list:
            key = "".join(speakers), "".join(faults)
            edits = known.get(key) or cheapest_repair(*key)
            if len(speakers) <= PART:  # short conversations repeat their patterns
                if len(known) > 10_000:
                    known.clear()
                known[key] = edits
            rows, costs, row = [], [], 0
            for edit, _ in edits:
                rows.append(None if edit == "I" else row)
                costs.append(COSTS[edit] + (UNFINISHED if edit in "KR" and faults[row] == "t" else 0))
                row += edit != "I"
            roles = [None if edit in "DK" else "user" if then == USER else "assistant" for edit, then in edits]
            return [current] * len(edits), range(len(edits)), rows, [edit for edit, _ in edits], costs, roles

        def flush(done: list) -> pa.RecordBatch:
            types = conv_type, pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.string()
            columns = [pa.array([v for part in column for v in part], t) for column, t in zip(zip(*done), types)]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "row", "edit", "cost", "new_role"])

        conv_type = None
        for batch in batches:
            conv_type, done = batch.schema.field(0).type, []
            for conv_id, speaker, fault in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)]):
                if conv_id != current and speakers:
                    done.append(repaired())
                    speakers, faults = [], []
                current = conv_id
                speakers.append(speaker)
                faults.append(fault)
            if done:
                yield flush(done)
        if speakers:
            yield flush([repaired()])

    return codes.mapInArrow(run, f"conv_id {kind}, place int, row int, edit string, cost int, new_role string")


def apply_repairs(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place``, ``edit``, ``role``, ``text`` of every turn that is left, inserted ones empty."""
    rows = edits.where("edit <> 'D'").join(marked.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left")
    return rows.select("conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the result for each ``conv_id`` of ``conversations``, once each.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose speakers can't follow each other, ``audit`` holds the
    letters of the edits in order, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. A conversation
    without a row in ``turns`` has zeros, an empty audit and the digest of an empty text. Rows without a ``conv_id`` are dropped.
    """
    spark, folder = turns.sparkSession, scratch_dir(turns.sparkSession, "repair")
    mark_faults(turns).write.parquet(folder)  # read several times below, mostly without the texts
    marked = spark.read.parquet(folder)
    edits = plan_repairs(marked)
    script = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "edit"))), lambda e: e["edit"]), "")
    faults = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.sum("new_turn")).alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    )
    audits = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), script.alias("audit"))
    digests = joined_digest(apply_repairs(marked, edits), ["conv_id"], ["place"], F.concat_ws(":", "role", "text"), "\n", "repaired_sha256")
    report = conversations.select("conv_id").where("conv_id is not null").distinct()
    for part in (faults, audits, digests):
        report = report.join(part, "conv_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return report.select(
        "conv_id",
        *[zero(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
