"""Conversation repair against exhaustive search, on conversations made up and damaged for these tests."""

import hashlib
import random
import re
from functools import lru_cache

from tablecraft.llm import conversation_repair as cr


def least_script(speakers, faults):
    """(cost, letters) of the cheapest edits, by trying every edit at every turn."""

    @lru_cache(None)
    def rest(i, place, inserts):
        options = []
        wanted, then = cr.NEXT[place]
        if i == len(speakers) and place in (cr.START, cr.ASSISTANT):
            options.append((0, ""))
        if inserts:
            options.append(add(3, "I", rest(i, then, inserts - 1)))
        if i < len(speakers):
            options.append(add(4, "D", rest(i + 1, place, 2)))
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                options.append(add(3 + more, "R", rest(i + 1, then, 2)))
                if speakers[i] == wanted[0] or (speakers[i] == "s" and place == cr.START):
                    options.append(add(more, "K", rest(i + 1, cr.SYSTEM if speakers[i] == "s" else then, 2)))
        return min(options, default=(10**6, ""))

    add = lambda cost, letter, tail: (cost + tail[0], letter + tail[1])
    return rest(0, cr.START, 2)


def test_edits_are_the_cheapest_and_first_in_order(monkeypatch):
    rng = random.Random(2)
    for part in (32, 3):  # whole, and in parts
        monkeypatch.setattr(cr, "PART", part)
        for _ in range(1500):
            n = rng.randint(1, 12)
            speakers, faults = "".join(rng.choices("sua-", [1, 4, 4, 1], k=n)), "".join(rng.choices("bdt-", [1, 1, 1, 5], k=n))
            edits = cr.cheapest_repair(speakers, faults)
            assert "".join(e for e, _ in edits) == least_script(speakers, faults)[1], (speakers, faults)


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(4)
    edits = cr.cheapest_repair("".join(rng.choices("ua", k=20_000)), "".join(rng.choices("bt-", [1, 1, 8], k=20_000)))
    assert sum(e != "I" for e, _ in edits) == 20_000


def test_report_and_repaired_texts(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", " Well"),
        (3, None, None, None), (3, None, "user", "\t \n"),
        (4, 1, "assistant", "Why?"), (None, 1, "user", "lost."),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, row int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id bigint")
    found = {r["conv_id"]: tuple(r)[1:] for r in cr.repair_report(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi.\nassistant:Hello!")),
        2: (3, 0, 1, 1, 1, 7, "KDK", digest("user:Hi.\nassistant: Well")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:\nassistant:Why?")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert cr.repair_report(turns.where("false"), ids.where("false")).count() == 0


def test_repaired_conversations_are_well_formed(spark):
    rng = random.Random(9)
    rows = [(i % 40, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "", None]), rng.choice(["Yes.", "No", "", " ", "é!", None])) for i in range(300)]
    marked = cr.mark_faults(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    repaired = cr.apply_repairs(marked, cr.plan_repairs(marked)).toPandas().sort_values(["conv_id", "place"])
    for _, turns in repaired.groupby("conv_id"):
        assert re.fullmatch("s?(ua)+", "".join(turns["role"].str[0]))
