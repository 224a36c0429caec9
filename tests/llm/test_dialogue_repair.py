"""Dialogue repair against a search over all edits; the dialogues are made up for the tests."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from starmart.llm import dialogues
from starmart.llm.digests import digest_lines

SOUND = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def search(turns):
    """Least cost and the alphabetically first audit, by trying every edit with up to two insertions before a turn."""

    @cache
    def best(i, state, inserted):
        found = []
        if i == len(turns):
            if state in (0, 3):
                found.append((0, ""))
        else:
            role, fault = turns[i]
            moves = [(4, "D", state)]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                moves += [(3 + extra, "R", to) for r, to in SOUND[state].items() if r in "ua"]
                moves += [(extra, "K", to) for r, to in SOUND[state].items() if r == role]
            found += [(cost + c, letter + a) for cost, letter, to in moves for c, a in [best(i + 1, to, 0)]]
        if inserted < 2:
            found += [(3 + c, "I" + a) for r, to in SOUND[state].items() if r in "ua" for c, a in [best(i, to, inserted + 1)]]
        return min(found, default=(10**9, ""))

    return best(0, 0, 0)


def test_edits_are_the_cheapest_and_first():
    pick = random.Random(4)
    for _ in range(4000):
        turns = [pick.choice("suuaa-") + pick.choice("----bdt") for _ in range(pick.randint(0, 12))]
        cost, edits = dialogues.cheapest_edits(turns)
        wanted = search(tuple(turns))
        assert (cost, "".join(edits).upper()) == (wanted if turns else (0, ""))


ROWS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "and then"),
    (2, None, "system", "Be kind."), (2, 7, "assistant", "Fine!"), (2, 8, "tool", None),
    (3, 0, None, " \n"),
    (None, 0, "user", "Lost."),
]


@pytest.mark.parametrize("bits", [0, 1, 12])
def test_faults_and_repaired_turns(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogues, "_PART_BITS", bits)
    turns = spark.createDataFrame([(*r, 1) for r in ROWS], "conv_id long, turn long, role string, text string, cost int")
    ordered = dialogues.order_turns(turns)
    plans = dialogues.plan_repairs(ordered)
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert sorted(tuple(r) for r in plans.select(columns).collect()) == [
        (1, 2, 0, 1, 1, 1, 8, "KKDD"), (2, 0, 1, 0, 0, 2, 7, "KIKD"), (3, 0, 1, 0, 0, 0, 4, "D"),
    ]
    repaired = dialogues.apply_repairs(ordered, plans)
    got = [tuple(r) for r in repaired.orderBy("place", "step").select("conv_id", "turn", "role", "text").collect()]
    assert got == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."),
        (2, None, "system", "Be kind."), (2, None, "user", ""), (2, 7, "assistant", "Fine!"),
    ]
    assert dialogues.plan_repairs(dialogues.order_turns(turns.limit(0))).count() == 0


def test_digests_of_ordered_lines(spark):
    rows = spark.range(5000).selectExpr("id % 7 AS k", "id AS n", "repeat('é', int(id % 5)) AS line")
    wanted = rows.groupBy("k").agg(F.array_sort(F.collect_list(F.struct("n", "line"))).alias("r")).select(
        "k", F.sha2(F.array_join(F.transform("r", lambda r: r["line"]), "\n"), 256).alias("sha256")
    )
    assert sorted(digest_lines(rows, "k", ["n"], "line").collect()) == sorted(wanted.collect())
