"""Repair dialogues whose turns are missing, blank, copied, cut off or given to the wrong speaker.

A sound dialogue is an optional system turn followed by pairs of a user and an assistant turn.  Each turn
is kept, deleted or given another role, and empty turns are inserted, at the least total cost.

The edits are paths through a lattice with one layer per turn and one node per state of the dialogue so
far.  Prices of the nodes come from an auction: a path grows from a node along its cheapest arc; where the
price of its last node is below that of the cheapest way on, the price rises and the path shrinks by that
node.  A path that reaches a node with a final price makes the prices of all its nodes final.  Layers are
auctioned from the last turn to the first, so a path never leaves its layer and the one behind it.  Final
prices are costs to the end, and the arcs whose cost equals the difference in price are those of the
cheapest repairs.  Following the alphabetically first of these arcs gives the one that is chosen.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns
from starmart.session import cut_lineage

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: State after a turn, by the state before it and the turn's role.  In 0 nothing was said yet, in 0 and 3
#: the dialogue may end.
NEXT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
LAST_STATES = (0, 3)

#: Turns of one dialogue whose codes are gathered in one task at first.
_PART_BITS = 12
_WHITE = " \t\n\x0b\x0c\r"


@cache
def _arcs(turn: str | None, state: int) -> tuple[tuple[str, int, bool, int], ...]:
    """Edit, cost, whether it uses up the turn, and the next state; `turn` is a role and a fault, or None at the end.

    Edits that give a turn to the assistant are in lower case.
    """
    speaker = "u" if (state, "u") in NEXT_STATE else "a"
    change = str.upper if speaker == "u" else str.lower
    arcs = [(change("I"), INSERT, False, NEXT_STATE[state, speaker])]
    if turn is None:
        return (*arcs, ("", 0, True, state)) if state in LAST_STATES else tuple(arcs)
    role, fault = turn
    arcs.append(("D", DELETE, True, state))
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        arcs.append((change("R"), RELABEL + extra, True, NEXT_STATE[state, speaker]))
        if (state, role) in NEXT_STATE:
            arcs.append(("K", extra, True, NEXT_STATE[state, role]))
    return tuple(arcs)


@cache
def auction_layer(turn: str | None, ahead: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Final prices of a turn's nodes, and from each node the first cheapest edits with the state they lead to.

    `ahead` holds the final prices of the next layer.  Only a few combinations of arguments occur.
    """
    prices, final = [min(ahead)] * 4, set()

    def worth(arc):
        return arc[1] + (ahead if arc[2] else prices)[arc[3]]

    for origin in range(4):
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            best = min(_arcs(turn, node), key=worth)
            if prices[node] < worth(best):
                prices[node] = worth(best)
                path = path[:-1] or [origin]
            elif best[2]:
                break
            else:
                path.append(best[3])
        final.update(path)

    edits = []
    for state in range(4):
        letters, used = "", False
        while not used:
            tight = (arc for arc in _arcs(turn, state) if worth(arc) == prices[state])
            letter, _, used, state = min(tight, key=lambda arc: arc[0].upper())
            letters += letter
        edits.append((letters, state))
    return tuple(prices), tuple(edits)


def cheapest_edits(turns: list[str]) -> tuple[int, list[str]]:
    """Cost and edits of the cheapest repair: one text per turn, the last one with what follows it.

    Each turn is its role's initial (`s`, `u`, `a` or another character) and its fault: `b` blank, `d`
    duplicate, `t` truncated, or another character.
    """
    prices, edits = auction_layer(None, (0, 0, 0, 0))
    layers, cost = [edits], 0
    for turn in reversed(turns):
        least = min(prices)
        cost += least
        prices, edits = auction_layer(turn, tuple(p - least for p in prices))
        layers.append(edits)
    state, chosen = 0, []
    for edits in reversed(layers):
        letters, state = edits[state]
        chosen.append(letters)
    end = chosen.pop()
    if chosen:
        chosen[-1] += end
    return cost + prices[0], chosen


def order_turns(turns: DataFrame) -> DataFrame:
    """The turns with a number `place` that grows with dialogue, turn (nulls first), role and text.

    A null role or text counts as one space.  Turns without a dialogue id belong to none and are left out.
    The rows are dealt by ranges of their order, so a huge dialogue is spread over many tasks.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    ranged = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    ordered = ranged.sortWithinPartitions("conv_id", "turn", "role", "text")
    return cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()))


def _find_faults(ordered: DataFrame) -> DataFrame:
    """`conv_id`, `place` and a code for each turn: initial of its role, then its first fault or `-`."""
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    rows = ordered.select("conv_id", "place", "role", last.alias("last"), F.sha2("text", 256).alias("digest"))
    said = ["conv_id", "role", "digest"]
    again = rows.groupBy(*said).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = (
        F.when(F.col("last") == "", "b")
        .when(F.col("place") > F.col("first"), "d")
        .when(~F.col("last").isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    return rows.join(again, said, "left").select("conv_id", "place", F.concat(known, fault).alias("code"))


def _plan(all_codes: pa.Array, parts: pa.Array) -> list[list]:
    out: list[list] = [[] for _ in range(6)]
    for codes, dialogue in zip(all_codes.to_pylist(), parts.to_pylist()):
        turns = [codes[i : i + 2] for i in range(0, len(codes), 2)]
        cost, edits = cheapest_edits(turns)
        roles, faults = codes[::2], codes[1::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        done, pieces = 0, []
        for part in dialogue:
            pieces.append({"first": part["first"], "edits": edits[done : done + part["n"]]})
            done += part["n"]
        for column, value in zip(out, [*(faults.count(f) for f in "bdt"), illegal, cost, pieces], strict=True):
            column.append(value)
    return out


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row per dialogue of `order_turns`: its faults, and the cost and edits of the cheapest repair.

    `gaps` counts the turn numbers missing between the first and the last one.  A turn counts under its
    first fault: `blank`; `duplicate` of an earlier turn's role and text; `truncated`, with a last character
    other than `.`, `!` and `?`.  `illegal` counts neighbours that can't follow each other.  `audit` holds
    the initials of all edits (Keep, Rerole, Delete, Insert).  `pieces` lists the edits by turn.

    Only two characters of each turn are gathered by dialogue, first in parts of bounded length.
    """
    part = F.shiftright("place", _PART_BITS)
    parts = (
        _find_faults(ordered)
        .groupBy("conv_id", part.alias("part"))
        .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("rows"))
        .select("conv_id", "first", F.array_join(F.transform("rows", lambda r: r["code"]), "").alias("codes"))
    )
    dialogues = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("parts")).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["codes"]), "").alias("codes"),
        F.transform("parts", lambda p: F.struct(p["first"].alias("first"), (F.length(p["codes"]) / 2).cast("int").alias("n"))).alias("parts"),
    )
    schema = (
        "blank long, duplicate long, truncated long, illegal long, cost long, "
        "pieces array<struct<first: long, edits: array<string>>>"
    )
    planned = add_columns(dialogues, ["codes", "parts"], schema, lambda: _plan).drop("codes", "parts")
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    letters = F.array_join(F.transform("pieces", lambda p: F.array_join(p["edits"], "")), "")
    return planned.join(numbers, "conv_id").withColumn("audit", F.upper(letters))


def apply_repairs(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired dialogues, in order of `place`, then `step`.

    Inserted turns have an empty text and no turn number.
    """
    edits = plans.select("conv_id", F.explode("pieces").alias("piece")).select(
        "conv_id", "piece.first", F.posexplode("piece.edits").alias("k", "edits")
    )
    steps = F.transform(F.sequence(F.lit(1), F.length("edits")), lambda i: F.substring(F.col("edits"), i, F.lit(1)))
    rows = ordered.join(
        edits.select("conv_id", (F.col("first") + F.col("k")).alias("place"), steps.alias("edits")), ["conv_id", "place"]
    ).select("*", F.posexplode("edits").alias("step", "edit"))
    inserted = F.col("edit").isin("I", "i")
    role = F.when(F.col("edit").isin("R", "I"), "user").when(F.col("edit").isin("r", "i"), "assistant").otherwise(F.col("role"))
    return rows.where("edit != 'D'").select(
        "conv_id",
        "place",
        "step",
        F.when(~inserted, F.col("turn")).alias("turn"),
        role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
