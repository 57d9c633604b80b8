"""Repair of the structure of conversations: the cheapest edits that make turns alternate, found in linear space.

A repaired conversation is empty, or has user and assistant in turns, with a system message before them at most. Four
states follow the roles so far: none, system, ...user, ...assistant. Costs of all four are carried forwards from the
start of a conversation and backwards from its end. Where they meet in the middle, the state on the cheapest way is
chosen, and of equally cheap ways the one whose edits come first in the alphabet. Both halves are then solved alike,
so memory holds a few cost vectors, not a table of all turns by all states.

The turns of one conversation may be many. They are dealt to blocks by range, each block is summed up by its costs from
every state to every state, and once the states at the borders are known, blocks are repaired independently.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from riverbank.llm.columns import SPACE
from riverbank.llm.tables import saved, shuffle_partitions

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: For a truncated turn that stays.
TRUNCATED_COST = 5
#: The state that a role's initial leads to from each state.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The role that may follow each state and can be given to a turn.
WANTED = "uuau"
STATES = range(len(WANTED))
NEVER = 1 << 40
#: Turns are told apart by a code: 0 must go; the others give the role's initial (see _KINDS) and whether it is truncated.
_KINDS = "sua"
#: Conversations that a worker remembers, by their codes, up to this many turns each.
REMEMBERED, SHORT = 100_000, 32


class Edit(NamedTuple):
    """What is done at one turn: letters for the inserted turns before it and for itself, and the initials of the roles."""

    letters: str
    initials: str
    state: int
    cost: int


def _edits(code: int, state: int) -> list[Edit]:
    found, letters, initials, cost = [], "", "", 0
    for _ in range(3):
        found.append(Edit(letters + DELETE, initials + "-", state, cost + COST[DELETE]))
        if code:
            kind, truncated = divmod(code - 1, 2)
            stay = cost + truncated * TRUNCATED_COST
            initial = _KINDS[kind : kind + 1]
            if state in NEXT.get(initial, ()):
                found.append(Edit(letters + KEEP, initials + initial, NEXT[initial][state], stay))
            found.append(Edit(letters + REROLE, initials + WANTED[state], NEXT[WANTED[state]][state], stay + COST[REROLE]))
        letters, initials, cost, state = letters + INSERT, initials + WANTED[state], cost + COST[INSERT], NEXT[WANTED[state]][state]
    return found


EDITS = [[_edits(code, state) for state in STATES] for code in range(2 * len(_KINDS) + 3)]
#: Turns inserted after the last one, by state.
ENDING = ["", "ua", "a", ""]
END_COSTS = tuple(len(x) * COST[INSERT] for x in ENDING)


def _forwards(codes: bytes, state: int) -> list[int]:
    """The least cost of each state after the turns."""
    costs = [0 if s == state else NEVER for s in STATES]
    for code in codes:
        after = [NEVER] * len(costs)
        for before, edits in zip(costs, EDITS[code]):
            for e in edits:
                after[e.state] = min(after[e.state], before + e.cost)
        costs = after
    return costs


def _backwards(codes: bytes, goal) -> list[tuple[int, int]]:
    """Of each state before the turns: the least cost to the goal, and the state after them on the way chosen."""
    found = [(cost, state) for state, cost in enumerate(goal)]
    for code in reversed(codes):
        found = [min((e.cost + found[e.state][0], e.letters, found[e.state][1]) for e in edits)[::2] for edits in EDITS[code]]
    return found


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in STATES)


def _solved(codes: bytes, state: int, goal: tuple[int, ...]) -> list[Edit]:
    if len(codes) < 2:
        return [min(EDITS[code][state], key=lambda e: (e.cost + goal[e.state], e.letters)) for code in codes]
    left, right = codes[: len(codes) // 2], codes[len(codes) // 2 :]
    after = [cost for cost, _ in _backwards(right, goal)]
    totals = [a + b for a, b in zip(_forwards(left, state), after)]
    best = [s for s in STATES if totals[s] == min(totals)]
    crossing = best[0] if len(best) == 1 else _backwards(left, [after[s] if s in best else NEVER for s in STATES])[state][1]
    return _solved(left, state, _only(crossing)) + _solved(right, crossing, goal)


_remembered = lru_cache(maxsize=REMEMBERED)(_solved)


def least_edits(codes: bytes, state: int = 0, goal: tuple[int, ...] = END_COSTS) -> list[Edit]:
    """The cheapest edit of each turn that leads from ``state`` to the goal, given as the cost of each state at the end."""
    return (_remembered if len(codes) <= SHORT else _solved)(codes, state, goal)


def _block_costs(codes: bytes) -> list[tuple[int, int]]:
    """From each state to each state: the least cost, and the rank of its edits in the alphabet among those of the same start."""
    table = [[(0 if s == t else NEVER, 0) for t in STATES] for s in STATES]
    for code in reversed(codes):
        new = []
        for edits in EDITS[code]:
            ways = [min((e.cost + table[e.state][t][0], e.letters, table[e.state][t][1]) for e in edits) for t in STATES]
            order = sorted({way[1:] for way in ways})
            new.append([(min(way[0], NEVER), order.index(way[1:])) for way in ways])
        table = new
    return [cell for row in table for cell in row]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [zip(*_block_costs(bytes(codes))) for codes in batch["codes"].to_pylist()]
        columns = [pa.array(map(list, x), pa.list_(pa.int64())) for x in zip(*found)]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["block"], *columns], ["id", "block", "costs", "ranks"])


def _borders(table: pa.Table) -> pa.Table:
    """The state before each block of a conversation, and the costs of the states after it."""
    table = table.sort_by("block")
    costs, ranks = (np.array(table[c].to_pylist()).reshape(-1, len(STATES), len(STATES)) for c in ("costs", "ranks"))
    goals = [np.array(END_COSTS)]
    for cost in costs[:0:-1]:
        goals.append((cost + goals[-1]).min(axis=1))
    state, states, ends = 0, [], []
    for cost, rank, goal in zip(costs, ranks, reversed(goals)):
        states.append(state)
        state = min(STATES, key=lambda t: (cost[state, t] + goal[t], rank[state, t]))
        ends.append(_only(state))
    ends[-1] = END_COSTS
    return pa.table([table["id"], table["block"], pa.array(states, pa.int32()), pa.array(ends, pa.list_(pa.int64()))], ["id", "block", "state", "goal"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, initials, costs = [], [], []
        for codes, state, goal in zip(*(batch[c].to_pylist() for c in ("codes", "state", "goal"))):
            edits = least_edits(bytes(codes), state, tuple(goal))
            # turns that end the conversation follow its last block only
            ending = ENDING[edits[-1].state] if tuple(goal) == END_COSTS else ""
            letters.append([e.letters for e in edits] + [INSERT * len(ending)])
            initials.append([e.initials for e in edits] + [ending])
            costs.append(sum(e.cost for e in edits) + len(ending) * COST[INSERT])
        new = [pa.array(letters, pa.list_(pa.string())), pa.array(initials, pa.list_(pa.string())), pa.array(costs, pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "letters", "initials", "cost"])


class Repair(NamedTuple):
    report: DataFrame
    turns: DataFrame


def _blocks(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The distinct turns of each conversation in order, in blocks, with their codes and counts of faults."""
    same = ["id", "turn", "role", "head", "key", "blank", "truncated"]
    turns = rows.groupBy(*same).agg(F.count("*").alias("n"))
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = turns.groupBy("id", "key").agg(F.min(when).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    turns = turns.join(first, ["id", "key"], "left").withColumn("copy", F.coalesce(~F.col("first").eqNullSafe(when) & F.col("first").isNotNull(), F.lit(False)))
    kind = F.coalesce(*[F.when(F.left("role", F.lit(1)) == k, F.lit(i)) for i, k in enumerate(_KINDS)], F.lit(len(_KINDS)))
    code = F.when(F.col("blank") | F.col("copy"), F.lit(0)).otherwise(1 + 2 * kind + F.col("truncated").cast("int"))
    order = ["turn", "role", "head", "key"]
    dealt = turns.select("id", *order, "n", "blank", "copy", "truncated", code.alias("code"))
    dealt = dealt.repartitionByRange(shuffle_partitions(spark), F.col("id"), *[F.col(c).asc_nulls_first() for c in order]).withColumn("block", F.spark_partition_id())
    fault = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias
    return dealt.groupBy("id", "block").agg(
        F.sort_array(F.collect_list(F.struct(*order, "n", "code"))).alias("rows"),
        F.sum(F.col("n") - 1).alias("repeats"),
        fault(F.when(F.col("blank"), F.col("n")))("blank"),
        fault(F.when(~F.col("blank"), F.col("n") - F.when(F.col("copy"), 0).otherwise(1)))("duplicate"),
        fault((~F.col("blank") & ~F.col("copy") & F.col("truncated")).cast("long"))("truncated"),
    ).withColumn("codes", F.transform("rows", lambda r: r["code"]))


def _broken(initials: Column) -> Column:
    """How many neighbours in an array of (first, last) initials can't follow each other."""
    pairs = F.transform(initials, lambda x, i: F.concat(F.get(initials, i - 1)["last"], x["first"]))
    return F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long")


def repair_conversations(
    spark: SparkSession, turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> Repair:
    """Find the faults of each conversation and the cheapest edits that mend them.

    Turns are taken in the order of ``turn_column``, nulls first, and equal ones by role and text. A turn is blank
    (no text), or else a duplicate (role and text seen before), or else truncated (no ``.``, ``!`` or ``?`` at its end).
    Blank and duplicate turns are deleted (cost 2). Any other is kept, given another role (1) or deleted (2), and costs
    5 more if it is truncated and stays. An empty user or assistant turn can be inserted anywhere (5). Null roles and
    texts count as empty.

    ``report`` has one row per conversation with turns: ``id_column``, gaps (turn numbers missing between the first
    and the last), blank, duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost and
    audit, the letters of all edits in order (K, R, D, I). ``turns`` has the repaired turns: ``id_column``, place
    (ascending), edit, role and text.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    role = F.coalesce(F.col(role_column).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    space = SPACE[1:-1]
    rows = rows.withColumns({
        "head": F.left("text", F.lit(64)),
        "key": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")),
        "blank": ~F.col("text").rlike(f"[^{space}]"),
        "truncated": F.col("text").rlike(rf"[^{space}.!?]{SPACE}*+\z"),
    })
    blocks = saved(spark, _blocks(spark, rows), "turns")
    split = blocks.groupBy("id").agg(F.count("*").alias("blocks")).where("blocks > 1").select("id")
    name = blocks.schema["id"].dataType.simpleString()
    costs = blocks.join(split, "id", "left_semi").select("id", "block", "codes").mapInArrow(_summed, f"id {name}, block int, costs array<long>, ranks array<long>")
    borders = costs.groupBy("id").applyInArrow(_borders, f"id {name}, block int, state int, goal array<long>")
    known = blocks.join(borders, ["id", "block"], "left").withColumns({
        "state": F.coalesce("state", F.lit(0)), "goal": F.coalesce("goal", F.array(*[F.lit(c).cast("long") for c in END_COSTS])),
    })
    schema = StructType([*known.schema.fields]).add("letters", ArrayType(StringType())).add("initials", ArrayType(StringType())).add("cost", LongType())
    solved = saved(spark, known.mapInArrow(_repaired, schema), "repaired")
    return Repair(_report(solved).withColumnRenamed("id", id_column), _repaired_turns(solved, rows).withColumnRenamed("id", id_column))


def _report(solved: DataFrame) -> DataFrame:
    numbers = F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull())
    initials = F.transform("rows", lambda r: F.struct(F.left(r["role"], F.lit(1)).alias("first"), F.left(r["role"], F.lit(1)).alias("last")))
    times = F.concat(F.transform("rows", lambda r: r["n"].cast("int")), F.array(F.lit(1)))
    audit = F.array_join(F.zip_with("letters", times, lambda e, n: F.concat(e, F.repeat(F.lit(DELETE), n - 1))), "")
    parts = solved.withColumns({"numbers": numbers, "ends": initials}).select(
        "id", "repeats", "blank", "duplicate", "truncated", "cost", (_broken(F.col("ends")) + F.col("repeats")).alias("illegal"),
        F.struct(
            "block", F.get("ends", F.lit(0))["first"].alias("first"), F.element_at("ends", -1)["last"].alias("last"),
            F.get("numbers", F.lit(0)).alias("low"), F.get("numbers", F.size("numbers") - 1).alias("high"),
            F.size(F.array_distinct("numbers")).cast("long").alias("distinct"), audit.alias("audit"),
        ).alias("part"),
    )
    sums = [F.sum(c).alias(c) for c in ("repeats", "blank", "duplicate", "truncated", "cost", "illegal")]
    whole = parts.groupBy("id").agg(*sums, F.sort_array(F.collect_list("part")).alias("parts"))
    # a turn number at the border of two blocks counts once
    numbered = F.filter("parts", lambda p: p["low"].isNotNull())
    whole = whole.withColumn("numbered", numbered)
    shared = F.size(F.filter(F.transform("numbered", lambda p, i: p["low"] == F.get("numbered", i - 1)["high"]), lambda same: same))
    distinct = F.aggregate("numbered", F.lit(0).cast("long"), lambda a, p: a + p["distinct"]) - shared
    span = F.element_at("numbered", -1)["high"] - F.get("numbered", F.lit(0))["low"] + 1
    return whole.select(
        "id", F.when(F.size("numbered") > 0, span - distinct).otherwise(F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("illegal") + _broken(F.col("parts"))).alias("illegal"), (F.col("cost") + COST[DELETE] * F.col("repeats")).alias("cost"),
        F.array_join(F.transform("parts", lambda p: p["audit"]), "").alias("audit"),
    )


def _repaired_turns(solved: DataFrame, rows: DataFrame) -> DataFrame:
    edited = solved.select("id", "block", F.posexplode(F.arrays_zip("rows", "letters", "initials")).alias("at", "x"))
    letters = edited.select("id", "block", "at", "x.rows", "x.initials", F.posexplode(F.split("x.letters", "")).alias("step", "edit")).where(f"edit in ('{KEEP}', '{REROLE}', '{INSERT}')")
    given = F.when(F.substring("initials", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    place = F.shiftleft(F.col("block").cast("long"), 40) + F.col("at") * 4 + F.col("step")
    mended = letters.select(
        "id", place.alias("place"), "edit", F.when(F.col("edit") == KEEP, F.col("rows.role")).otherwise(given).alias("role"),
        F.when(F.col("edit") != INSERT, F.col("rows.key")).alias("key"),
    )
    texts = rows.groupBy("id", "key").agg(F.first("text").alias("text"))
    return mended.join(texts, ["id", "key"], "left").select("id", "place", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
