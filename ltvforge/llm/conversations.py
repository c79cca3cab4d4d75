"""Repair the structure of conversations by their cheapest edits.

A conversation is well formed if it is empty or holds an optional system turn and then
pairs of a user's and an assistant's turn.  Its turns may be kept, given to the other
speaker or deleted, and empty turns inserted.  Every choice is a step through a lattice
of turns read and roles written, and the cheapest way through it is found from both ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: What has been written so far: nothing, a system turn, a user's turn, a whole pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
#: The role that comes next, and what is written then.
NEXT = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", PAIR), PAIR: ("user", USER)}
WHITE = " \t\n\x0b\x0c\r"

Node = tuple[int, int]


def _steps(codes: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits possible at a node with their costs and where they lead, by letter."""
    read, written = node
    role, after = NEXT[written]
    if read < len(codes):
        yield "D", DELETE, (read + 1, written)
    yield "I", INSERT, (read, after)
    if read < len(codes) and codes[read] != "-":
        extra = TRUNCATED if codes[read].isupper() else 0
        if codes[read].lower() == role[0]:
            yield "K", extra, (read + 1, after)
        elif codes[read].lower() == "s" and written == NOTHING:
            yield "K", extra, (read + 1, SYSTEM)
        yield "R", REROLE + extra, (read + 1, after)


def _steps_back(codes: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    read, written = node
    for before in [(r, w) for r in (read - 1, read) if r >= 0 for w in NEXT]:
        for letter, cost, to in _steps(codes, before):
            if to == node:
                yield letter, cost, before


def repair(codes: str) -> tuple[int, str]:
    """Least cost and the edits of a conversation: Delete, Insert, Keep, Rerole.

    A turn's code is the initial of its role, ``x`` for any other role, in upper case if
    its text is truncated, or ``-`` if it has to go.  Of equally cheap edits the
    alphabetically first are returned.
    """
    ends = [(len(codes), NOTHING), (len(codes), PAIR)]
    sides = [([(0, (0, NOTHING))], {(0, NOTHING): 0}, {}, _steps), ([(0, e) for e in ends], dict.fromkeys(ends, 0), {}, _steps_back)]
    best = 0 if not codes else float("inf")
    # Searches go on until no way of the least cost can be left that neither has seen.
    while sides[0][0] and sides[1][0] and sides[0][0][0][0] + sides[1][0][0][0] <= best:
        side = 0 if sides[0][0][0][0] <= sides[1][0][0][0] else 1
        heap, reached, settled, steps = sides[side]
        cost, node = heappop(heap)
        if node in settled:
            continue
        settled[node] = cost
        best = min(best, cost + sides[1 - side][1].get(node, float("inf")))
        for _, price, to in steps(codes, node):
            if cost + price < reached.get(to, float("inf")):
                reached[to] = cost + price
                heappush(heap, (cost + price, to))
    left = dict.fromkeys(ends, 0) | sides[1][2]
    for node in reversed(sides[0][2]):
        if node not in left:
            left[node] = min((price + left[to] for _, price, to in _steps(codes, node) if to in left), default=float("inf"))
    node, audit = (0, NOTHING), []
    while left[node] or node not in ends:
        letter, _, node = next(s for s in _steps(codes, node) if s[2] in left and s[1] + left[s[2]] == left[node])
        audit.append(letter)
    return int(best), "".join(audit)


def written_turns(codes: str, audit: str) -> list[dict]:
    """The turns that stay: the number of the turn read (from 0, null if inserted), its edit and its new role if any."""
    turns, node = [], (0, NOTHING)
    for letter in audit:
        role = NEXT[node[1]][0]
        if letter != "D":
            turns.append({"read": None if letter == "I" else node[0], "edit": letter, "new_role": None if letter == "K" else role})
        node = next(to for at, _, to in _steps(codes, node) if at == letter)
    return turns


@lru_cache(maxsize=50_000)
def _planned(codes: str) -> tuple[int, str, list[dict]]:
    cost, audit = repair(codes)
    return cost, audit, written_turns(codes, audit)


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, from 0, and their first fault."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text")
    bare = F.rtrim("text", F.lit(WHITE))
    return (
        rows.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("next_role", F.lead("role").over(order))
        .withColumn(
            "fault",
            F.when(bare == "", "blank")
            .when(F.min("place").over(alike) < F.col("place"), "duplicate")
            .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"),
        )
    )


def _code() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNull(), known).otherwise("-")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of a table of conv_id, turn, role and text.

    Turns are taken by number, nulls first, then by role and text.  Each has one fault
    at most: ``blank`` (nothing but white space; nulls count as empty), ``duplicate`` (an
    earlier turn has its role and text) or ``truncated`` (the last character isn't one of
    ``.!?``).  Blank turns and duplicates have to be deleted.  Also returned: ``gaps``
    (numbers missing between the first and last turn), ``illegal`` (neighbours whose roles
    don't follow each other), ``cost``, ``audit`` (the edits' initials) and ``written``
    (the turns that stay, see :func:`written_turns`).  Rows without a conversation are left
    out.  One letter a turn is all that is gathered, however long the texts are.
    """
    rows = _numbered(turns)
    pair = F.concat(F.substring("role", 1, 1), F.substring("next_role", 1, 1))
    codes = F.array_sort(F.collect_list(F.struct("place", _code().alias("code"))))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    planned = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        F.count_if(F.col("next_role").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(codes, lambda x: x["code"]), "").alias("codes"),
    )
    written = T.ArrayType(T.StructType([
        T.StructField("read", T.IntegerType()), T.StructField("edit", T.StringType()), T.StructField("new_role", T.StringType()),
    ]))
    added = [T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("written", written)]
    kind = pa.list_(pa.struct([("read", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())]))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [_planned(codes) for codes in batch.column("codes").to_pylist()]
            for name, at, type_ in (("cost", 0, pa.int64()), ("audit", 1, pa.string()), ("written", 2, kind)):
                batch = batch.append_column(name, pa.array([p[at] for p in plans], type_))
            yield batch

    return planned.mapInArrow(plan, T.StructType([*planned.schema, *added])).drop("codes")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of repaired conversations: conv_id, place (from 0), role, text and edit; inserted texts are empty."""
    steps = plans.select("conv_id", F.posexplode("written").alias("at", "step")).select("conv_id", F.col("at").alias("place"), "step.*")
    rows = _numbered(turns).select("conv_id", F.col("place").alias("read"), "role", "text")
    return steps.join(rows, ["conv_id", "read"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
