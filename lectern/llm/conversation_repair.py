"""Repair of broken conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Every turn is kept (K, free), given the role that is due (R, 2) or
deleted (D, 3; the only choice for blank and repeated turns); empty turns may be inserted
anywhere (I, 2), and a truncated turn that stays adds 1. Among the cheapest repairs the one
whose edits come first in ASCII order counts.

Both demands are one number. The weight of a path is a big integer: its high digits are the
cost, its low digits are bytes in fixed places that spell the edits, with zeros after the last
one. A smaller weight is a cheaper path, or an equally cheap one that comes earlier, so the
plain minimum of integers over the paths between two roles decides everything.

Conversations of any length are cut into blocks of turns. Each block is solved for every
state it may be entered and left in, and only these few weights of a conversation meet.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lectern.llm.common import numbered, stored

BLOCK = 2048   # turns that are solved together
TASK = 20_000  # turns in a task

START, SYSTEM, USER, ASSISTANT = STATES = range(4)   # the last role so far
ALLOWED = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER,
           ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: b"", SYSTEM: b"II", USER: b"I", ASSISTANT: b""}   # inserts that end it soundly
NEIGHBOURS = {"su", "ua", "au"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1


class Weights:
    """Weights of paths with at most ``width`` edits."""

    def __init__(self, width: int):
        self.width, self.bits = width, 8 * width

    def of(self, cost: int, edits: bytes) -> int:
        return cost << self.bits | int.from_bytes(edits.ljust(self.width, b"\0"))

    def before(self, cost: int, edits: bytes, rest: int) -> int:
        """The weight of a path that makes ``edits`` and then those of ``rest``."""
        spelled = (rest & (1 << self.bits) - 1) >> 8 * len(edits)
        return self.of(cost + (rest >> self.bits), edits) | spelled

    def read(self, weight: int) -> tuple[int, bytes]:
        low = weight & (1 << self.bits) - 1
        return weight >> self.bits, low.to_bytes(self.width).rstrip(b"\0")


def _choices(turn: dict, state: int) -> Iterator[tuple[int, bytes, int]]:
    """Cost, edits and next state of everything that can be done with a turn. Further copies
    of it stand right behind it and can only be deleted."""
    copies = turn["copies"] - 1
    repeats, extra = b"D" * copies, DELETE_COST * copies
    yield DELETE_COST + extra, b"D" + repeats, state
    if not turn["unusable"]:
        stays = extra + TRUNCATED_COST * turn["truncated"]
        yield REROLE_COST + stays, b"R" + repeats, DUE[state]
        if (turn["initial"], state) in ALLOWED:
            yield stays, b"K" + repeats, ALLOWED[turn["initial"], state]


def cheapest_paths(turns: list[dict]) -> dict[tuple[int, int], tuple[int, bytes]]:
    """Cost and edits of the best path through ``turns`` from every state to every other."""
    w = Weights(sum(t["copies"] + 2 for t in turns))
    rest = {(state, state): 0 for state in STATES}
    for turn in reversed(turns):
        edited: dict[tuple[int, int], int] = {}
        for state in STATES:
            for cost, edits, after in _choices(turn, state):
                for end in STATES:
                    if (after, end) in rest:
                        path = w.before(cost, edits, rest[after, end])
                        edited[state, end] = min(path, edited.get((state, end), path))
        rest = dict(edited)
        for state in STATES:    # one or two inserts reach every state that inserts can reach
            for count, after in ((1, DUE[state]), (2, DUE[DUE[state]])):
                for end in STATES:
                    if (after, end) in edited:
                        path = w.before(INSERT_COST * count, b"I" * count, edited[after, end])
                        rest[state, end] = min(path, rest.get((state, end), path))
    return {ends: w.read(weight) for ends, weight in rest.items()}


def _solve_block(conv_type: pa.DataType):
    def solve(table: pa.Table) -> pa.Table:
        rows, out = table.sort_by("place").to_pylist(), []
        for conv, group in groupby(rows, key=lambda t: t["conv_id"]):
            turns = list(group)
            initials = [t["initial"] for t in turns]
            out.append({
                "conv_id": conv, "place": turns[0]["place"],
                "first": initials[0], "last": initials[-1],
                "illegal": sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:]))
                + sum(t["copies"] - 1 for t in turns),
                "turns": [{k: t[k] for k in ("place", "copies", "initial")} for t in turns],
                "paths": [{"start": a, "end": b, "cost": cost, "edits": edits.decode()}
                          for (a, b), (cost, edits) in cheapest_paths(turns).items()]})
        return pa.Table.from_pylist(out, _solved_schema(conv_type))
    return solve


def _solved_schema(conv_type: pa.DataType) -> pa.Schema:
    turn = pa.struct([("place", pa.int64()), ("copies", pa.int64()), ("initial", pa.string())])
    path = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                      ("edits", pa.string())])
    return pa.schema([("conv_id", conv_type), ("place", pa.int64()), ("first", pa.string()),
                      ("last", pa.string()), ("illegal", pa.int64()),
                      ("turns", pa.list_(turn)), ("paths", pa.list_(path))])


def best_route(blocks: list[dict]) -> list[tuple[int, int, bytes]]:
    """Start state, cost and edits of every block on the best way through all of them."""
    paths = [{(p["start"], p["end"]): (p["cost"], p["edits"].encode()) for p in b["paths"]}
             for b in blocks]
    w = Weights(2 + sum(max(len(edits) for _, edits in block.values()) for block in paths))
    rest = {state: w.of(INSERT_COST * len(edits), edits) for state, edits in CLOSING.items()}
    ways = []
    for block in reversed(paths):
        found = {}
        for (state, end), (cost, edits) in block.items():
            way = w.before(cost, edits, rest[end]), end
            found[state] = min(way, found.get(state, way))
        ways.append(found)
        rest = {state: weight for state, (weight, _) in found.items()}
    state, route = START, []
    for block, found in zip(paths, reversed(ways)):
        end = found[state][1]
        route.append((state, *block[state, end]))
        state = end
    start, cost, edits = route[-1]
    route[-1] = start, cost + INSERT_COST * len(CLOSING[state]), edits + CLOSING[state]
    return route


def _turns_after(state: int, edits: bytes, turns: list[dict]) -> list[dict]:
    """The turns that ``edits`` leave, each with the place of the turn it came from."""
    left, waiting = [], [t for t in turns for _ in range(t["copies"])]
    at = 0
    for edit in edits.decode():
        turn = None if edit == "I" else waiting[at]
        at += turn is not None
        if edit == "D":
            continue
        state = ALLOWED[turn["initial"], state] if edit == "K" else DUE[state]
        left.append({"place": turn and turn["place"],
                     "role": None if edit == "K" else NAMES[state]})
    return left


def _join_blocks(schema: pa.Schema):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, group in groupby(rows, key=lambda b: b["conv_id"]):
            blocks = list(group)
            seams = sum(a["last"] + b["first"] not in NEIGHBOURS
                        for a, b in zip(blocks, blocks[1:]))
            for i, (block, (state, cost, edits)) in enumerate(zip(blocks, best_route(blocks))):
                yield pa.RecordBatch.from_pylist([{
                    "conv_id": conv, "block": block["place"],
                    "illegal": block["illegal"] + (0 if i else seams),
                    "cost": cost, "edits": edits.decode(),
                    "turns": _turns_after(state, edits, block["turns"])}], schema)
    return join


def _small_batches(made: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in made:
        waiting.append(batch)
        if len(waiting) == rows:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _faults(turns: DataFrame) -> DataFrame:
    """Every turn with its first fault: blank, duplicate, truncated or none."""
    blank = ~F.col("text").rlike("[^\\x20\\x09-\\x0D]")
    ends = F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*\\z")
    known = turns.where(~blank).groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    fault = (F.when(blank, "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~ends, "truncated"))
    return turns.join(known, "place", "left").withColumn("fault", fault).drop("_first")


def repair(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per conversation: ``gaps`` (turn numbers missing between its first and last),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit`` (the edits as
    letters, see above) and ``repaired``, the sound conversation as an array of role and text.

    Turns are taken in the order of ``turn``, nulls first, then of role and text. A null role or
    text counts as one space; a null ``conv_id`` is a conversation of its own. Repeated rows
    are repeated turns. Other columns are ignored, and no turns give no rows.
    """
    columns = ["conv_id", "turn", "role", "text"]
    spoken = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c)
                                               for c in ("role", "text")])
    distinct = spoken.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    judged = stored(_faults(numbered(distinct, [F.col(c) for c in columns], "place")),
                    "repair-turns")

    conv = turns.schema["conv_id"]
    marks = judged.select(
        "conv_id", "place", "copies", F.left("role", F.lit(1)).alias("initial"),
        F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("unusable"),
        F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"),
        F.floor(F.col("place") / BLOCK).alias("_block"))
    id_type = _arrow_type(conv)
    # few bytes but much work: the number of tasks follows the turns, not their size
    solved = marks.repartition(max(1, math.ceil(judged.count() / TASK)), "_block").groupBy("_block").applyInArrow(
        _solve_block(id_type), _spark_schema(conv, "place long, first string, last string, illegal long, "
        "turns array<struct<place: long, copies: long, initial: string>>, "
        "paths array<struct<start: int, end: int, cost: long, edits: string>>"))
    left = pa.struct([("place", pa.int64()), ("role", pa.string())])
    routed = pa.schema([("conv_id", id_type), ("block", pa.int64()), ("illegal", pa.int64()),
                        ("cost", pa.int64()), ("edits", pa.string()), ("turns", pa.list_(left))])
    join = _join_blocks(routed)
    routes = stored(
        solved.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        .mapInArrow(lambda batches: _small_batches(join(batches)), _spark_schema(
            conv, "block long, illegal long, cost long, edits string, "
            "turns array<struct<place: long, role: string>>")), "repair-routes")

    def in_order(value: Column, *order: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(*order, value.alias("_v")))),
                           lambda x: x["_v"])

    edits = routes.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(in_order(F.col("edits"), "block"), "").alias("audit"))
    kept = (routes.select("conv_id", "block", F.posexplode("turns").alias("_at", "_t"))
            .select("conv_id", "block", "_at", "_t.place", F.col("_t.role").alias("_role")))
    said = judged.select("place", F.col("role").alias("_was"), "text")
    repaired = kept.join(said, "place", "left").groupBy("conv_id").agg(in_order(F.struct(
        F.coalesce("_role", "_was").alias("role"),
        F.coalesce("text", F.lit("")).alias("text")), "block", "_at").alias("repaired"))
    counted = judged.groupBy("conv_id", "turn").agg(*[
        F.sum(F.when(F.col("fault") == f, F.col("copies") if f != "truncated" else F.lit(1))
              .otherwise(F.lit(0))).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sum(F.when(F.col("fault").isNull() | (F.col("fault") == "truncated"),
                     F.col("copies") - 1).otherwise(F.lit(0))).alias("_again"))
    faults = counted.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
        .cast("long").alias("gaps"), F.sum("blank").alias("blank"),
        F.sum(F.col("duplicate") + F.col("_again")).alias("duplicate"),
        F.sum("truncated").alias("truncated"))

    def same(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnRenamed("conv_id", "_id")
        return left.join(right, F.col("conv_id").eqNullSafe(F.col("_id")), how).drop("_id")

    empty = F.array().cast("array<struct<role: string, text: string>>")
    return same(same(faults, edits, "inner"), repaired, "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired", empty).alias("repaired"))


def _spark_schema(conv: StructField, rest: str) -> StructType:
    return StructType([StructField("conv_id", conv.dataType), *StructType.fromDDL(rest).fields])


def _arrow_type(field: StructField) -> Any:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
