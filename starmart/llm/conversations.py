"""Repairs conversations by the cheapest edits that make user and assistant take turns.

A repaired conversation is empty, or an optional system message followed by pairs of a user and an assistant message.
The cheapest edits come from a dynamic program over the rows, from the last to the first, with one cost for each of four
states. Only its state vectors at checkpoints are kept: rows are stored in order and cut into blocks of
about the square root of the longest conversation, each block is reduced to a small matrix of costs, and the
matrices of a conversation give the vector at the end of each block. Then each block is computed again, for
each state that it may start in, and the edits are read off walking forward. So a conversation of any length is
spread over as many tasks as it has blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import run_path
from starmart.sources.parquet import stage

#: States: nothing written yet, then the initial of the last role written.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each state; at the start, a system message that is there already may stay, too.
FOLLOWING = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
REACHED = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: What it costs to end in each state: a user's message still needs an answer.
ENDS = (0, 2 * INSERT, INSERT, 0)
SPACES = r"[\x20\x09-\x0D]"


def _edits(row: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for one row, in the order of the edits' initials, without insertions before it.

    ``row`` holds the role's initial and the row's fault: d must go, t is cut off, - has none.
    """
    yield "D", DELETE, state
    if row[1] != "d":
        late, follower = CUT_OFF * (row[1] == "t"), FOLLOWING[state]
        if row[0] == follower or (row[0] == "s" and state == START):
            yield "K", late, REACHED[row[0]]
        yield "R" + follower, REROLE + late, REACHED[follower]


def _before(row: str, after: tuple) -> tuple:
    """The state vector before a row, given the one behind it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(row, state)) for state in range(4)]
    for state in (USER, ASSISTANT, USER, SYSTEM, START):
        costs[state] = min(costs[state], INSERT + costs[REACHED[FOLLOWING[state]]])
    return tuple(costs)


def _rows(codes: str) -> list[str]:
    return [codes[i: i + 2] for i in range(0, len(codes), 2)]


@lru_cache(50_000)
def block_costs(codes: str) -> list[float]:
    """Cheapest cost from each state before a block to each state behind it, row by row."""
    columns = []
    for end in range(4):
        costs = tuple(0.0 if state == end else float("inf") for state in range(4))
        for row in reversed(_rows(codes)):
            costs = _before(row, costs)
        columns.append(costs)
    return [columns[end][state] for state in range(4) for end in range(4)]


def checkpoints(blocks: list[list[float]]) -> list[list[float]]:
    """The state vector behind each block of a conversation, from the blocks' costs in order."""
    vectors = [[float(x) for x in ENDS]]
    for costs in reversed(blocks[1:]):
        vectors.append([min(costs[4 * state + end] + vectors[-1][end] for end in range(4)) for state in range(4)])
    return vectors[::-1]


@lru_cache(50_000)
def walk(codes: str, behind: tuple, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of a block, those of each row joined by commas, and the state behind it.

    Of equally cheap edits, those whose initials come first in ASCII order are taken. Insertions stand
    with the row that they precede; those at a conversation's end stand with its last row.
    """
    rows = _rows(codes)
    vectors = [behind]
    for row in reversed(rows):
        vectors.append(_before(row, vectors[-1]))
    vectors.reverse()
    out = []
    for i, row in enumerate(rows):
        edits = ""
        while edits[-1:] not in ("D", "K") and edits[-2:-1] != "R":
            follower = FOLLOWING[state]
            options = [(*edit, i + 1) for edit in _edits(row, state)]
            options.insert(1, ("I" + follower, INSERT, REACHED[follower], i))
            edit, _, state, _ = next(o for o in options if o[1] + vectors[o[3]][o[2]] == vectors[i][state])
            edits += edit
        out.append(edits)
    while last and state in (SYSTEM, USER):
        out[-1] += "I" + FOLLOWING[state]
        state = REACHED[FOLLOWING[state]]
    return ",".join(out), state


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows stored in the order of conversation and turn; their place ``at`` rises in that order."""
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return stage(
        rows.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
        .repartitionByRange(F.col("conv_id"), F.col("turn"), F.col("role"), F.xxhash64("text"))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("at", F.monotonically_increasing_id()), run_path(rows.sparkSession, "conversation_rows"))


def _faults(stored: DataFrame) -> DataFrame:
    """(conv_id, at, initial, fault) of each row, without its text."""
    end = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){SPACES}*\z", 1)
    short = stored.select("conv_id", "at", F.substring("role", 1, 1).alias("initial"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("message"), end.alias("end"))
    first = short.groupBy("conv_id", "message").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    return stage(short.join(first, "at", "left").select("conv_id", "at", "initial", fault.alias("fault")), run_path(stored.sparkSession, "conversation_faults"))


def _starts(ends: list[list[int]]) -> list[int]:
    """The state before each block, from the state behind it for each state before it."""
    states = [START]
    for block in ends[:-1]:
        states.append(block[states[-1]])
    return states


def edited_rows(rows: DataFrame) -> DataFrame:
    """Every row of ``rows`` (conv_id, turn, role, text) with its fault and its edits: (conv_id, at, turn, role, text, fault, edits, cost).

    Rows are taken by turn, nulls first, then by role and text; ``at`` rises in that order. Null roles and texts
    count as empty; rows without a conv_id are one conversation. Faults: blank, duplicate (role and text were
    there before) or truncated (no full stop, exclamation or question mark at the end). Edits: D deletes the row, K keeps it,
    Ru and Ra make it a user's or an assistant's, Iu and Ia insert an empty message before it, or behind a conversation's last row.
    """
    spark = rows.sparkSession
    stored = _in_order(rows)
    faults = _faults(stored)
    longest = faults.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    # A power of two, so that no block crosses the files that the rows were stored in.
    size = 1 << max(6, (int(longest ** 0.5) - 1).bit_length())
    code = F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x"),
                    F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("-"))
    block = F.floor(F.col("at") / size)
    costs = F.udf(block_costs, "array<double>", useArrow=True)
    blocks = stage(
        faults.groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))).alias("rows"))
        .select("conv_id", "block", F.array_join("rows.code", "").alias("codes"), F.transform("rows", lambda r: r["at"]).alias("at"))
        .withColumn("costs", costs("codes")), run_path(spark, "conversation_blocks"))

    def along(table: DataFrame, value: str, function, kind: str) -> DataFrame:
        """``function`` of a conversation's block values in order, dealt out to its blocks, as ``value``."""
        listed = table.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", value))).alias("all"))
        made = F.udf(function, f"array<{kind}>", useArrow=True)(F.col(f"all.{value}"))
        pairs = listed.select(F.explode(F.arrays_zip(F.col("all.block").alias("block"), made.alias("made"))).alias("b"), F.size("all").alias("n"), F.element_at("all.block", -1).alias("end"), "conv_id")
        return pairs.select(F.col("conv_id").alias("conv"), F.col("b.block").alias("of"), F.col("b.made").alias(f"new_{value}"), (F.col("b.block") == F.col("end")).alias("last"))

    same = lambda b: (F.col("block") == b["of"]) & F.col("conv_id").eqNullSafe(b["conv"])

    def paths(codes: str, behind: list, last: bool) -> list[tuple[str, int]]:
        return [walk(codes, tuple(behind), state, last) for state in range(4)]

    vectors = along(blocks, "costs", checkpoints, "array<double>")
    walked = stage(
        blocks.join(vectors, same(vectors)).withColumn("paths", F.udf(paths, "array<struct<edits:string,end:int>>", useArrow=True)("codes", "new_costs", "last"))
        .select("conv_id", "block", "at", "paths", F.col("paths.end").alias("ends")), run_path(spark, "conversation_paths"))
    states = along(walked, "ends", _starts, "int")
    chosen = walked.join(states, same(states)).select(F.explode(F.arrays_zip(
        "at", F.split(F.col("paths")[F.col("new_ends")]["edits"], ",").alias("edits"))).alias("e")).select("e.*")
    count = lambda letter: F.length("edits") - F.length(F.translate("edits", letter, ""))
    late = F.when((F.col("fault") == "truncated") & (count("D") == 0), CUT_OFF).otherwise(0)
    return stored.join(faults.select("at", "fault").join(chosen, "at"), "at").withColumn("cost", (DELETE * count("D") + INSERT * count("I") + REROLE * count("R") + late).cast("long"))


def _messages() -> Column:
    """The messages (role, text) that a row of ``edited_rows`` leaves, in order."""
    edits = F.filter(F.regexp_extract_all("edits", F.lit("[A-Z][ua]?"), F.lit(0)), lambda e: e != "D")
    role = lambda e: F.when(e.endswith("u"), "user").when(e.endswith("a"), "assistant").otherwise(F.col("role"))
    return F.transform(edits, lambda e: F.struct(role(e).alias("role"), F.when(e.startswith("I"), "").otherwise(F.col("text")).alias("text")))


def repaired_messages(rows: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, at, part, role, text), in the order of ``at`` and ``part``."""
    return edited_rows(rows).select("conv_id", "at", F.posexplode(_messages()).alias("part", "m")).select("conv_id", "at", "part", "m.*")


class _Summary:
    """What is known of one conversation after some of its rows."""

    def __init__(self) -> None:
        self.turns, self.lowest, self.highest = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = 0
        self.initial, self.edits, self.sha, self.empty = None, [], hashlib.sha256(), True

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.highest:
            self.turns += 1
            self.lowest, self.highest = row["turn"] if self.lowest is None else self.lowest, row["turn"]
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = row["initial"]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.cost += row["cost"]
        self.edits.append(row["edits"].translate({ord("u"): None, ord("a"): None}))
        for message in row["messages"]:
            self.sha.update(("" if self.empty else "\n").encode() + message.encode())
            self.empty = False

    def row(self, conv_id: int | None) -> dict:
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return {"conv_id": conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.edits), "repaired_sha256": self.sha.hexdigest()}


AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from rows sorted by conversation and place; holds one conversation's edits, not its texts."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in AUDIT.split(", "))])
    current, summary = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if summary is None or row["conv_id"] != current:
                if summary is not None:
                    done.append(summary.row(current))
                current, summary = row["conv_id"], _Summary()
            summary.add(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if summary is not None:
        yield pa.RecordBatch.from_pylist([summary.row(current)], schema)


def conversation_audit(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each conversation in ``conversations`` (conv_id).

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that do not take turns, ``audit`` holds the edits' initials.
    The digest covers the lines ``role:text`` of all messages; since a hash is taken in order, one task reads all rows of a
    conversation, one batch at a time. Conversations without rows have zeros and an empty audit.
    """
    messages = F.transform(_messages(), lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    lines = edited_rows(rows).select("conv_id", "at", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "edits", "cost", messages.alias("messages"))
    found = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(_summaries, AUDIT)
    names = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    zero = lambda name: F.coalesce(name, F.lit(hashlib.sha256().hexdigest() if name == "repaired_sha256" else "" if name == "audit" else 0)).alias(name)
    return names.join(found, names["id"].eqNullSafe(found["conv_id"]), "left").select(F.col("id").alias("conv_id"), *map(zero, found.columns[1:]))
