"""Repairing conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Each conversation gets the cheapest edits that make it sound:

* ``K`` keep a turn, free;
* ``R`` give it the role user or assistant, 1;
* ``D`` delete it, 2; blank turns and repeats must go;
* ``I`` insert an empty user or assistant turn, 5.

A turn that is cut off costs 5 unless it is deleted. Among equally cheap edits those
whose letters come first in ASCII order are taken.

The edits are found by dynamic programming from the last turn to the first. Only the
cost vectors at every square root of n turns are stored; the walk forward computes the
others again, block by block. A conversation travels to its task as one letter a turn,
without its texts; the edits are then applied to the turns as a stream.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curul.llm.common import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACES = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: What has been put out so far: nothing, a system turn, up to a user turn, up to an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more user or assistant turn, whichever is due.
DUE = (USER, USER, ASSISTANT, USER)
#: States in which each role initial may follow, and the state it leads to.
FOLLOWS = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT), "?": ((), None)}


def _choices(initial: str, fault: str) -> list[list[tuple[str, int, int]]]:
    """Per state, the edits of a turn in ASCII order: letter, cost and next state."""
    found = []
    for state in range(4):
        edits = [("D", DELETE, state)]
        if fault != "gone":
            extra = CUT_OFF if fault == "truncated" else 0
            before, after = FOLLOWS[initial]
            if state in before:
                edits.append(("K", extra, after))
            edits.append(("R", REROLE + extra, DUE[state]))
        found.append(edits)
    return found


#: A turn's letter stands for its role initial and its fault.
LETTERS = {chr(65 + 4 * k + i): _choices(initial, fault) for k, fault in enumerate(("none", "truncated", "gone")) for i, initial in enumerate("sua?")}


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs to the end when empty turns may come first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return costs


def _before(letter: str, costs: list[float]) -> list[float]:
    """Cost to the end from each state before a turn, given those after it."""
    return _with_inserts([min(cost + costs[after] for _, cost, after in edits) for edits in LETTERS[letter]])


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, ASCII-least among equals."""
    n = len(letters)
    stride = isqrt(n) + 1
    costs = end = _with_inserts([0, inf, inf, 0])
    checkpoints = {n: end}
    for i in range(n - 1, -1, -1):
        costs = _before(letters[i], costs)
        if i % stride == 0:
            checkpoints[i] = costs
    total, state, script = costs[START], START, []
    for first in range(0, n, stride):
        last = min(first + stride, n)
        block = [checkpoints[last]]
        for i in range(last - 1, first - 1, -1):
            block.append(_before(letters[i], block[-1]))
        for i in range(first, last):
            here, after = block[last - i], block[last - i - 1]
            while True:
                delete, *others = LETTERS[letters[i]][state]
                if DELETE + after[state] == here[state]:
                    letter, _, state = delete
                elif INSERT + here[DUE[state]] == here[state]:
                    script.append("I")
                    state = DUE[state]
                    continue
                else:
                    letter, _, state = next(e for e in others if e[1] + after[e[2]] == here[state])
                script.append(letter)
                break
    while end[state]:
        script.append("I")
        state = DUE[state]
    return int(total), "".join(script)


def illegal_steps(letters: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    initials = ["sua?"[(ord(letter) - 65) % 4] for letter in letters]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


@F.pandas_udf(StructType().add("illegal", "long").add("cost", "long").add("audit", "string"))
def _plan(letters: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(illegal_steps(x), *cheapest_edits(x)) for x in letters], columns=["illegal", "cost", "audit"])


def judged_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conv_id, turn, role, text, fault, place)``: every turn with its first fault.

    ``fault`` is ``blank`` (nothing but white space), ``duplicate`` (role and text
    stand earlier in the conversation), ``truncated`` (doesn't end in ``.``, ``!`` or
    ``?``) or null. ``place`` grows along each conversation: by turn, nulls first,
    then by role and text. A null role or text counts as empty; turns without a
    conversation id form one conversation.
    """
    name = ["conv_id", "turn", "role", "text"]
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    copies = rows.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = copies.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("text").alias("t")).agg(F.min(when).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text") == F.col("t"))
    single = copies.join(first, same).select(*name, (when > F.col("first")).alias("again"), F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    end = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(end == "", "blank").when(F.col("again") | (F.col("copy") > 1), "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ordered = single.select(*name, fault.alias("fault")).repartitionByRange("conv_id", "turn")
    # equal rows stand next to each other; of those the one that isn't a repeat comes first
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate"))
    return stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def planned_repairs(judged: DataFrame) -> DataFrame:
    """``(conv_id, illegal, cost, audit)``: per conversation the number of neighbouring
    turns in a forbidden order, and the cost and letters of the cheapest edits."""
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    part = F.shiftright("place", 33).alias("part")  # the upper bits hold the partition that wrote the turn

    def joined(order: str, letters: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, letters))), lambda x: x[letters]), "").alias("letters")

    turns = judged.select("conv_id", part, "place", F.char(F.lit(65) + role + fault).alias("letters"))
    runs = turns.groupBy("conv_id", "part").agg(joined("place", "letters"))
    return runs.groupBy("conv_id").agg(joined("part", "letters")).select("conv_id", _plan("letters").alias("plan")).select("conv_id", "plan.*")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, at, state, place = "", 0, START, 0
    for batch in batches:
        out = []
        ids = batch.column(0)
        for i, (role, text, audit) in enumerate(zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)))):
            if audit is not None:
                edits, at, state, place = audit, 0, START, 0
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = FOLLOWS[role[0]][1]
                elif edit == "R":
                    state = DUE[state]
                    role = "user" if state == USER else "assistant"
                if edit != "D":
                    out.append((i, place, edit, role, text))
                    place += 1
            while edits[at : at + 1] == "I":
                at, state = at + 1, DUE[state]
                out.append((i, place, "I", "user" if state == USER else "assistant", ""))
                place += 1
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(columns[0], pa.int32())), *[pa.array(c, k) for c, k in zip(columns[1:], kinds)]],
            names=["conv_id", "turn", "edit", "role", "text"],
        )


def repaired_turns(judged: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, turn, edit, role, text)``: the turns that remain after the edits,
    numbered anew from 0. Each conversation stands in one partition, in order."""
    kind = judged.schema["conv_id"].dataType.simpleString()
    rows = judged.select("conv_id", "role", "text", F.lit(None).cast("string").alias("audit"), "place")
    scripts = repairs.select("conv_id", F.lit(None).alias("role"), F.lit(None).alias("text"), "audit", F.lit(-1).alias("place"))
    ordered = rows.unionByName(scripts).repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    return ordered.mapInArrow(_apply, f"conv_id {kind}, turn long, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, kind = None, None, None
    for batch in batches:
        done, kind = [], batch.column(0).type
        for key, turn, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
            if turn == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
        ids, found = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found, pa.string())], names=["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``repaired_sha256`` is the digest of the remaining turns as ``role:text`` lines.
    """
    judged = judged_turns(turns)
    repairs = stored(planned_repairs(judged), "repairs")
    text = repaired_turns(judged, repairs).select("conv_id", "turn", "role", "text")
    kind = judged.schema["conv_id"].dataType.simpleString()
    digests = text.mapInArrow(_digest, f"conv_id {kind}, sha256 string").withColumnRenamed("conv_id", "c")
    faults = judged.groupBy(F.col("conv_id").alias("f")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")],
    )
    found = faults.join(repairs, F.col("f").eqNullSafe(F.col("conv_id"))).join(digests, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    return found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
