"""Conversation repair against a plain search over all edits, on turns made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

from curul.llm import turn_repair

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def best_edits(turns):
    """(cost, letters, repaired turns) of the cheapest edits, by trying them all.
    ``turns``: role, text and fault."""
    sound = re.compile("(s?(ua)+)?")

    @lru_cache(None)
    def rest(i, last):
        """last: initials so far, reduced to what may still matter."""
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        def then(cost, letter, turn, j):
            initial = turn[0][:1]
            if initial in {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[last]:
                tail = rest(j, initial)
                found.append((cost + tail[0], letter + tail[1], (turn, *tail[2])))
        if i < len(turns):
            role, text, fault = turns[i]
            tail = rest(i + 1, last)
            found.append((2 + tail[0], "D" + tail[1], tail[2]))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                then(extra, "K", (role, text), i + 1)
                then(1 + extra, "R", ("user", text), i + 1)
                then(1 + extra, "R", ("assistant", text), i + 1)
        for inserts in range(1, 4):
            roles = ["user", "assistant"] if last != "u" else ["assistant", "user"]
            added = tuple((roles[k % 2], "") for k in range(inserts))
            state = added[-1][0][0]
            if inserts < 3 and i < len(turns):
                role, text, fault = turns[i]
                if fault in ("blank", "duplicate"):
                    continue
                extra = 5 * (fault == "truncated")
                for cost, letter, turn in ((0, "K", (role, text)), (1, "R", ("user", text)), (1, "R", ("assistant", text))):
                    if turn[0][:1] == {"u": "a", "a": "u"}[state]:
                        tail = rest(i + 1, turn[0][:1])
                        found.append((5 * inserts + cost + extra + tail[0], "I" * inserts + letter + tail[1], (*added, turn, *tail[2])))
            elif i == len(turns) and state == "a":
                found.append((5 * inserts, "I" * inserts, added))
        return min(found, key=lambda x: x[:2]) if found else (10**9, "", ())

    best = rest(0, "")
    assert sound.fullmatch("".join(role[0] for role, _ in best[2]))
    return best


def report(rows):
    """The expected report, from rows (conv_id, turn, role, text)."""
    out = {}
    clean = [(c is not None, c, t is not None, t, r or "", x or "") for c, t, r, x in rows]
    order = sorted(clean, key=lambda r: tuple((v is not None, v) if v is not None else (False, 0) for v in r))
    for conv, group in groupby(order, key=lambda r: r[1]):
        seen, turns = set(), []
        group = list(group)
        for *_, role, text in group:
            end = text.rstrip(SPACE)
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = {r[3] for r in group if r[3] is not None}
        steps = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        cost, audit, left = best_edits(tuple(turns))
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == x for *_, f in turns) for x in ("blank", "duplicate", "truncated")],
            sum(s not in ("su", "ua", "au") for s in steps), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest(),
        )
    return out


def test_report_equals_a_search_over_all_edits(spark):
    rng = random.Random(5)
    texts = ["One.", "Two!", "Three?", "cut", "off, ", " \n", "", None, "Ünï. \t", " "]
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            row = (conv, rng.choice([turn, turn * 2, None]), role, rng.choice(texts[:3]) if rng.random() < 0.6 else rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", turn_repair.F.lit("x"))
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(turns.repartition(5)).collect()}
    assert got == report(rows)
    assert turn_repair.repair_report(turns.limit(0)).count() == 0


def test_long_conversation_spread_over_partitions(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(20_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        judged = turn_repair.judged_turns(turns)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert judged.selectExpr("shiftright(place, 33)").distinct().count() > 1
    plan = turn_repair.planned_repairs(judged)
    # the first turn is the assistant's and the last one the user's
    assert plan.select("cost", "audit").first() == (4, "D" + "K" * 19_998 + "D")
    left = turn_repair.repaired_turns(judged, plan).orderBy("turn").collect()
    assert [(r["turn"], r["role"], r["text"]) for r in left] == [(i - 1, *rows[i][2:]) for i in range(1, 19_999)]
