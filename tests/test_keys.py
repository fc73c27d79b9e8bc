"""Key discovery against counting every set of columns, on tables made up for the tests."""

import random
from collections import Counter
from itertools import combinations

from curul.operators import keys
from curul.operators.keys import minimal_keys


def all_sets(rows, names, near):
    rows = set(rows)
    violations = {}
    for size in range(1, len(names) + 1):
        for s in combinations(range(len(names)), size):
            counts = Counter(tuple(r[i] for i in s) for r in rows)
            violations[tuple(sorted(names[i] for i in s))] = sum(n for n in counts.values() if n > 1)
    kind = {s: "key" if not v else "near" if v <= near * len(rows) else None for s, v in violations.items()}
    return {
        (s, violations[s]) for s in violations
        if kind[s] and not any(kind[t] == kind[s] for t in violations if set(t) < set(s))
    }


def test_keys_equal_a_count_of_all_sets(spark):
    rng = random.Random(6)
    names = ["d", "a", "c", "b"]
    planted = [(i // 2, i % 2, rng.choice([None, "x", "y"]), i if i % 150 else -1) for i in range(900)]
    small = [(rng.choice([1, None]), rng.choice([1, 2]), rng.choice(["", None]), rng.randrange(4)) for _ in range(12)]
    for rows in (planted + planted[:50], small, [(None, 1, "x", 2)], []):
        total, found = minimal_keys(spark.createDataFrame(rows, "d long, a long, c string, b long"))
        assert total == len(set(rows))
        assert len(found) == len(set(found)) and set(found) == (all_sets(rows, names, 0.01) if rows else set())


def test_larger_sets_are_counted_on_the_rows_that_agree_in_a_part(spark, monkeypatch):
    counted, count = {}, keys._violations
    monkeypatch.setattr(keys, "_violations", lambda frames: counted.update({s: df.count() for s, df in frames.items()}) or count(frames))
    rows = [(max(i, 4), i % 7, i % 5) for i in range(1000)]
    total, found = minimal_keys(spark.createDataFrame(rows, "a int, b int, c int"))
    assert total == 1000 and set(found) == {(("a",), 5), (("a", "b"), 0), (("a", "c"), 0)}
    assert counted == {("a",): 1000, ("a", "b"): 5, ("a", "c"): 5}
