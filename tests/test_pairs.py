import itertools
import random

from curul.operators.pairs import co_occurrence, product_sums


def test_tiled_pairs_equal_brute_force_across_many_tiles(spark):
    rnd = random.Random(3)
    members = [f"m{i:02d}" for i in range(23)]
    rows = []
    for basket in range(40):
        # one crowded basket, the rest small
        chosen = members if basket == 0 else rnd.sample(members, rnd.randint(1, 6))
        for m in chosen:
            rows.append((m, f"b{basket}", rnd.choice([1, 2, 3])))
    df = spark.createDataFrame(rows, "member string, basket string, value int")
    got = {
        (r["member_a"], r["member_b"]): (r["common"], r["agree"])
        for r in co_occurrence(df, "member", "basket", "value", rows_per_tile=30, members_per_block=4).collect()
    }
    by_basket = {}
    for m, b, v in rows:
        by_basket.setdefault(b, {})[m] = v
    expected = {}
    for marks in by_basket.values():
        for a, b in itertools.combinations(sorted(marks), 2):
            c, g = expected.get((a, b), (0, 0))
            expected[(a, b)] = (c + 1, g + (marks[a] == marks[b]))
    assert got == expected


def test_product_sums_equal_a_matrix_product_over_many_tiles(spark):
    # made-up values
    rng = random.Random(8)
    cells = {(f"m{m}", f"v{v}"): rng.choice([-1.5, 0.0, 0.5, 2.0]) for m in range(17) for v in range(40) if rng.random() < 0.4}
    expected = {}
    for (a, v), x in cells.items():
        for (b, w), y in cells.items():
            if v == w and a <= b:
                expected[a, b] = expected.get((a, b), 0.0) + x * y
    df = spark.createDataFrame([(m, v, x) for (m, v), x in cells.items()], "m string, v string, x double")
    got = {(r[0], r[1]): r[2] for r in product_sums(df, "m", "v", "x", rows_per_tile=30, members_per_block=4).collect()}
    assert {(m, m) for m, _ in cells} <= set(got) <= set(expected)
    assert all(abs(got.get(pair, 0.0) - total) < 1e-9 for pair, total in expected.items())
