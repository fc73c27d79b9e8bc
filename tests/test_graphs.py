import numpy as np

from curul.plans import bills as B
from curul.plans import voting as V
from tests.oracle import duck

AUTHORS = """
WITH au AS (SELECT id AS bill_id, unnest(authors) AS label FROM bill)
SELECT DISTINCT bill_id, label FROM au
"""


def _slugs(spark, sf):
    """Member slug per (bill, label), computed by the library's own rule."""
    from pyspark.sql import functions as F

    from curul.functions.text import label_slug

    pdf = duck(sf, AUTHORS)
    df = spark.createDataFrame(pdf).withColumn("slug", label_slug(F.col("label")))
    return df.filter("slug IS NOT NULL AND slug <> ''").select("bill_id", "slug").distinct().toPandas()


def _pairs(members_by_bill):
    w = {}
    for members in members_by_bill.values():
        ms = sorted(members)
        for i, a in enumerate(ms):
            for b in ms[i + 1:]:
                w[(a, b)] = w.get((a, b), 0) + 1
    return w


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_coauthorship_components_match_union_find(spark, sf001):
    pdf = _slugs(spark, sf001)
    by_bill = pdf.groupby("bill_id")["slug"].apply(set).to_dict()
    nodes = set(pdf["slug"])
    expected = _components(nodes, _pairs(by_bill).keys())
    got = {r["congressperson_slug"]: (r["component"], r["size"]) for r in B.coauthorship_components(spark, sf001).collect()}
    assert got == expected


def test_coauthorship_rank_matches_dense_power_iteration(spark, sf001):
    pdf = _slugs(spark, sf001)
    by_bill = pdf.groupby("bill_id")["slug"].apply(set).to_dict()
    nodes = sorted(set(pdf["slug"]))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in _pairs(by_bill).items():
        w[idx[a], idx[b]] = c
        w[idx[b], idx[a]] = c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - 0.85) / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).max() <= 1e-14:
            r = new
            break
        r = new
    got = {row["congressperson_slug"]: row["rank"] for row in B.coauthorship_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, value in got.items():
        assert abs(value - r[idx[name]]) <= 1e-6 * r[idx[name]]


def test_grouped_bill_components_match_union_find(spark, sf001):
    links = duck(
        sf001,
        "WITH l AS (SELECT id AS a, unnest(grouped_with) AS b FROM bill) "
        "SELECT a, b FROM l WHERE b IN (SELECT id FROM bill) AND a <> b",
    )
    edges = list(zip(links["a"], links["b"]))
    nodes = set(links["a"]) | set(links["b"])
    expected = _components(nodes, edges)
    got = {r["id"]: (r["cluster"], r["size"]) for r in B.grouped_bill_components(spark, sf001).collect()}
    assert got == expected


def test_vote_blocs_are_components_of_the_agreement_graph(spark, sf001):
    pairs = V.vote_agreement_pairs(spark, sf001).toPandas()
    members = {r[0] for r in V.member_positions(spark.read.parquet(f"{sf001}/roll_call_mark.parquet")).select("slug").distinct().collect()}
    strong = pairs[(pairs["agreement"] >= 0.8) & (pairs["common"] >= 10)]
    expected = _components(members, zip(strong["member_a"], strong["member_b"]))
    got = {r["congressperson_slug"]: (r["bloc"], r["size"]) for r in V.vote_blocs(spark, sf001).collect()}
    assert got == expected


def test_components_on_a_long_chain_cross_checkpoints(spark):
    from curul.operators.graph import connected_components

    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(14)] + [("x", "y")], "src string, dst string")
    iso = spark.createDataFrame([("lonely",)], "id string")
    got = {r["id"]: r["component"] for r in connected_components(edges, iso).collect()}
    assert got == {**{f"n{i:02d}": "n00" for i in range(15)}, "x": "x", "y": "x", "lonely": "lonely"}


def test_pagerank_directed_with_dangling_vertices(spark):
    from curul.operators.graph import pagerank

    arcs = [("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0), ("c", "d", 1.0), ("a", "d", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]
    got = {r["id"]: r["rank"] for r in pagerank(spark.createDataFrame(arcs, "src string, dst string, weight double"),
                                                spark.createDataFrame([(n,) for n in nodes], "id string"),
                                                tol=1e-10).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((5, 5))
    for s, d, x in arcs:
        w[idx[s], idx[d]] = x
    out = w.sum(axis=1)
    r = np.full(5, 0.2)
    for _ in range(5000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / 5 + 0.85 * (flow + r[out == 0].sum() / 5)
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) <= 1e-6 * r[idx[n]]


def test_components_of_long_chains_and_large_stars(spark):
    """A chain of 1,000 vertices in random order is one component, found without a limit on rounds."""
    import random

    from curul.operators.graph import connected_components

    names = [f"v{i:04d}" for i in random.Random(1).sample(range(5_000), 1_000)]
    chain = list(zip(names, names[1:]))
    star = [("s0500", f"s{i:04d}") for i in range(1_000)]
    edges = spark.createDataFrame(chain + star + [("v0001", None), ("x", "x")], "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert {got[n] for n in names} == {min(names)}
    assert {got[f"s{i:04d}"] for i in range(1_000)} == {"s0000"}
    assert got["x"] == "x"
