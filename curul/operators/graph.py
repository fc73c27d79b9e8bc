"""Graph algorithms as iterated DataFrame joins.

Both algorithms keep the vertex and edge tables distributed and work by joins
and aggregates. The lineage is cut with ``checkpoint()`` into the session's
checkpoint folder every few iterations, so a lost executor recomputes at most
those iterations, and plans stay small.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.session import shared_dir

log = logging.getLogger(__name__)


def _state(edges: DataFrame) -> tuple[int, int]:
    """Order-free summary of an edge set, to see whether a round changed it."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("h")).first()
    return row["n"], row["h"] or 0


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected
    component, edges taken as undirected. Returns ``(id, component)``.

    Vertices default to the edge ends; extra isolated vertices become their
    own components. Edges with a null end are ignored.

    Each round rewires the graph twice without changing its components: first
    every vertex hands its larger neighbours over to its smallest neighbour,
    then its smaller ones. Distances shrink by a factor each time, so the
    number of rounds grows with the logarithm of the longest chain, and the
    loop ends when every component is a star around its smallest vertex. No
    round gathers a vertex's neighbours in one place: the smallest neighbour
    comes from a pre-aggregated minimum and is joined back.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(F.col("src"), F.col("dst")).filter(F.col("src") != F.col("dst"))
    links = ends.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    links = links.checkpoint(eager=True)
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(F.col(vertices.columns[0]).alias("id")))
    before = _state(links)
    while before[0]:
        # larger neighbours move to the smallest of the neighbourhood
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy("src").agg(F.min("dst").alias("low"))
        handed = both.join(smallest, "src").filter(F.col("dst") > F.col("src"))
        handed = handed.select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        # smaller neighbours and the vertex itself move to the smallest one
        smallest = handed.groupBy("src").agg(F.min("dst").alias("low"))
        moved = handed.join(smallest, "src").filter(F.col("dst") != F.col("low"))
        links = moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            smallest.select("src", F.col("low").alias("dst"))
        )
        links = links.distinct().checkpoint(eager=True)
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return (
        ids.filter(F.col("id").isNotNull())
        .distinct()
        .join(roots, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iterations: int = 2000,
    block: int = 6,
) -> DataFrame:
    """Weighted PageRank over directed edges ``(src, dst, weight)``.

    r(v) = (1-d)/N + d * (sum over in-edges r(u) w(u,v)/W(u) + D/N), where
    W(u) is u's total out-weight and D the rank mass of vertices without
    out-edges, spread evenly. Returns ``(id, rank)``; ranks sum to 1.

    Each Spark job runs ``block`` iterations (one join and one aggregate
    each, no action in between) and is checkpointed; convergence is tested
    once per block, when the largest change between the block's last two
    iterations is at most ``tol`` and D has settled. Within a block D is
    held at its value from the previous block, which is exact when every
    vertex without out-edges is isolated (undirected graphs; those vertices
    start at their closed-form rank). When such vertices receive rank, D is
    refreshed after every iteration instead.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = edges.select("src", "dst", F.col("weight").cast("double").alias("weight")).filter(F.col("weight") > 0)
    e = e.checkpoint(eager=True)
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    trans = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    trans = trans.checkpoint(eager=True)
    ids = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(F.col(vertices.columns[0]).alias("id")))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    has_in = trans.select(F.col("dst").alias("id")).distinct().withColumn("has_in", F.lit(True))
    nodes = (
        ids.distinct()
        .join(has_out, "id", "left")
        .join(has_in, "id", "left")
        .select(
            "id",
            F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"),
            F.coalesce(F.col("has_in"), F.lit(False)).alias("has_in"),
        )
        .checkpoint(eager=True)
    )
    stats = nodes.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("has_out")).alias("dangling"),
        F.count_if(~F.col("has_out") & ~F.col("has_in")).alias("isolated"),
    ).first()
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "id string, rank double")
    no_in = nodes.filter(~F.col("has_in")).select("id")
    dangling_ids = nodes.filter(~F.col("has_out")).select("id", F.lit(True).alias("dangling"))
    k = stats["isolated"]
    if k == stats["dangling"] and k < n:
        # every dangling vertex is isolated (as in an undirected graph): their
        # rank has the closed form (1-d)/(N-d*k); starting from it keeps the
        # total mass exact, so only the fast-decaying error components remain
        r_iso = (1.0 - damping) / (n - damping * k)
        r_rest = (1.0 - k * r_iso) / (n - k)
        start = F.when(~F.col("has_out") & ~F.col("has_in"), F.lit(r_iso)).otherwise(F.lit(r_rest))
        mass = k * r_iso
    else:
        # dangling vertices receive rank, so their mass moves every iteration:
        # refresh it after each one (the plain power iteration)
        start = F.lit(1.0 / n)
        mass = stats["dangling"] / n
        block = 1
    ranks = nodes.select("id", start.alias("rank"))

    def step(r: DataFrame, base: float) -> DataFrame:
        flow = trans.join(r.select(F.col("id").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        fed = flow.select(F.col("dst").alias("id"), (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank"))
        return fed.unionByName(no_in.select("id", F.lit(base).alias("rank")))

    done = 0
    while done < max_iterations:
        base = (1.0 - damping) / n + damping * mass / n
        r = ranks
        for _ in range(block - 1):
            r = step(r, base)
        last = step(r, base)
        compared = last.join(r.select("id", F.col("rank").alias("previous")), "id")
        compared = compared.checkpoint(eager=True)
        done += block
        summary = compared.join(dangling_ids, "id", "left").agg(
            F.max(F.abs(F.col("rank") - F.col("previous"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("mass"),
        ).first()
        ranks = compared.select("id", "rank")
        log.debug("pagerank after %d iterations: delta=%s dangling mass=%s", done, summary["delta"], summary["mass"])
        settled = abs(summary["mass"] - mass) <= tol
        mass = summary["mass"]
        if summary["delta"] <= tol and settled:
            return ranks
    raise RuntimeError(f"PageRank has not converged to {tol} after {done} iterations")
