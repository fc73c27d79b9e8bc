"""Mixing sources to target shares along a low-discrepancy schedule.

A training mix takes words from each source in blocks of equal size. Slot i of
the schedule goes to the source in whose stretch of the unit interval the
golden-ratio point ``frac(i / phi)`` falls, so at every moment each source has
had very nearly its share. The slots of a source are ranked, and the k-th slot
takes the k-th block of the source's shuffled documents, starting again from
the first block when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curul.llm.common import stored, word_count

GOLDEN = 0.6180339887498949
#: The unit interval is cut into so many cells, to find a point's source by an equality join.
CELLS = 4_096
#: Ranks and running sums are taken within such groups first, so that no source is sorted by one task.
SLOT_GROUP, SHUFFLE_GROUPS = 65_536, 4_096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size`` and ``target``.

    Sources in order of their code points, null last, take the weights in turn.
    A target never exceeds ``most_repeats`` times its source's size; what that
    leaves is shared among the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = totals.withColumn("source_no", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = numbered.withColumns({"weight": weight, "most": F.col("source_size") * most_repeats})
    # If the sources that fill up first are full, the level of the others is what remains by weight.
    # The true level is the highest of these.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    fuller = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    remains = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = ranked.withColumn("level", remains / F.sum("weight").over(fuller))
    return level.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_no", "source_size", F.least(F.col("weight") * F.col("level"), F.col("most").cast("double")).alias("target")
    )


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``(slot, source_no, turn, block, words)``: which block of which source
    each slot takes. ``words`` is less than the block only where the source's
    target is reached within it."""
    spark = sources.sparkSession
    words, size = F.round("target").cast("long"), F.col("source_size")
    quota = sources.filter("source_size > 0").select(
        "source_no", "source_size", words.alias("goal"), F.ceil(size / block_words).alias("blocks")
    ).withColumn("slots", F.expr(f"goal div source_size * blocks + ceil(goal % source_size / {block_words})"))
    upto = F.sum("slots").over(Window.orderBy("source_no"))
    quota = stored(quota.withColumns({"upto": upto, "all": F.sum("slots").over(Window.partitionBy())}), "quota")
    total = (quota.agg(F.max("all")).first()[0]) or 0

    point = (F.col("slot") + 0.5) * GOLDEN
    points = spark.range(total).select(F.col("id").alias("slot")).withColumn("at", point - F.floor(point))
    low, high = (F.col("upto") - F.col("slots")) / F.col("all"), F.col("upto") / F.col("all")
    cells = F.sequence(F.floor(low * CELLS), F.least(F.floor(high * CELLS), F.lit(CELLS - 1)))
    stretches = quota.filter("slots > 0").select(
        "source_no", low.alias("low"), F.when(F.col("upto") == F.col("all"), 2.0).otherwise(high).alias("high"), F.explode(cells).alias("cell")
    )
    placed = points.withColumn("cell", F.floor(F.col("at") * CELLS)).join(stretches, "cell")
    placed = placed.filter("low <= at AND at < high").select("slot", "source_no", F.expr(f"slot div {SLOT_GROUP}").alias("part"))

    counts = placed.groupBy("source_no", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    own = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot"))
    ranked = placed.withColumn("own", own).join(counts, ["source_no", "part"]).select(
        "slot", "source_no", (F.col("own") - 1 + F.col("earlier")).alias("turn")
    )
    # The points give a source a few slots more or less than it needs; the last slots even that out.
    given = counts.groupBy("source_no").agg(F.sum("n").alias("given"))
    missing = quota.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0))).filter("given < slots")
    missing = missing.select("source_no", F.explode(F.sequence("given", F.col("slots") - 1)).alias("turn"))
    missing = missing.select((F.lit(total) + F.col("turn")).alias("slot"), "source_no", "turn")
    slots = ranked.unionByName(missing).join(quota, "source_no").filter("turn < slots")
    block = F.col("turn") % F.col("blocks")
    start = block * block_words
    taken = F.expr("turn div blocks") * F.col("source_size") + start
    return slots.select(
        "slot", "source_no", "turn", block.alias("block"),
        F.least(F.lit(block_words), F.col("source_size") - start, F.col("goal") - taken).alias("words"),
    )


def shuffled_positions(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``: how many words of the same source precede the document in shuffled order."""
    key = F.xxhash64(F.lit(seed), "id")
    rows = sizes.withColumn("key", key).withColumn("part", F.pmod("key", F.lit(SHUFFLE_GROUPS)))
    sums = rows.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("source_no", "part").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("within", F.sum("size").over(inside) - F.col("size"))
    return placed.join(sums, ["source_no", "part"]).withColumn("start", F.col("earlier") + F.col("within")).drop("key", "part", "within", "earlier")


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, block_words: int = 1_024, seed: int = 1,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs``: ``id_col``, ``size`` in words,
    ``source_size``, ``target`` (words the mix takes from the source) and
    ``taken`` (words it takes from the document, repeats counted). The mix is as
    long as the corpus. A document is taken whole so many times, and of each
    source one document may be taken in part, from its start. Null texts have no
    words; a null source is a source of its own. The result depends on the rows
    and the seed only, not on their order.
    """
    sizes = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes"
    )
    sources = stored(source_targets(sizes, weights, most_repeats), "sources")
    named = sizes.join(sources.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
    placed = shuffled_positions(named.select("id", "size", "source_no", "source_size", "target"), seed)

    uses = schedule(sources, block_words).groupBy("source_no", "block").agg(F.collect_list("words").alias("takes"))
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + greatest(size, 1) - 1) div {block_words}")
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    at = F.col("block") * block_words
    low = F.greatest(F.col("start") - at, F.lit(0))
    high = F.least(F.col("start") + F.col("size") - at, F.lit(block_words))
    pieces = pieces.withColumns({"low": low, "high": high}).join(uses, ["source_no", "block"], "left")
    each: Column = F.aggregate(
        F.coalesce("takes", F.array().cast("array<bigint>")), F.lit(0).cast("long"),
        lambda total, words: total + F.greatest(F.least(words, F.col("high")) - F.col("low"), F.lit(0)),
    )
    whole = pieces.groupBy("id", "size", "source_no", "source_size", "target", "start").agg(
        F.sum(each).alias("taken"), F.count_if(F.col("block") == first).alias("rows")
    )
    # Rows without words share their place with others; all come back.
    return whole.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "taken"
    )
