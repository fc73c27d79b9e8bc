"""Exact duplicate groups by deterministic block naming.

Two documents are copies when their texts are identical. The text of every
document is cut into fixed-size blocks; the distinct blocks are sorted and
numbered, so that equal blocks, and only those, share an integer name. Adjacent names are then paired and the distinct pairs numbered in
turn, which halves the length each time, until every document has one name.
Names compare contents and not hashes, so no two different texts ever meet.

Everything here is DataFrame expressions. Blocks are sorted by a 64-bit hash and
then by content. All distinct blocks are compared in full once, to find hashes
that different blocks share; elsewhere the hash stands for its only block, so
that the text needn't be moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curul.llm.common import stored

#: Names are numbered within this many buckets, so that no task sorts them all.
BUCKETS = 65_536


def _named(rows: DataFrame, by: list[str]) -> DataFrame:
    """Add ``name``: one integer per distinct value of the columns ``by``,
    given by sort order within a bucket and thus the same on every run."""
    bucket = F.pmod(F.xxhash64(*by), F.lit(BUCKETS))
    order = Window.partitionBy("bucket").orderBy(*by)
    names = (
        rows.select(*by)
        .distinct()
        .withColumn("bucket", bucket)
        .select(*by, (F.shiftleft("bucket", 40) + F.row_number().over(order)).alias("name"))
    )
    return rows.join(names, by)


def block_hash(block: Column) -> Column:
    return F.xxhash64(block)


def _without_text(cut: DataFrame) -> DataFrame:
    """Replace ``block`` by ``hash`` and ``nth``, which agree for equal blocks
    only: ``nth`` counts the different blocks of one hash, or is 0 for a single one."""
    rows = cut.withColumn("hash", block_hash(F.col("block")))
    blocks = rows.select("hash", "block")
    shared = stored(blocks.distinct().groupBy("hash").count().filter("count > 1").select("hash"), "shared")
    nth = F.row_number().over(Window.partitionBy("hash").orderBy("block"))
    told_apart = stored(blocks.join(shared, "hash", "left_semi").distinct().withColumn("nth", nth), "told-apart")
    return rows.join(told_apart, ["hash", "block"], "left").select(
        *[c for c in cut.columns if c != "block"], "hash", F.coalesce("nth", F.lit(0)).alias("nth")
    )


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 16_384
) -> DataFrame:
    """Group documents with identical text and keep the one with the largest id.

    Returns one row per document: ``id_col``, ``keep_id`` (the id that stays),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty,
    and all empty texts are copies of each other. A document given twice under
    one id with one text counts once. A null id is smaller than any other.
    Columns other than the two named are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = F.when(F.length("text") <= block_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    cut = texts.select("id", F.sha2("text", 256).alias("sha"), blocks.alias("blocks"))
    cut = cut.select("id", "sha", F.size("blocks").alias("parts"), F.posexplode("blocks").alias("pos", "block"))
    named = _named(stored(_without_text(cut).distinct(), "blocks"), ["hash", "nth"])
    names = stored(named.select("id", "sha", "parts", "pos", "name"), "names")

    level, finished = 0, []
    while True:
        finished.append(names.filter("parts = 1").select("id", "sha", F.lit(level).alias("level"), "name"))
        rest = names.filter("parts > 1")
        if rest.isEmpty():
            break
        side = F.col("pos") % 2
        pairs = rest.groupBy("id", "sha", "parts", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        named = _named(pairs, ["left", "right"])
        names = stored(named.select("id", "sha", F.ceil(F.col("parts") / 2).alias("parts"), "pos", "name"), "pairs")
        level += 1

    identity = finished[0]
    for more in finished[1:]:
        identity = identity.unionByName(more)
    groups = identity.groupBy("level", "name").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("size"))
    return identity.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
