"""From raw documents to the token ids of a training corpus.

The stages run in order, each over everything that the one before kept, and each
result is written before the next stage reads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curul.llm import bpe, langid, line_dedup, mixing, simhash
from curul.llm.common import WORD, stored
from curul.llm.queries import tokenizer_file
from curul.sources.parquet import read_table


def with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` anew after the texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear. Texts without a letter and those that
    two languages explain equally well go. Learns from the labels in ``docs``;
    without any, nothing can be told apart and nothing stays."""
    found = langid.language(F.col("text"), langid.fit_dictionaries(docs))
    return docs.filter(~langid.undecided(found))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the passages that stand earlier in the corpus."""
    return with_length(line_dedup.drop_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.
    Rows that share an id are one document; rows without an id stay."""
    groups = simhash.near_duplicates(docs.filter("doc_id IS NOT NULL"))
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id IS NULL")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as the source weights ask for,
    the last time perhaps in part. Documents that the mix does not reach, and
    those without words, go. Every row has its own share, also without an id."""
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text", "source"))
    # rows that agree in all of this can stand for one another; they are told apart by number
    number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    taken, size = F.col("taken"), F.col("size")
    times = F.when(size > 0, F.ceil(taken / size)).otherwise(0)
    mix = mixing.mix(docs.select(key.alias("key"), "text", "source"), id_col="key").select("key", "size", "taken", number.alias("number"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")).withColumn("number", number)
    joined = rows.join(mix.filter(times > 0), ["key", "number"])
    copies = joined.select("row", "size", "taken", F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("copy"))
    left = taken - (F.col("copy") - 1) * size
    words = F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(left >= size, F.col("row.text")).otherwise(F.array_join(F.slice(words, 1, left.cast("int")), ""))
    return with_length(copies.select(text.alias("text"), *[f"row.{c}" for c in docs.columns if c != "text"])).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document of the mix."""
    tokens = bpe.encode_texts(docs, bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.json")))
    return tokens.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
