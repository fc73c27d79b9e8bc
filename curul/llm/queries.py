"""Corpus preparation jobs over a dataset folder.

Each job is a function of the session and a folder that holds ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet tables, and applies one operator to the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.llm import bpe, exact_dedup, langid, line_dedup, mixing, neighbours, ranked_search, shards, simhash, toxicity, url_filter
from curul.llm.common import new_path
from curul.sources.parquet import read_table

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 50 words or more that stand earlier in the corpus."""
    docs = read_table(spark, root, "documents")
    return line_dedup.drop_repeated_lines(docs.select("doc_id", "text"))


def held_out(id_col: str) -> Column:
    """One document in five, by a checksum of its id, is kept from the classifier."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of four documents in five."""
    docs = read_table(spark, root, "documents")
    dictionaries = langid.fit_dictionaries(docs.filter(~held_out("doc_id")))
    found = langid.identify(docs, dictionaries)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page, by rules and else by the links of its host."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix with fixed source weights takes from each document."""
    return mixing.mix(read_table(spark, root, "documents"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token shards in training order; the index of their sequences."""
    ranks = shards.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    target = new_path(spark, "training-shards")
    return shards.write_training_shards(read_table(spark, root, "documents"), target, ranks)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical text, and which one stays."""
    return exact_dedup.exact_groups(read_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    Two tokenisations or vocabularies agree on a document only if its digests
    do, so encoders can be compared without storing the ids.
    """
    vocabulary = bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    tokens = bpe.encode_texts(read_table(spark, root, "documents"), vocabulary)
    ids = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    decoded = bpe.decode_ids(
        tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), "ids"), vocabulary
    )
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find where it has leaked into the corpus."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three documents in four."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs.filter(~held_out), read_table(spark, root, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
