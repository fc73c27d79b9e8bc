"""Language identification by compression.

Text compresses best after text of its own language. For each language a
zstandard dictionary holds raw sample text; a document is compressed in small
blocks with every dictionary in turn, and the language whose dictionary gives
the smallest total wins. Where the runner-up comes close, the document is
rejected as undecided.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
#: Bytes that are compressed at a time; small, so that the dictionary and not the text's own past decides.
BLOCK = 1_024
LEVEL = 6


def plain(text: str) -> str:
    """Letters only, in lower case, words separated by single spaces."""
    return re.sub(r"[\W\d_]+", " ", text).lower()


def fit_dictionaries(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
    sample_texts: int = 400, sample_chars: int = 2_000, dictionary_bytes: int = 100_000,
) -> dict[str, bytes]:
    """Sample text of each language, the most frequent language first.

    The sample is bounded: ``sample_texts`` different texts a language, chosen by
    a hash of the text, of which the first ``sample_chars`` characters count.
    However many copies a text has, it is sampled once. Rows without a text or a
    label take no part.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna().withColumn("h", F.xxhash64("text"))
    # Texts are counted by ranges of the hash first, so that only the few ranges that hold the sample are sorted.
    part = F.shiftright("h", 48)
    copies = rows.groupBy("lang", "h").agg(F.count(F.lit(1)).alias("n"))
    counts = copies.groupBy("lang", part.alias("part")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts"))
    enough = F.sum("texts").over(Window.partitionBy("lang").orderBy("part")) >= sample_texts
    shares = counts.withColumn("last", F.when(enough, F.col("part"))).groupBy("lang").agg(
        F.sum("n").alias("n"), F.coalesce(F.min("last"), F.max("part")).alias("last")
    ).collect()
    if not shares:
        return {}
    last = F.create_map(*[F.lit(v) for r in shares for v in (r["lang"], r["last"])])[F.col("lang")]
    order = Window.partitionBy("lang").orderBy("h")
    picked = (
        rows.filter(part <= last)
        .groupBy("lang", "h")
        .agg(F.min(F.substring("text", 1, sample_chars)).alias("text"))
        .withColumn("k", F.row_number().over(order))
        .filter(F.col("k") <= sample_texts)
        .orderBy("lang", "k")
    )
    samples: dict[str, list[str]] = {lang: [] for n, lang in sorted((-r["n"], r["lang"]) for r in shares)}
    for row in picked.collect():
        samples[row["lang"]].append(plain(row["text"]))
    return {lang: " ".join(texts).encode("utf-8", "replace")[:dictionary_bytes] for lang, texts in samples.items()}


class Classifier:
    """One compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = list(dictionaries)
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        self.compressors = []
        for sample in dictionaries.values():
            known = zstandard.ZstdCompressionDict(sample or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and how much smaller it compresses than the runner-up,
        as a share of the latter. Ties go to the more frequent language."""
        letters = plain(text or "")
        if not self.languages or not any(c.isalpha() for c in letters):
            return UNDETERMINED, 0.0
        data = letters.encode("utf-8", "replace")
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]
        best, *rest = np.argsort(sizes, kind="stable").tolist()
        return self.languages[best], (1 - sizes[best] / sizes[rest[0]]) if rest else 1.0


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``(lang_pred, score)`` of a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang_pred", "score"])

    return classify(text)


def undecided(found: Column, min_margin: float = 0.01) -> Column:
    """Whether a result of ``language`` is too close to call: the score is under
    ``min_margin``, as it is for texts that are null or have no letter."""
    return found["score"] < min_margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``rejected`` for every row.

    The score runs from 0 to 1: the margin between the best and the second-best
    language. ``rejected`` marks the undecided. Texts that are null or have no
    letter get the language ``und``. Whole texts are read, however long.
    Repeated rows and null ids pass through; other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("id"), language(F.col(text_col), dictionaries).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.lang_pred", "found.score", undecided(F.col("found")).alias("rejected"))
