"""Markdown to HTML for short workbook texts, as native expressions.

Covers headings, bold, italics, links and paragraphs; HTML special
characters are escaped first. Anything richer goes through a caller's own
renderer, wrapped in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def markdown_to_html(c: Column) -> Column:
    """Render a Markdown text column to HTML with regular expressions."""
    s = F.replace(c, F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    s = F.replace(s, F.lit(">"), F.lit("&gt;"))
    for level in range(6, 0, -1):
        s = F.regexp_replace(s, rf"(?m)^#{{{level}}}[ \t]+(.+?)[ \t]*#*[ \t]*$", rf"<h{level}>$1</h{level}>")
    s = F.regexp_replace(s, r"\*\*(.+?)\*\*", "<strong>$1</strong>")
    s = F.regexp_replace(s, r"__(.+?)__", "<strong>$1</strong>")
    s = F.regexp_replace(s, r"(?<![*\w])\*(?!\s)(.+?)(?<!\s)\*(?![*\w])", "<em>$1</em>")
    s = F.regexp_replace(s, r"(?<![_\w])_(?!\s)(.+?)(?<!\s)_(?![_\w])", "<em>$1</em>")
    s = F.regexp_replace(s, r"\[([^\]]+)\]\(([^)\s]+)\)", '<a href="$2">$1</a>')
    blocks = F.filter(F.split(F.trim(s), r"\n[ \t]*\n"), lambda b: F.trim(b) != "")
    wrapped = F.transform(
        blocks, lambda b: F.when(b.rlike(r"^<h[1-6]>.*</h[1-6]>$"), b).otherwise(F.concat(F.lit("<p>"), F.trim(b), F.lit("</p>")))
    )
    return F.when(c.isNotNull(), F.array_join(wrapped, "\n"))


def render_markdown(df: DataFrame, columns: Iterable[str], renderer: Callable[[str], str] | None = None) -> DataFrame:
    """Render the listed columns from Markdown to HTML; other columns are kept.
    ``renderer`` (text -> HTML) replaces the built-in subset; it runs in an
    Arrow-batched pandas UDF."""
    cols = set(columns)
    if renderer is None:
        render = markdown_to_html
    else:

        @F.pandas_udf("string")
        def render(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: None if t is None else renderer(t))

    return df.select(*[render(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])
