"""CSV inputs bound to declared schemas.

Fields bind by position, never by header name: header names in the bundled
files may differ from the column names. An unquoted empty field is NULL and
a quoted empty field is '' (the difference matters to placeholder rules).
Any malformed row aborts the load; because Spark only parses the columns a
plan uses, ``validate`` forces every column of every row to be parsed once.
``multiLine`` is left off there so large files still split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A character that never occurs in the inputs, so only unquoted empty fields read as NULL.
UNUSED_NULL_MARK = "\u0000"


def _parse_schema(spark: SparkSession, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def read_csv_positional(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Sequence[str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a headed CSV binding its fields by position.

    ``columns`` names, in file order, the target columns the fields fill;
    the other columns of ``schema`` take their ``defaults`` (NULL if none).
    Malformed rows raise when the data is read.
    """
    target = _parse_schema(spark, schema)
    by_name = {f.name: f for f in target.fields}
    cols = list(columns) if columns is not None else [f.name for f in target.fields]
    file_schema = StructType([by_name[c] for c in cols])
    df = (
        spark.read.schema(file_schema)
        .options(header=True, escape='"', mode="FAILFAST", nullValue=UNUSED_NULL_MARK, enforceSchema=True)
        .csv(path)
    )
    defaults = dict(defaults or {})
    out = []
    for f in target.fields:
        if f.name in cols:
            out.append(F.col(f.name))
        else:
            out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV without a declared schema: columns are named by the
    header and hold the text as it stands, line breaks and outer spaces
    included. Only empty text is NULL; nothing is guessed to be a number."""
    read = spark.read.options(header=True, escape='"', multiLine=True, mode="FAILFAST", nullValue=UNUSED_NULL_MARK).csv(path)
    return read.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in read.columns])


def validate(df: DataFrame) -> int:
    """Parse every column of every row once and return the row count; a
    malformed row raises. (A plain ``count()`` would parse no column; the
    maximum of a row hash needs every one.)"""
    hashed = df.select(F.xxhash64(*[F.col(c) for c in df.columns]).alias("h"))
    return hashed.agg(F.count(F.lit(1)).alias("n"), F.max("h").alias("m")).first()["n"]
