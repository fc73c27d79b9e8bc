"""Row filters, derived labels, casts, renames, patches and surrogate keys.

All of these are narrow transformations (no shuffle) except
``override_by_key``, whose patch side is a parameter-sized list and is
therefore broadcast, and ``add_surrogate_key`` on non-unique keys, which
aggregates equal rows (partial aggregation first, so hot keys stay cheap).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.functions.parse import remap_values


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_any(c: str | Column, patterns: Iterable[str]) -> Column:
    """True when the text matches any case-sensitive LIKE pattern."""
    col = _col(c)
    out = None
    for p in patterns:
        cond = col.like(p)
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def filter_like(df: DataFrame, col: str, patterns: Iterable[str]) -> DataFrame:
    """Keep rows whose ``col`` matches any LIKE pattern (NULL never matches)."""
    return df.filter(like_any(col, patterns))


def exclude_like(df: DataFrame, col: str, patterns: Iterable[str]) -> DataFrame:
    """Delete rows whose ``col`` matches any LIKE pattern; a NULL value survives."""
    return df.filter(~F.coalesce(like_any(col, patterns), F.lit(False)))


def classify_by_pattern(df: DataFrame, col: str, rules: Sequence[tuple[str, str]], out: str) -> DataFrame:
    """Derive ``out`` from LIKE rules ``(pattern, label)``: the last matching
    rule wins, no match gives NULL."""
    expr = None
    for pattern, label in rules:  # later rules are checked first
        cond = F.col(col).like(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else F.when(cond, F.lit(label)).otherwise(expr)
    return df.withColumn(out, expr if expr is not None else F.lit(None).cast("string"))


def flag_in_list(df: DataFrame, col: str, values: Iterable[str], out: str, dtype: str = "smallint") -> DataFrame:
    """``out`` is 1 for values in the list, otherwise 0 (NULL counts as 0)."""
    vals = list(values)
    return df.withColumn(out, F.when(F.col(col).isin(vals), 1).otherwise(0).cast(dtype))


def filter_list_head(
    df: DataFrame, group: str, position: str, limits: Mapping[str, int], default: int
) -> DataFrame:
    """Keep rows at the head of their list: ``position`` between 1 and the
    group's limit (``limits`` by exact group value, else ``default``). A NULL
    group or position fails."""
    limit_expr = F.lit(default)
    for g, n in limits.items():
        limit_expr = F.when(F.col(group) == g, F.lit(n)).otherwise(limit_expr)
    return df.filter(F.col(group).isNotNull() & F.col(position).between(F.lit(1), limit_expr))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns with ANSI semantics (bad values raise); others are kept."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> tuple[DataFrame, int]:
    """Rename columns through a dictionary in one projection.

    Identity and unlisted names are kept. Renames are simultaneous (a->b and
    b->c do not chain). Two columns ending with one name raise. Returns the
    frame and the number of columns renamed.
    """
    new = [mapping.get(c, c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"rename clash: {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    renamed = sum(1 for old, n in zip(df.columns, new) if old != n)
    return df.toDF(*new), renamed


def rename_by_dictionary(
    dataset: Mapping[str, DataFrame], columns: Mapping[str, str], tables: Mapping[str, str]
) -> tuple[dict[str, DataFrame], int, int]:
    """Rename every column of every table, then every table, through the two
    dictionaries. Returns the renamed dataset and the number of columns and
    tables renamed. A clash within one table, or two tables ending with one
    name, raises."""
    out: dict[str, DataFrame] = {}
    n_cols = 0
    for name, df in dataset.items():
        df2, n = rename_columns(df, columns)
        n_cols += n
        new_name = tables.get(name, name)
        if new_name in out:
            raise ValueError(f"table rename clash on {new_name!r}")
        out[new_name] = df2
    n_tables = sum(1 for name in dataset if tables.get(name, name) != name)
    return out, n_cols, n_tables


def override_by_key(df: DataFrame, key: str, patches: Mapping[object, Mapping[str, object]]) -> DataFrame:
    """Set columns on specific rows: ``patches`` maps a key value to
    ``{column: new value}``. A patch for an absent key does nothing and the
    row count never changes. Adds a boolean ``patched`` column.

    The patch table is a parameter-sized list, so it is broadcast.
    """
    spark = df.sparkSession
    cols = sorted({c for p in patches.values() for c in p})
    key_type = df.schema[key].dataType.simpleString()
    rows = [tuple([k] + [p.get(c) for c in cols] + [True]) for k, p in patches.items()]
    schema = ", ".join(
        [f"`{key}` {key_type}"] + [f"`__new_{c}` {df.schema[c].dataType.simpleString()}" for c in cols]
        + ["`__patched` boolean"]
    )
    patch_df = spark.createDataFrame(rows, schema)
    joined = df.join(F.broadcast(patch_df), on=key, how="left")
    out = [
        (F.when(F.col("__patched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c))
        for c in df.columns
    ]
    return joined.select(*out, F.coalesce(F.col("__patched"), F.lit(False)).alias("patched"))


def uuid_from_hex(h: Column) -> Column:
    """Format a 32-digit hex digest as an RFC 4122 name-based (version 3) UUID."""
    variant = F.lower(F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def stable_uuid(namespace: str, *cols: Column) -> Column:
    """Deterministic UUID of a namespace and values. Values are JSON-encoded
    so NULLs and separators cannot collide ('a',NULL differs from NULL,'a')."""
    payload = F.to_json(F.array(*[c.cast("string") for c in cols]))
    return uuid_from_hex(F.md5(F.concat(F.lit(namespace + "\u0000"), payload)))


def add_surrogate_key(df: DataFrame, namespace: str, key: Sequence[str], out: str = "id", unique: bool = True) -> DataFrame:
    """Give every row a deterministic UUID ``out``, replacing any old one.

    With a unique key the id depends on the key only, so it is identical on
    every rebuild whatever the row order or partitioning. Without one, the id
    hashes the whole row plus a copy number among exactly equal rows, computed
    by aggregating equal rows (no window, so a hot key is not sent to one task).
    """
    base = df.drop(out) if out in df.columns else df
    if unique:
        return base.withColumn(out, stable_uuid(namespace, *[F.col(k) for k in key]))
    cols = base.columns
    counted = base.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    exploded = counted.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    keyed = exploded.withColumn(
        out,
        stable_uuid(namespace, *[F.col(k) for k in key], F.to_json(F.struct(*[F.col(c) for c in cols])), F.col("__copy")),
    )
    return keyed.drop("__copies", "__copy")


def with_defaults(df: DataFrame, keep: Sequence[str], defaults: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Keep some columns and add constant ones: ``defaults`` maps a column name
    to ``(value, type)``, e.g. ``{'congressperson_counts': (0, 'int')}``."""
    return df.select(*[F.col(k) for k in keep], *[F.lit(v).cast(t).alias(n) for n, (v, t) in defaults.items()])


def explode_delimited(df: DataFrame, col: str, sep: str, out: str | None = None) -> DataFrame:
    """One row per ``sep``-separated token of ``col``. Tokens keep their
    spaces and empty tokens are kept ('a; b;' gives 'a', ' b', ''); a NULL
    value gives one row with NULL and a value equal to '' gives no row.
    ``sep`` is a literal separator, not a pattern."""
    target = out or col
    kept = df.filter(F.col(col).isNull() | (F.col(col) != ""))
    tokens = F.explode_outer(F.split(F.col(col), re.escape(sep)))
    return kept.select(*[c for c in df.columns if c != target], tokens.alias(target))
