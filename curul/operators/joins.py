"""Equi-joins: membership, lookups, links and cascades.

Lookups reduce the dimension side to one row per key before joining, so a
join never multiplies fact rows. Spark picks broadcast or sort-merge from the
sizes it measures at run time (adaptive execution); nothing here forces a
broadcast of a side that grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curul.session import shared_dir

#: Child table, its column, parent table, and the column of the parent that it refers to.
ForeignKey = tuple[str, str, str, str]


def _on(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _any_null(cols: Sequence[str]) -> Column:
    out = None
    for c in cols:
        cond = F.col(c).isNull()
        out = cond if out is None else (out | cond)
    return out


def keep_matching(df: DataFrame, other: DataFrame, on: str | Sequence[str], keep_null_keys: bool = True) -> DataFrame:
    """Semi-join: keep rows whose key occurs in ``other``. Rows with a NULL key
    are kept too by default (the behaviour of ``DELETE ... WHERE k NOT IN``)."""
    keys = _on(on)
    parent = other.select(*keys).filter(~_any_null(keys))
    matched = df.join(parent, on=keys, how="left_semi")
    if not keep_null_keys:
        return matched
    return matched.unionByName(df.filter(_any_null(keys)))


def drop_matching(df: DataFrame, other: DataFrame, on: str | Sequence[str], keep_null_keys: bool = False) -> DataFrame:
    """Anti-join: rows whose key does not occur in ``other``. Rows with a NULL key
    are dropped too by default."""
    keys = _on(on)
    parent = other.select(*keys).filter(~_any_null(keys))
    return (df if keep_null_keys else df.filter(~_any_null(keys))).join(parent, on=keys, how="left_anti")


def prune_links(links: DataFrame, nodes: DataFrame, ends: Sequence[str], node_key: str) -> DataFrame:
    """Keep a link only if every end is a known node (exact match)."""
    out = links
    for end in ends:
        known = nodes.select(F.col(node_key).alias(end)).filter(F.col(end).isNotNull()).distinct()
        out = out.join(known, on=end, how="left_semi")
    return out


def membership_flags(
    df: DataFrame, child: DataFrame, on: str, predicates: Mapping[str, Column], dtype: str = "smallint"
) -> DataFrame:
    """Per named predicate, 1 if any child row of the key meets it, else 0.
    The child side is aggregated before the join."""
    aggs = [F.max(F.when(p, 1).otherwise(0)).alias(n) for n, p in predicates.items()]
    flags = child.groupBy(on).agg(*aggs)
    joined = df.join(flags, on=on, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.coalesce(F.col(n), F.lit(0)).cast(dtype).alias(n) for n in predicates],
    )


def unique_lookup(dim: DataFrame, key: str | Sequence[str], id_col: str) -> DataFrame:
    """One row per non-NULL key with the smallest id, so a lookup against it
    can never multiply rows."""
    keys = _on(key)
    return dim.filter(~_any_null(keys)).groupBy(*keys).agg(F.min(id_col).alias(id_col))


def resolve_ids(
    fact: DataFrame, dim: DataFrame, fact_key: str | Sequence[str], dim_key: str | Sequence[str], id_col: str, out: str
) -> DataFrame:
    """Look up ``out`` = ``dim.id_col`` by key. Never changes the row count;
    no match gives NULL; several matches take the smallest id."""
    fk, dk = _on(fact_key), _on(dim_key)
    lookup = unique_lookup(dim, dk, id_col).select(
        *[F.col(d).alias(f"__k{i}") for i, d in enumerate(dk)], F.col(id_col).alias(out)
    )
    cond = [F.col(f) == F.col(f"__k{i}") for i, f in enumerate(fk)]
    base = fact.drop(out) if out in fact.columns else fact
    return base.join(lookup, on=cond, how="left").drop(*[f"__k{i}" for i in range(len(dk))])


def resolve_ids_where(
    fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, id_col: str, out: str, guard: Column
) -> DataFrame:
    """Like ``resolve_ids`` on a computed fact key, but only rows meeting
    ``guard`` are looked up; the guard sits in the join condition so other
    rows are kept with a NULL id."""
    lookup = unique_lookup(dim, dim_key, id_col).select(F.col(dim_key).alias("__k"), F.col(id_col).alias(out))
    base = fact.drop(out) if out in fact.columns else fact
    return base.join(lookup, on=(fact_key == F.col("__k")) & guard, how="left").drop("__k")


def relate_by_keys(target: DataFrame, ref: DataFrame, name: str, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """Add ``<name>_id``: the id of the ``ref`` row with equal key columns."""
    return resolve_ids(target, ref, keys, keys, id_col, f"{name}_id")


def periods(df: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``(key, value, since, until)``: how long each key kept its value, from rows that
    state it at times ``at`` (one row per key and time). The last period is open."""
    order = Window.partitionBy(key).orderBy(at)
    row = F.row_number().over(order)
    changed = df.withColumn("__new", (row == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(order))).filter("__new")
    return changed.select(key, value, F.col(at).alias("since"), F.lead(at).over(order).alias("until"))


def value_as_of(df: DataFrame, held: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``df`` with the value that each row's key had at the row's time, from
    ``periods``; NULL before the first period and for rows without a time."""
    h = held.select(F.col(key).alias("__key"), value, "since", "until")
    within = (F.col(at) >= F.col("since")) & (F.col("until").isNull() | (F.col(at) < F.col("until")))
    return df.join(h, (F.col(key) == F.col("__key")) & within, "left").drop("__key", "since", "until")


def _cascaded_deletes(dataset: Mapping[str, DataFrame], fks: Sequence[ForeignKey], deleted: Mapping[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """Values that vanish from each referenced column ``(table, column)``.

    Rows that point to a vanished value vanish too, and with them the values that other
    rows point to. This goes on until nothing new vanishes, however many levels there
    are and even where tables point to each other or to themselves."""
    keys = {(parent, column) for _, _, parent, column in fks}
    gone: dict[tuple[str, str], DataFrame] = {}
    fresh: dict[tuple[str, str], DataFrame] = {}
    for table, rows in deleted.items():
        own = sorted(column for parent, column in keys if parent == table)
        given = rows.columns[0]
        match = F.col(given if given in own else own[0]) == F.col("__gone")
        hit = dataset[table].join(rows.select(F.col(given).alias("__gone")), match, "left_semi")
        for column in own:
            fresh[table, column] = hit.select(F.col(column).alias("key")).distinct().checkpoint()
    while fresh:
        for place, values in fresh.items():
            gone[place] = gone[place].unionByName(values) if place in gone else values
        found: dict[tuple[str, str], list[DataFrame]] = {}
        for child, column, parent, key in fks:
            if (parent, key) in fresh:
                hit = dataset[child].join(fresh[parent, key], F.col(column) == F.col("key"), "left_semi")
                for place in keys:
                    if place[0] == child:
                        found.setdefault(place, []).append(hit.select(F.col(place[1]).alias("key")))
        fresh = {}
        for place, parts in found.items():
            values = reduce(DataFrame.unionByName, parts).distinct()
            if place in gone:
                values = values.join(gone[place], "key", "left_anti")
            values = values.checkpoint()
            if not values.isEmpty():
                fresh[place] = values
    return gone


def _inherited(fks: Sequence[ForeignKey], place: tuple[str, str]) -> set[tuple[str, str]]:
    """Columns that take over a change of column ``place``, itself included."""
    reached, open_ends = {place}, [place]
    while open_ends:
        parent = open_ends.pop()
        for child, column, *key in fks:
            if tuple(key) == parent and (child, column) not in reached:
                reached.add((child, column))
                open_ends.append((child, column))
    return reached


def cascade_changes(
    dataset: Mapping[str, DataFrame],
    fks: Sequence[ForeignKey],
    deleted: Mapping[str, DataFrame] | None = None,
    rekeyed: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Carry deletions and key changes along foreign keys to all levels.

    ``fks`` lists ``(child, column, parent, key)``; tables may refer to each other in a
    cycle and to themselves. ``deleted[t]`` has one column with key values of table
    ``t``, named like the key where ``t`` has several. ``rekeyed[t]`` has columns
    ``old`` and ``new``. Deletions come first and go by the old keys. All changes of a
    column apply at once, so two keys can trade places. Nothing is collected.
    """
    shared_dir(next(iter(dataset.values())).sparkSession)
    gone = _cascaded_deletes(dataset, fks, deleted or {})
    changes: dict[tuple[str, str], DataFrame] = {}
    for table, pairs in (rekeyed or {}).items():
        for column in {key for _, _, parent, key in fks if parent == table}:
            for place in _inherited(fks, (table, column)):
                own = pairs.select("old", "new")
                changes[place] = changes[place].unionByName(own).distinct() if place in changes else own
    out = {}
    for table, df in dataset.items():
        own = [((table, key), key) for key in {key for _, _, parent, key in fks if parent == table}]
        links = [((parent, key), column) for child, column, parent, key in fks if child == table]
        for place, column in own + links:
            if place in gone:
                df = df.join(gone[place], F.col(column) == F.col("key"), "left_anti")
        for column in dataset[table].columns:
            if (table, column) in changes:
                pairs = changes[table, column].select(F.col("old").alias("__old"), F.col("new").alias("__new"))
                df = df.join(pairs, F.col(column) == F.col("__old"), "left").withColumn(column, F.coalesce("__new", column)).drop("__old", "__new")
        out[table] = df.select(*dataset[table].columns)
    return out
