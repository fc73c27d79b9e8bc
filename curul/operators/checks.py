"""Data-quality checks.

Each check is lazy and returns a DataFrame of
``(check, table, column, violations)``; several checks over one table are
computed in a single aggregate pass. ``enforce`` is the only action: it
collects the (tiny) report and raises when a listed check failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "check string, table string, column string, violations bigint"


class CheckFailed(RuntimeError):
    """Raised by ``enforce`` when a check reports violations."""


def _report(df: DataFrame, table: str, items: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One aggregate pass computing ``count_if`` of each violation predicate,
    unpivoted to report rows."""
    agg = df.agg(*[F.count_if(pred).alias(f"v{i}") for i, (_, _, pred) in enumerate(items)])
    stack = ", ".join(f"'{chk}', '{table}', '{col}', v{i}" for i, (chk, col, _) in enumerate(items))
    return agg.selectExpr(f"stack({len(items)}, {stack}) as (check, table, column, violations)").select(
        "check", "table", "column", F.col("violations").cast("bigint")
    )


def check_not_null(df: DataFrame, table: str, cols: Iterable[str]) -> DataFrame:
    """Rows with a NULL value, per column, in one pass."""
    return _report(df, table, [("not_null", c, F.col(c).isNull()) for c in cols])


def check_empty(df: DataFrame, table: str, check: str, column: str) -> DataFrame:
    """Every row of ``df``, a list of offenders found elsewhere, is a violation."""
    return _report(df, table, [(check, column, F.lit(True))])


def check_resolved(df: DataFrame, table: str, id_col: str, source_col: str) -> DataFrame:
    """Rows whose source text is present but whose looked-up id is NULL."""
    return _report(df, table, [("resolved", id_col, F.col(source_col).isNotNull() & F.col(id_col).isNull())])


def key_violations(df: DataFrame, key: Sequence[str], primary: bool = True) -> DataFrame:
    """Key values held by two or more rows, with their row count. For a
    primary key a NULL key (any NULL part) is a violation too; for a unique
    key NULLs may repeat."""
    keys = list(key)
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = F.col("rows") > 1
    if primary:
        bad = bad | any_null
    else:
        bad = bad & ~any_null
    return counted.filter(bad)


def check_unique(df: DataFrame, table: str, key: Sequence[str], primary: bool = True) -> DataFrame:
    """Rows breaking a primary or unique key: rows sharing a key value (and,
    for a primary key, rows with a NULL key part)."""
    v = key_violations(df, key, primary).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
    return v.select(
        F.lit("primary_key" if primary else "unique").alias("check"),
        F.lit(table).alias("table"),
        F.lit(",".join(key)).alias("column"),
        "violations",
    )


def orphans(child: DataFrame, parent: DataFrame, child_key: Column | str, parent_key: Column | str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (an anti-join)."""
    ck = F.col(child_key) if isinstance(child_key, str) else child_key
    pk = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    keys = parent.select(pk.alias("__pk")).filter(F.col("__pk").isNotNull()).distinct()
    return child.withColumn("__ck", ck).filter(F.col("__ck").isNotNull()).join(
        keys, F.col("__ck") == F.col("__pk"), "left_anti"
    )


def check_foreign_key(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str, child_key: Column | None = None
) -> DataFrame:
    """Child rows whose non-NULL reference points to no parent row."""
    ck = child_key if child_key is not None else F.col(column)
    bad = orphans(child, parent, ck, parent_key)
    return bad.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit("foreign_key").alias("check"), F.lit(table).alias("table"), F.lit(column).alias("column"), "violations"
    )


def orphans_by_table(children: Mapping[str, DataFrame], key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """``(table, child_value, rows)``: the non-NULL values of column ``key`` that match no
    parent row, for several tables with one parent. The parent is read once, and
    children are counted by value before they meet it."""
    values = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table"), key) for name, df in children.items()])
    counted = values.groupBy("table", key).agg(F.count(F.lit(1)).alias("rows"))
    return orphans(counted, parent, key, parent_key or key).select("table", F.col("__ck").alias("child_value"), "rows")


def check_foreign_keys(children: Mapping[str, DataFrame], key: str, parent: DataFrame) -> DataFrame:
    """``check_foreign_key`` for several tables with one parent, on a column of the same name."""
    bad = orphans_by_table(children, key, parent)
    sums = bad.agg(*[F.sum(F.when(F.col("table") == name, F.col("rows"))).alias(name) for name in children])
    rows = F.array(*[F.struct(F.lit(name).alias("table"), F.coalesce(name, F.lit(0)).alias("violations")) for name in children])
    return sums.select(F.inline(rows)).select(F.lit("foreign_key").alias("check"), "table", F.lit(key).alias("column"), "violations")


def conformance_rules(spec: Mapping[str, Mapping[str, object]]) -> list[tuple[str, str, Column]]:
    """Violation predicates from a column spec such as
    ``{'id_sexo': {'max_length': 1}, 'posicion': {'type': 'smallint'},
    'hoja_vida_id': {'nullable': False}, 'id_dni': {'pattern': '^[0-9]{1,9}$'}}``.
    Lengths count characters. A NULL value only breaks ``nullable: False``."""
    items = []
    for col, rule in spec.items():
        c = F.col(col)
        preds = []
        if "max_length" in rule:
            preds.append(F.char_length(c) > F.lit(rule["max_length"]))
        if "type" in rule:
            preds.append(c.isNotNull() & c.try_cast(str(rule["type"])).isNull())
        if "pattern" in rule:
            preds.append(c.isNotNull() & ~c.rlike(str(rule["pattern"])))
        if "min" in rule:
            preds.append(c < F.lit(rule["min"]))
        if "max" in rule:
            preds.append(c > F.lit(rule["max"]))
        if rule.get("nullable") is False:
            preds.append(c.isNull())
        if not preds:
            continue
        pred = preds[0]
        for p in preds[1:]:
            pred = pred | p
        items.append(("conformance", col, F.coalesce(pred, F.lit(False))))
    return items


def check_conformance(df: DataFrame, table: str, spec: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Values breaking declared types, ranges, lengths or NOT NULL rules,
    counted per column in one pass."""
    return _report(df, table, conformance_rules(spec))


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce(report: DataFrame, checks: Iterable[str] | None = None) -> DataFrame:
    """Raise ``CheckFailed`` when any report row (of the listed check kinds)
    has violations; otherwise return the report. The report is a handful of
    rows, so collecting it is cheap."""
    rows = report.collect()
    wanted = set(checks) if checks is not None else None
    bad = [r for r in rows if r["violations"] and (wanted is None or r["check"] in wanted)]
    if bad:
        detail = "; ".join(f"{r['check']} {r['table']}.{r['column']}: {r['violations']}" for r in bad)
        raise CheckFailed(detail)
    return report
