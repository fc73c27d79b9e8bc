"""Spreadsheet workbooks exported as one CSV per tab.

A tab's first row is its header; only columns A to Z are read, long rows
are cut, short rows are padded with NULL and empty cells are NULL. Column
types come from the ``column_type`` control tab by column name, whatever the
table; a column without a rule is nullable text. The ``tables`` tab lists
the tabs to load with their primary key and an enabled flag, ``markdown``
names the columns to render and ``foreign_keys`` the references to check.
Only the small control tabs are collected; data tabs stay distributed.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.markdown import render_markdown
from curul.operators.checks import check_conformance, check_foreign_key, check_unique, union_reports

MAX_COLUMNS = 26
FALSE_TEXTS = {"", "0", "false", "no", "n", "f"}
# Spreadsheet type names and the Spark type each maps to.
SHEET_TYPES = {
    "text": "string", "varchar": "string", "char": "string", "string": "string",
    "int": "int", "integer": "int", "smallint": "smallint", "bigint": "bigint",
    "numeric": "decimal(15,2)", "decimal": "decimal(15,2)", "real": "double", "float": "double", "double": "double",
    "float8": "double", "boolean": "boolean", "bool": "boolean", "date": "date", "uuid": "string",
}


def tab_path(folder: str, tab: str) -> str:
    return f"{folder.rstrip('/')}/{tab}.csv"


def read_sheet(spark: SparkSession, path: str, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Read one exported tab as text: header names, first ``max_columns``
    columns, short rows padded with NULL, empty cells NULL. Cells may hold
    line breaks, so each file is parsed whole (tabs are small)."""
    df = spark.read.options(header=True, mode="PERMISSIVE", escape='"', multiLine=True).csv(path)
    keep = df.columns[:max_columns]
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in keep])


def spark_type(sheet_type: str) -> str:
    """Spark type for a spreadsheet type name; unknown names raise."""
    base = sheet_type.strip().lower().split("(")[0].strip()
    if base not in SHEET_TYPES:
        raise ValueError(f"unsupported column type {sheet_type!r}")
    if base in ("numeric", "decimal") and "(" in sheet_type:
        return "decimal" + sheet_type[sheet_type.index("("):].replace(" ", "")
    return SHEET_TYPES[base]


def truthy(text: str | None) -> bool:
    return text is not None and text.strip().lower() not in FALSE_TEXTS


def apply_column_types(
    df: DataFrame, column_types: Mapping[str, tuple[str, bool]]
) -> tuple[DataFrame, dict[str, dict[str, object]]]:
    """Type each column by the rule for its name ``{column: (type, nullable)}``.
    Values that do not fit become NULL here and are counted by the returned
    conformance spec (type and NOT NULL rules), to be checked on the raw tab."""
    out, spec = [], {}
    for c in df.columns:
        if c in column_types:
            t, nullable = column_types[c]
            st = spark_type(t)
            out.append(F.col(c).try_cast(st).alias(c) if st != "string" else F.col(c))
            rule: dict[str, object] = {}
            if st != "string":
                rule["type"] = st
            if not nullable:
                rule["nullable"] = False
            if rule:
                spec[c] = rule
        else:
            out.append(F.col(c))
    return df.select(*out), spec


def _control(spark: SparkSession, folder: str, tab: str) -> list:
    path = tab_path(folder, tab)
    if not tab_exists(spark, path):
        return []
    return read_sheet(spark, path).collect()


def load_workbook(
    spark: SparkSession, folder: str, table: str | None = None, markdown: bool = False
) -> tuple[dict[str, DataFrame], DataFrame | None]:
    """Load the enabled tabs that exist, typed by the column rules, and
    return them with a report of key, type and foreign-key violations.

    With ``table`` only that tab is loaded, untyped and unchecked (the quick
    single-table path). With ``markdown`` the configured columns are
    rendered to HTML."""
    if table is not None:
        return {table: read_sheet(spark, tab_path(folder, table))}, None
    tables = [r for r in _control(spark, folder, "tables") if truthy(r[2])]
    types = {}
    for r in _control(spark, folder, "column_type"):
        if r[0] and r[0] not in types:
            types[r[0]] = (r[1] or "text", truthy(r[2]))
    md = {}
    for r in _control(spark, folder, "markdown"):
        md.setdefault(r[0], []).append(r[1])
    loaded, reports = {}, []
    for r in tables:
        name, pk = r[0], r[1]
        path = tab_path(folder, name)
        if not tab_exists(spark, path):
            continue
        raw = read_sheet(spark, path)
        typed, spec = apply_column_types(raw, types)
        if spec:
            reports.append(check_conformance(raw, name, spec))
        if pk:
            if pk in typed.columns:
                reports.append(check_unique(typed, name, [pk], primary=True))
            else:
                warnings.warn(f"primary key {pk!r} is not a column of {name}", stacklevel=2)
        if markdown and name in md:
            typed = render_markdown(typed, [c for c in md[name] if c in typed.columns])
        loaded[name] = typed
    for r in _control(spark, folder, "foreign_keys"):
        child, col, parent, pcol = r[0], r[1], r[2], r[3]
        if child in loaded and parent in loaded:
            reports.append(check_foreign_key(loaded[child], child, col, loaded[parent], pcol))
    return loaded, (union_reports(reports) if reports else None)


def tab_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False
