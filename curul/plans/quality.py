"""Data-quality reports over the raw tables, computed before publishing.

Each report is lazy; checks over one table are computed in one aggregate
pass, key checks with one aggregate per key and reference checks with one
anti-join per foreign key (the parent side reduced to distinct keys).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import fix_group_code
from curul.functions.text import label_slug
from curul.operators.checks import (
    _report,
    check_conformance,
    check_foreign_key,
    check_foreign_keys as check_references,
    check_not_null,
    check_unique,
    key_violations,
    orphans_by_table,
    union_reports,
)
from curul.operators.keys import minimal_keys
from curul.plans import duckdb_sql as q
from curul.plans.profiles import HUB_CTE, elected_candidacies, hub_frame
from curul.plans.sessions import with_roll_call_key
from curul.sources.parquet import read_table

# Parliamentary group codes in use in the current term.
KNOWN_GROUP_CODES = [
    "FRP", "AVA", "PLS", "MIR", "UDP", "ACU", "FAM", "SNL", "AP-PIS", "CD-JPP", "BCN", "PSJ", "NMA", "POC", "NAG",
]
# Text length limits of the typed hub table.
CANDIDATE_LENGTHS = {"expediente_estado": 12, "org_politica_nombre": 46, "cargo_nombre": 64, "postula_distrito": 48}
PROFILE_CHILDREN = ["elected", "education", "judgment", "asset", "external_record"]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Key, null, reference, length and digit checks over the raw tables."""
    t = {n: read_table(spark, root, n) for n in PROFILE_CHILDREN + ["candidate", "bill", "bill_tracking", "roll_call", "roll_call_mark"]}
    cand, marks = t["candidate"], t["roll_call_mark"]
    parts = [
        check_not_null(marks, "roll_call_mark", ["result", "parliamentary_group"]),
        check_unique(t["bill"], "bill", ["id"], primary=True),
        check_unique(cand, "candidate", ["hoja_vida_id", "fuente"], primary=True),
    ]
    parts.append(check_references({child: t[child] for child in PROFILE_CHILDREN}, "hoja_vida_id", cand))
    parts.append(check_foreign_key(t["bill_tracking"], "bill_tracking", "bill_id", t["bill"], "id"))
    mk = with_roll_call_key(marks).select(F.struct("nd", "nt").alias("k"), "nd", "nt")
    hk = with_roll_call_key(t["roll_call"]).filter(F.col("nd").isNotNull() & F.col("nt").isNotNull()).select(
        F.struct("nd", "nt").alias("k")
    )
    parts.append(
        check_foreign_key(
            mk.filter(F.col("nd").isNotNull() & F.col("nt").isNotNull()), "roll_call_mark", "date,time", hk, "k",
            child_key=F.col("k"),
        )
    )
    value_items = [("not_null", "id_dni", F.col("id_dni").isNull())]
    value_items += [("length", c, F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))) for c, n in CANDIDATE_LENGTHS.items()]
    value_items.append(("digits", "id_dni", F.col("id_dni").isNotNull() & ~F.col("id_dni").rlike("^[0-9]{8}$")))
    parts.append(_report(cand, "candidate", value_items))
    return union_reports(parts)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values breaking the primary keys of bill, district and the hub."""
    bill = read_table(spark, root, "bill")
    district = read_table(spark, root, "district")
    hub_rows = elected_candidacies(read_table(spark, root, "candidate"), read_table(spark, root, "elected"))
    parts = []
    for table, df, key in [("bill", bill, "id"), ("district", district, "ubigeo"), ("congressperson", hub_rows, "hoja_vida_id")]:
        v = key_violations(df.select(key), [key], primary=True)
        parts.append(v.select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key_value"),
                              F.col("rows").cast("bigint").alias("rows")))
    return union_reports(parts)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child values without a parent row, per declared foreign key."""
    t = {name: read_table(spark, root, name) for name in [*PROFILE_CHILDREN, "candidate", "bill", "bill_tracking"]}
    links = t["bill"].select(F.explode("grouped_with").alias("bill_id"))
    found = [
        orphans_by_table({name: t[name] for name in PROFILE_CHILDREN}, "hoja_vida_id", t["candidate"]),
        orphans_by_table({"bill_tracking": t["bill_tracking"], "bill": links}, "bill_id", t["bill"], "id"),
    ]
    return union_reports([
        bad.select(F.col("table").alias("child_table"), F.col("child_value").cast("string").alias("child_value"), "rows") for bad in found
    ])


def member_resolution_frame(marks: DataFrame, hub: DataFrame) -> DataFrame:
    """Marks whose label or group code resolves to no known member or group.
    Labels are resolved once per distinct label, then weighted by their marks."""
    per_label = marks.groupBy("congressperson").agg(F.count(F.lit(1)).alias("marks"))
    slugs = hub.select(F.col("person_slug").alias("slug")).filter(F.col("slug").isNotNull()).distinct()
    labelled = per_label.withColumn("slug", label_slug(F.col("congressperson"))).join(
        slugs.withColumn("known", F.lit(True)), "slug", "left"
    )
    member = labelled.agg(
        F.coalesce(F.sum(F.when(F.col("congressperson").isNotNull() & F.col("known").isNull(), F.col("marks"))), F.lit(0)).alias("violations"),
        F.coalesce(F.sum(F.when(F.col("congressperson").isNull(), F.col("marks"))), F.lit(0)).alias("nulls"),
    ).select(F.lit("member").alias("check"), "violations", "nulls")
    g = fix_group_code(F.col("parliamentary_group"))
    group = marks.agg(
        F.count_if(g.isNotNull() & ~g.isin(KNOWN_GROUP_CODES)).alias("violations"),
        F.count_if(F.col("parliamentary_group").isNull()).alias("nulls"),
    ).select(F.lit("group").alias("check"), "violations", "nulls")
    return member.unionByName(group).select(
        "check", F.col("violations").cast("bigint").alias("violations"), F.col("nulls").cast("bigint").alias("nulls")
    )


def check_member_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Member and group lookup checks on roll-call marks."""
    hub = hub_frame(read_table(spark, root, "candidate"), read_table(spark, root, "elected"))
    return member_resolution_frame(read_table(spark, root, "roll_call_mark"), hub)


# Conformance rules of the typed hub table, one per candidate column.
CANDIDATE_SPEC = {
    "id_dni": {"pattern": "^[0-9]{1,9}$"},
    "id_sexo": {"max_length": 1},
    "nacimiento_fecha": {"max_length": 10},
    "postula_ubigeo": {"pattern": "^[0-9]+$"},
    "postula_distrito": {"max_length": 48},
    "posicion": {"min": -32768, "max": 32767},
    "cargo_nombre": {"max_length": 64},
    "org_politica_nombre": {"max_length": 46},
    "expediente_estado": {"max_length": 12},
    "hoja_vida_id": {"nullable": False},
}


UNKEYED_TABLES = [
    "elected", "education", "judgment", "asset", "affiliation", "experience", "roll_call_mark", "legislature", "bill_label", "parliamentary_group",
]


def table_keys_frame(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Minimal keys and near-keys of each table. When a row was read doesn't identify it."""
    found = []
    for name, df in tables.items():
        total, keys = minimal_keys(df.drop("ingested_at"))
        found += [(name, ",".join(columns), "near_key" if violations else "key", violations, total) for columns, violations in keys]
    return spark.createDataFrame(found, "table_name string, columns string, kind string, violations bigint, rows bigint")


def table_keys(spark: SparkSession, root: str) -> DataFrame:
    """Columns that identify a row, or almost do, in the tables without declared keys."""
    return table_keys_frame(spark, {n: read_table(spark, root, n) for n in UNKEYED_TABLES})


def candidate_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Candidate values breaking the typed hub table's rules, per column."""
    report = check_conformance(read_table(spark, root, "candidate"), "candidate", CANDIDATE_SPEC)
    return report.select(F.col("column").alias("rule"), "violations")


# Reference SQL (DuckDB) for the quality queries, used by the tests.

QUALITY_REPORT_SQL = f"""
SELECT 'not_null' AS "check", 'candidate' AS "table", 'id_dni' AS "column",
  (count(*) FILTER (WHERE id_dni IS NULL))::BIGINT AS violations FROM candidate
UNION ALL SELECT 'not_null', 'roll_call_mark', 'result', (count(*) FILTER (WHERE result IS NULL))::BIGINT FROM roll_call_mark
UNION ALL SELECT 'not_null', 'roll_call_mark', 'parliamentary_group',
  (count(*) FILTER (WHERE parliamentary_group IS NULL))::BIGINT FROM roll_call_mark
UNION ALL SELECT 'primary_key', 'bill', 'id', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT id, count(*) AS n FROM bill GROUP BY 1 HAVING count(*) > 1 OR id IS NULL)
UNION ALL SELECT 'primary_key', 'candidate', 'hoja_vida_id,fuente', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT hoja_vida_id, fuente, count(*) AS n FROM candidate GROUP BY 1, 2
        HAVING count(*) > 1 OR hoja_vida_id IS NULL OR fuente IS NULL)
{"".join(f'''UNION ALL SELECT 'foreign_key', '{c}', 'hoja_vida_id', count(*)::BIGINT FROM {c}
  WHERE hoja_vida_id IS NOT NULL AND hoja_vida_id NOT IN (SELECT hoja_vida_id FROM candidate WHERE hoja_vida_id IS NOT NULL)
''' for c in PROFILE_CHILDREN)}
UNION ALL SELECT 'foreign_key', 'bill_tracking', 'bill_id', count(*)::BIGINT FROM bill_tracking
  WHERE bill_id IS NOT NULL AND bill_id NOT IN (SELECT id FROM bill WHERE id IS NOT NULL)
UNION ALL SELECT 'foreign_key', 'roll_call_mark', 'date,time', count(*)::BIGINT FROM (
  SELECT {q.any_date('date')} AS d, {q.clock('time')} AS t FROM roll_call_mark) m
  WHERE d IS NOT NULL AND t IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM roll_call r WHERE {q.any_date('r.date')} = m.d AND {q.clock('r.time')} = m.t)
{"".join(f'''UNION ALL SELECT 'length', 'candidate', '{c}', (count(*) FILTER (WHERE length({c}) > {n}))::BIGINT FROM candidate
''' for c, n in CANDIDATE_LENGTHS.items())}
UNION ALL SELECT 'digits', 'candidate', 'id_dni',
  (count(*) FILTER (WHERE id_dni IS NOT NULL AND NOT regexp_full_match(id_dni, '[0-9]{{8}}')))::BIGINT FROM candidate
"""

CHECK_PRIMARY_KEYS_SQL = f"""
WITH hub_rows AS (
  SELECT * FROM candidate WHERE hoja_vida_id IN (SELECT hoja_vida_id FROM elected)
    AND (expediente_estado IS NULL OR NOT ({" OR ".join(f"expediente_estado LIKE '%{p}%'" for p in ["IMPROCEDENTE", "EXCLUSION", "RENUNCI", "RETIRO"])}))
)
SELECT 'bill' AS "table", id AS key_value, count(*)::BIGINT AS rows FROM bill GROUP BY 2 HAVING count(*) > 1 OR id IS NULL
UNION ALL SELECT 'district', ubigeo::VARCHAR, count(*)::BIGINT FROM district GROUP BY ubigeo HAVING count(*) > 1 OR ubigeo IS NULL
UNION ALL SELECT 'congressperson', hoja_vida_id::VARCHAR, count(*)::BIGINT FROM hub_rows GROUP BY hoja_vida_id
  HAVING count(*) > 1 OR hoja_vida_id IS NULL
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS child_table, hoja_vida_id::VARCHAR AS child_value, count(*)::BIGINT AS rows FROM {c} "
        f"WHERE hoja_vida_id IS NOT NULL AND hoja_vida_id NOT IN (SELECT hoja_vida_id FROM candidate "
        f"WHERE hoja_vida_id IS NOT NULL) GROUP BY 2"
        for c in ["education", "judgment", "asset", "external_record", "elected"]
    ]
    + [
        "SELECT 'bill_tracking', bill_id, count(*)::BIGINT FROM bill_tracking WHERE bill_id IS NOT NULL "
        "AND bill_id NOT IN (SELECT id FROM bill WHERE id IS NOT NULL) GROUP BY 2",
        "SELECT 'bill', g, count(*)::BIGINT FROM (SELECT unnest(grouped_with) AS g FROM bill) "
        "WHERE g IS NOT NULL AND g NOT IN (SELECT id FROM bill WHERE id IS NOT NULL) GROUP BY 2",
    ]
)

CANDIDATE_CONFORMANCE_SQL = """
SELECT 'id_dni' AS rule, (count(*) FILTER (WHERE id_dni IS NOT NULL AND NOT regexp_full_match(id_dni, '[0-9]{1,9}')))::BIGINT AS violations FROM candidate
UNION ALL SELECT 'id_sexo', (count(*) FILTER (WHERE length(id_sexo) > 1))::BIGINT FROM candidate
UNION ALL SELECT 'nacimiento_fecha', (count(*) FILTER (WHERE length(nacimiento_fecha) > 10))::BIGINT FROM candidate
UNION ALL SELECT 'postula_ubigeo', (count(*) FILTER (WHERE postula_ubigeo IS NOT NULL AND NOT regexp_full_match(postula_ubigeo, '[0-9]+')))::BIGINT FROM candidate
UNION ALL SELECT 'postula_distrito', (count(*) FILTER (WHERE length(postula_distrito) > 48))::BIGINT FROM candidate
UNION ALL SELECT 'posicion', (count(*) FILTER (WHERE posicion < -32768 OR posicion > 32767))::BIGINT FROM candidate
UNION ALL SELECT 'cargo_nombre', (count(*) FILTER (WHERE length(cargo_nombre) > 64))::BIGINT FROM candidate
UNION ALL SELECT 'org_politica_nombre', (count(*) FILTER (WHERE length(org_politica_nombre) > 46))::BIGINT FROM candidate
UNION ALL SELECT 'expediente_estado', (count(*) FILTER (WHERE length(expediente_estado) > 12))::BIGINT FROM candidate
UNION ALL SELECT 'hoja_vida_id', (count(*) FILTER (WHERE hoja_vida_id IS NULL))::BIGINT FROM candidate
"""

CHECK_MEMBER_RESOLUTION_SQL = f"""
WITH {HUB_CTE.strip()},
slugs AS (SELECT DISTINCT {q.person_slug('id_nombres', 'id_apellido_paterno', 'id_apellido_materno')} AS s FROM hub)
SELECT 'member' AS "check",
  (count(*) FILTER (WHERE congressperson IS NOT NULL AND {q.label_slug('congressperson')} NOT IN (SELECT s FROM slugs WHERE s IS NOT NULL)))::BIGINT AS violations,
  (count(*) FILTER (WHERE congressperson IS NULL))::BIGINT AS nulls
FROM roll_call_mark
UNION ALL
SELECT 'group',
  (count(*) FILTER (WHERE {q.fixed_group('parliamentary_group')} IS NOT NULL
     AND {q.fixed_group('parliamentary_group')} NOT IN ({", ".join("'" + c + "'" for c in KNOWN_GROUP_CODES)})))::BIGINT,
  (count(*) FILTER (WHERE parliamentary_group IS NULL))::BIGINT
FROM roll_call_mark
"""
