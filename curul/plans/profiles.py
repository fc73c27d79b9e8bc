"""Candidate profiles: the hub of elected people and its feature tables.

The hub is small (one row per elected candidacy) while the child tables
(education, judgments, assets, registry records, party registry) grow with
the data. Every job therefore semi-joins a child table to the hub keys first
(Spark broadcasts the hub side when its measured size allows), deduplicates
only what is left, and aggregates the child per candidacy before joining it
back, so no join multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curul.functions.parse import amount_unreadable, fill_placeholder, parse_amount, parse_date
from curul.functions.text import digits_to_int, person_slug
from curul.operators.aggregates import concat_group, count_children, count_into_dimension, dedupe_rows, highest_level, sum_children
from curul.operators.checks import check_foreign_key, check_unique
from curul.operators.filters import classify_by_pattern, exclude_like, filter_list_head, flag_in_list, like_any
from curul.operators.joins import drop_matching
from curul.plans import duckdb_sql as q
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_table

CONGRESS_LOAD = "congreso"
ANDEAN_LOAD = "parlamento_andino"
# Candidacy file states that mean the candidacy was withdrawn or excluded.
WITHDRAWN_PATTERNS = ["%IMPROCEDENTE%", "%EXCLUSION%", "%RENUNCI%", "%RETIRO%"]
ANDEAN_POST = "REPRESENTANTE ANTE EL PARLAMENTO ANDINO"
CONGRESS_POST = "CONGRESISTA DE LA REPÚBLICA"
# Finished-education ladder, lowest first: (tipo value, label, flag column).
EDUCATION_LADDER = [
    ("BASICA_PRIMARIA", "Primaria", "educacion_primaria"),
    ("BASICA_SECUNDARIA", "Secundaria", "educacion_secundaria"),
    ("TECNICA", "Superior - Técnica", "educacion_superior_tecnica"),
    ("NO_UNIVERSITARIA", "Superior - No Universitaria", "educacion_superior_nouniversitaria"),
    ("UNIVERSITARIA", "Superior - Universitaria", "educacion_superior_universitaria"),
    ("POSTGRADO", "Postgrado", "educacion_postgrado"),
]
NO_EDUCATION = "No Registra"
# Parties whose elected members are flagged for the vacancy vote (a parameter of vacancy_flag).
VACANCY_PARTIES = [
    "Frente Renovación Popular", "Alianza Verde Andina", "Partido Laborista del Sur",
    "Movimiento Integración Regional", "Unión Democrática Progresista", "Acción Ciudadana Unida",
    "Fuerza Amazónica", "Somos Nación Libre",
]
# Driving-licence states that count as a risk sign.
LICENCE_RISK_PATTERNS = ["%retenida%", "%inhabilita%", "%cancelada%", "%suspendida%"]
# List heads: positions 1-5 in LIMA, 1-2 in every other district.
LIST_HEAD_LIMITS = {"LIMA": 5}
LIST_HEAD_DEFAULT = 2
AMOUNT_COLUMNS = ["inmuebles_total", "muebles_total", "deuda_sunat", "aportes_electorales"]

HUB_COLUMNS = [
    "hoja_vida_id", "id_dni", "id_nombres", "id_apellido_paterno", "id_apellido_materno", "id_sexo",
    "cargo_nombre", "cargo_electo", "org_politica_nombre", "postula_distrito", "postula_ubigeo", "posicion",
    "expediente_estado", "person_slug",
]


def elected_candidacies(candidate: DataFrame, elected: DataFrame) -> DataFrame:
    """Candidate rows of elected, non-withdrawn candidacies, both loads
    (before keeping one row per candidacy)."""
    ids = elected.select("hoja_vida_id").filter(F.col("hoja_vida_id").isNotNull()).distinct()
    kept = candidate.join(ids, "hoja_vida_id", "left_semi")
    return exclude_like(kept, "expediente_estado", WITHDRAWN_PATTERNS)


def one_row_per_candidacy(df: DataFrame) -> DataFrame:
    """Keep one row per hoja_vida_id, the congreso load's when both loads
    hold it. A min over a (priority, row) struct: one hash aggregate."""
    cols = [c for c in df.columns if c != "hoja_vida_id"]
    row = F.struct((F.col("fuente") != CONGRESS_LOAD).alias("__p"), *[F.col(c) for c in cols])
    picked = df.groupBy("hoja_vida_id").agg(F.min(row).alias("__r"))
    return picked.select("hoja_vida_id", *[F.col(f"__r.{c}").alias(c) for c in cols])


def hub_frame(candidate: DataFrame, elected: DataFrame) -> DataFrame:
    """The hub: one row per elected, non-withdrawn candidacy with typed id,
    elected post and person slug."""
    rows = one_row_per_candidacy(elected_candidacies(candidate, elected))
    posts = [("%CONGRESISTA%", CONGRESS_POST), ("%PARLAMENTO%", ANDEAN_POST)]
    rows = classify_by_pattern(rows, "cargo_nombre", posts, "cargo_electo")
    return rows.select(
        "hoja_vida_id",
        digits_to_int(F.col("id_dni")).alias("id_dni"),
        "id_nombres", "id_apellido_paterno", "id_apellido_materno", "id_sexo", "cargo_nombre",
        "cargo_electo",
        "org_politica_nombre", "postula_distrito", "postula_ubigeo", "posicion", "expediente_estado",
        person_slug(F.col("id_nombres"), F.col("id_apellido_paterno"), F.col("id_apellido_materno")).alias("person_slug"),
    )


def _hub(spark: SparkSession, root: str) -> DataFrame:
    return hub_frame(read_table(spark, root, "candidate"), read_table(spark, root, "elected"))


def congressperson_hub(spark: SparkSession, root: str) -> DataFrame:
    """The hub, checked for a unique non-NULL key and published as congressperson."""
    check = lambda written: check_unique(written, "congressperson", ["hoja_vida_id"], primary=True)
    return publish_table(_hub(spark, root), "congressperson", check=check)


def hub_children(child: DataFrame, hub: DataFrame) -> DataFrame:
    """Child rows of hub candidacies, exact repeats once. The semi-join runs
    first so the dedupe shuffles only the hub's rows."""
    return child.join(hub.select("hoja_vida_id"), "hoja_vida_id", "left_semi").distinct()


def extra_data_frame(hub: DataFrame, education: DataFrame, judgment: DataFrame, asset: DataFrame) -> DataFrame:
    """Education flags and highest level, judgment counts and asset totals
    per hub candidacy."""
    base = hub.select("hoja_vida_id")
    edu = hub_children(education.select("hoja_vida_id", "tipo", "concluyo", "institucion", "carrera", "anio_fin"), hub)
    out = highest_level(
        base, edu, "hoja_vida_id", EDUCATION_LADDER, "tipo", F.col("concluyo") == F.lit(True),
        "educacion_maxima", NO_EDUCATION,
    )
    jud = hub_children(judgment, hub)
    out = count_children(
        out, jud, "hoja_vida_id",
        {"sentencias_ec_penal_cnt": F.col("tipo") == "Penal", "sentencias_ec_civil_cnt": F.col("tipo") == "Civil"},
    )
    goods = hub_children(asset, hub)
    value = F.col("valor").cast("decimal(12,2)")
    out = sum_children(
        out, goods, "hoja_vida_id",
        {
            "bienes_muebles_total": (F.col("tipo_bien") == "MUEBLE", value),
            "bienes_inmuebles_total": (F.col("tipo_bien") == "INMUEBLE", value),
        },
    )
    return out


def profile_extra_data(spark: SparkSession, root: str) -> DataFrame:
    """Per-candidacy features, published as extra_data."""
    hub = _hub(spark, root)
    frame = extra_data_frame(
        hub, read_table(spark, root, "education"), read_table(spark, root, "judgment"), read_table(spark, root, "asset")
    )
    return publish_table(frame, "extra_data")


def clean_external(external: DataFrame) -> DataFrame:
    """Typed amounts and filled placeholders of registry rows."""
    typed = [parse_amount(F.col(c)).alias(c) for c in AMOUNT_COLUMNS]
    reg = F.col("sancion_servir_registro")
    inst = F.col("sancion_servir_institucion")
    return external.select(
        "hoja_vida_id", "designado", *typed,
        "procesos_electorales_participados", "procesos_electorales_ganados", "papeletas_sat", "papeletas_monto",
        "licencia_conducir",
        fill_placeholder(reg, reg == "").alias("sancion_servir_registro"),
        fill_placeholder(inst, F.char_length(inst) == 1).alias("sancion_servir_institucion"),
    )


def external_quarantine(external: DataFrame) -> DataFrame:
    """One row per (registry row, amount column) whose text cannot be read."""
    bad = F.array(
        *[F.when(amount_unreadable(F.col(c)), F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))) for c in AMOUNT_COLUMNS]
    )
    exploded = external.select("*", F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("__bad"))
    return exploded.select(*external.columns, F.col("__bad.column").alias("column"), F.col("__bad.raw").alias("raw_value"))


def external_record_clean(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows of hub candidacies with typed amounts, published as
    data_ec; rows with unreadable amounts also go to data_ec_quarantine."""
    hub = _hub(spark, root)
    rows = read_table(spark, root, "external_record").join(hub.select("hoja_vida_id"), "hoja_vida_id", "left_semi")
    publish_table(external_quarantine(rows), "data_ec_quarantine")
    return publish_table(clean_external(rows), "data_ec")


def sanctioned() -> Column:
    """Whether a cleaned registry row shows a civil-service sanction."""
    return F.col("sancion_servir_registro") != "No registra"


def registry_risk() -> Column:
    """Whether a cleaned registry row shows tax debt, tickets, a sanction or a bad licence state."""
    licence = like_any("licencia_conducir", LICENCE_RISK_PATTERNS)
    signs = [F.col("deuda_sunat") > 0, F.col("papeletas_sat") > 0, sanctioned(), licence]
    return reduce(Column.__or__, [F.coalesce(sign, F.lit(False)) for sign in signs])


def dirty_lists_frame(hub: DataFrame, judgment: DataFrame, external: DataFrame) -> DataFrame:
    """Risk summary per district and party over elected list heads with at
    least one risk sign (judgment, tax debt, tickets, sanction, licence)."""
    heads = filter_list_head(
        hub.filter(F.col("cargo_nombre").contains("CONGRESISTA")), "postula_distrito", "posicion",
        LIST_HEAD_LIMITS, LIST_HEAD_DEFAULT,
    ).select("hoja_vida_id", "postula_distrito", "org_politica_nombre")
    jud = hub_children(judgment, heads)
    counts = jud.groupBy("hoja_vida_id").agg(
        F.count_if(F.col("tipo") == "Penal").alias("penal"), F.count_if(F.col("tipo") == "Civil").alias("civil")
    )
    ext = clean_external(external.join(heads.select("hoja_vida_id"), "hoja_vida_id", "left_semi"))
    rows = heads.join(ext, "hoja_vida_id").join(counts, "hoja_vida_id", "left")
    penal = F.coalesce(F.col("penal"), F.lit(0))
    civil = F.coalesce(F.col("civil"), F.lit(0))
    kept = rows.filter((penal + civil > 0) | registry_risk())
    return kept.groupBy("postula_distrito", "org_politica_nombre").agg(
        F.sum(penal).cast("bigint").alias("sentencias_penales"),
        F.sum(civil).cast("bigint").alias("sentencias_civiles"),
        F.sum("deuda_sunat").cast("decimal(22,2)").alias("deuda_sunat"),
        F.sum("papeletas_sat").cast("bigint").alias("papeletas_sat"),
        F.count_if(sanctioned()).cast("bigint").alias("sancion_servir"),
        concat_group("licencia_conducir", ",").alias("licencia_conducir"),
    )


def dirty_lists(spark: SparkSession, root: str) -> DataFrame:
    """Risk summary, published as dirty_lists."""
    frame = dirty_lists_frame(_hub(spark, root), read_table(spark, root, "judgment"), read_table(spark, root, "external_record"))
    return publish_table(frame, "dirty_lists")


def risk_profile_frame(hub: DataFrame, judgment: DataFrame, external: DataFrame) -> DataFrame:
    """Elected people with risk signs per district and party, per district, per party
    and overall. ``level`` tells a group without a district or party from a total."""
    records = judgment.groupBy("hoja_vida_id").agg(
        F.bool_or(F.col("tipo") == "Penal").alias("criminal"), F.bool_or(F.col("tipo") == "Civil").alias("civil")
    )
    registry = clean_external(external).groupBy("hoja_vida_id").agg(
        F.bool_or(F.coalesce(F.col("deuda_sunat") > 0, F.lit(False))).alias("tax_debt"), F.bool_or(registry_risk()).alias("registry")
    )
    people = hub.join(records, "hoja_vida_id", "left").join(registry, "hoja_vida_id", "left").fillna(False)
    at_risk = F.col("criminal") | F.col("civil") | F.col("registry")
    grouped = people.cube("postula_distrito", "org_politica_nombre").agg(
        F.grouping_id().alias("totalled"), F.count(F.lit(1)).alias("people"),
        *[F.count_if(F.col(c)).alias(c) for c in ("criminal", "civil", "tax_debt")], F.count_if(at_risk).alias("at_risk"),
    )
    level = F.element_at(F.array(*map(F.lit, ["district_party", "district", "party", "all"])), (F.col("totalled") + 1).cast("int"))
    # without people there is no overall row either
    return grouped.filter("people > 0").select(
        level.alias("level"), *grouped.drop("totalled").columns, (F.col("at_risk") / F.col("people") * 100).alias("risk_percentage")
    )


def risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many elected people carry risk signs, at every level."""
    return risk_profile_frame(_hub(spark, root), read_table(spark, root, "judgment"), read_table(spark, root, "external_record"))


def party_history_frame(hub: DataFrame, affiliation: DataFrame) -> DataFrame:
    """Distinct registry rows whose integer national id is a hub person's."""
    ids = hub.select(F.col("id_dni").alias("dni")).filter(F.col("dni").isNotNull()).distinct()
    typed = affiliation.select(
        digits_to_int(F.col("dni")).alias("dni"), "org_politica", "afiliacion_inicio", "afiliacion_cancelacion", "vigente"
    ).filter(F.col("dni").isNotNull())
    return typed.join(ids, "dni", "left_semi").distinct()


def party_history(spark: SparkSession, root: str) -> DataFrame:
    """Party history of hub people, checked against the hub and published as affiliation."""
    hub = _hub(spark, root)
    check = lambda written: check_foreign_key(written, "affiliation", "dni", hub.select("id_dni"), "id_dni")
    return publish_table(party_history_frame(hub, read_table(spark, root, "affiliation")), "affiliation", check=check)


def district_frame(district: DataFrame, hub: DataFrame) -> DataFrame:
    """Districts with the number of hub members who ran there (NULL if none)."""
    counted = count_into_dimension(district, hub, "ubigeo", digits_to_int(F.col("postula_ubigeo")), "count_seats")
    return counted.select("ubigeo", "location_name", "lat", "lng", "seats", "count_seats")


def district_seat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Districts with seat counts, published as location."""
    return publish_table(district_frame(read_table(spark, root, "district"), _hub(spark, root)), "location")


def entity_counters(spark: SparkSession, root: str) -> DataFrame:
    """One zero counter per hub person, checked against the hub and
    published as congressperson_counter."""
    hub = _hub(spark, root)
    counters = hub.select(
        F.col("hoja_vida_id").alias("cv_id"), "person_slug", F.lit(0).cast("int").alias("congressperson_counts")
    )
    check = lambda written: check_foreign_key(written, "congressperson_counter", "cv_id", hub, "hoja_vida_id")
    return publish_table(counters, "congressperson_counter", check=check)


def list_heads_frame(candidate: DataFrame) -> DataFrame:
    rows = candidate.filter((F.col("fuente") == CONGRESS_LOAD) & F.col("cargo_nombre").contains("CONGRESISTA"))
    heads = filter_list_head(rows, "postula_distrito", "posicion", LIST_HEAD_LIMITS, LIST_HEAD_DEFAULT)
    return heads.select("hoja_vida_id", "postula_distrito", "org_politica_nombre", "posicion")


def list_heads(spark: SparkSession, root: str) -> DataFrame:
    """Congressional candidacies at the head of their list."""
    return list_heads_frame(read_table(spark, root, "candidate"))


def merged_frame(candidate: DataFrame) -> DataFrame:
    """Both loads appended without repeats, vice-presidential posts relabelled."""
    congress = candidate.filter(F.col("fuente") == CONGRESS_LOAD)
    andean = candidate.filter(F.col("fuente") == ANDEAN_LOAD)
    merged = congress.unionByName(drop_matching(andean, congress, "hoja_vida_id", keep_null_keys=True))
    vp_in_congress = (
        congress.filter(F.col("cargo_nombre").contains("VICEPRESIDENTE"))
        .select("hoja_vida_id").distinct().withColumn("__vp_congress", F.lit(True))
    )
    j = merged.join(vp_in_congress, "hoja_vida_id", "left")
    cargo = F.col("cargo_nombre")
    vp = F.coalesce(F.col("__vp_congress"), F.lit(False))
    relabel = cargo
    for prefix in ["SEGUNDO VICEPRESIDENTE", "PRIMER VICEPRESIDENTE"]:
        relabel = F.when(
            cargo.startswith(prefix),
            F.when(vp, F.lit(f"{prefix} Y {CONGRESS_POST}")).otherwise(F.lit(f"{prefix} Y {ANDEAN_POST}")),
        ).otherwise(relabel)
    return j.select("hoja_vida_id", "fuente", relabel.alias("cargo_nombre"), "org_politica_nombre")


def merged_candidacies(spark: SparkSession, root: str) -> DataFrame:
    """Congress and Andean loads merged and relabelled."""
    return merged_frame(read_table(spark, root, "candidate"))


def vacancy_flag(spark: SparkSession, root: str, parties: list[str] | None = None) -> DataFrame:
    """Hub people flagged when their party is on the list."""
    hub = _hub(spark, root).select("hoja_vida_id", "org_politica_nombre")
    return flag_in_list(hub, "org_politica_nombre", parties or VACANCY_PARTIES, "vacancia")


def person_candidacies(spark: SparkSession, root: str) -> DataFrame:
    """Per national id: distinct candidacies, posts, parties and loads."""
    c = read_table(spark, root, "candidate").select(
        digits_to_int(F.col("id_dni")).alias("dni"), "hoja_vida_id", "cargo_nombre", "org_politica_nombre", "fuente"
    ).filter(F.col("dni").isNotNull())
    return c.groupBy("dni").agg(
        F.count_distinct("hoja_vida_id").alias("candidacies"),
        F.count_distinct("cargo_nombre").alias("posts"),
        F.count_distinct("org_politica_nombre").alias("parties"),
        F.count_distinct("fuente").alias("loads"),
    )


def candidacy_totals(candidate: DataFrame, asset: DataFrame) -> DataFrame:
    """Total declared value per candidacy (distinct asset rows, NULL values
    skipped) with its party; candidacies without a value or without a
    candidate row are left out."""
    totals = (
        asset.distinct()
        .filter(F.col("valor").isNotNull())
        .groupBy("hoja_vida_id")
        .agg(F.sum("valor").alias("total"))
    )
    party = one_row_per_candidacy(candidate.select("hoja_vida_id", "fuente", "org_politica_nombre"))
    return totals.join(party.select("hoja_vida_id", "org_politica_nombre"), "hoja_vida_id")


def top_assets_by_party(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` candidacies with the highest declared total per party.

    A row_number filter: Spark plans it with a partial per-partition top-k
    before the shuffle, so even a party holding most candidacies sends only
    k rows per map task."""
    totals = candidacy_totals(read_table(spark, root, "candidate"), read_table(spark, root, "asset"))
    w = Window.partitionBy("org_politica_nombre").orderBy(F.col("total").desc(), F.col("hoja_vida_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("org_politica_nombre", F.col("rank").cast("int").alias("rank"), "hoja_vida_id", "total")


def approx_asset_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of candidacy totals per party, from a
    mergeable quantile sketch (relative rank error 1/accuracy)."""
    totals = candidacy_totals(read_table(spark, root, "candidate"), read_table(spark, root, "asset"))
    agg = totals.groupBy("org_politica_nombre").agg(
        F.count(F.lit(1)).alias("candidacies"),
        F.percentile_approx("total", [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.select(
        "org_politica_nombre", F.col("candidacies").cast("bigint").alias("candidacies"),
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
    )


def affiliation_mismatch_frame(candidate: DataFrame, affiliation: DataFrame) -> DataFrame:
    """Per party: candidacies, those whose candidate is an active member of
    another party, and those active in the same party."""
    cands = candidate.select(
        "hoja_vida_id", "org_politica_nombre", digits_to_int(F.col("id_dni")).alias("person")
    ).filter(F.col("person").isNotNull()).distinct()
    active = (
        affiliation.filter(F.col("vigente") == F.lit(True))
        .select(digits_to_int(F.col("dni")).alias("person"), F.col("org_politica"))
        .filter(F.col("person").isNotNull())
        .distinct()
    )
    per_person = active.groupBy("person").agg(
        F.count(F.lit(1)).alias("__orgs"), F.min("org_politica").alias("__one_org")
    )
    same = active.withColumnRenamed("org_politica", "org_politica_nombre").withColumn("__own", F.lit(True))
    j = cands.join(per_person, "person", "left").join(same, ["person", "org_politica_nombre"], "left")
    other = (F.col("__orgs") >= 2) | ((F.col("__orgs") == 1) & (F.col("__one_org") != F.col("org_politica_nombre")))
    flags = j.select(
        "hoja_vida_id", "org_politica_nombre",
        F.coalesce(other, F.lit(False)).alias("other"), F.coalesce(F.col("__own"), F.lit(False)).alias("own"),
    )
    per_cand = flags.groupBy("org_politica_nombre", "hoja_vida_id").agg(
        F.max("other").alias("other"), F.max("own").alias("own")
    )
    return per_cand.groupBy("org_politica_nombre").agg(
        F.count(F.lit(1)).cast("bigint").alias("candidacies"),
        F.count_if("other").cast("bigint").alias("other_party"),
        F.count_if("own").cast("bigint").alias("own_party"),
    )


def candidacy_affiliation_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Candidacies per party whose candidate is active in another party."""
    return affiliation_mismatch_frame(read_table(spark, root, "candidate"), read_table(spark, root, "affiliation"))


def party_hoppers(spark: SparkSession, root: str) -> DataFrame:
    """Registry members affiliated with two or more parties over time."""
    aff = read_table(spark, root, "affiliation").distinct()
    typed = aff.select(
        digits_to_int(F.col("dni")).alias("dni"), "org_politica", parse_date(F.col("afiliacion_inicio")).alias("start")
    ).filter(F.col("dni").isNotNull())
    per = typed.groupBy("dni").agg(
        F.count_distinct("org_politica").alias("parties"),
        F.count(F.lit(1)).alias("rows"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
    )
    return per.filter(F.col("parties") >= 2).select(
        "dni", F.col("parties").cast("bigint").alias("parties"), F.col("rows").cast("bigint").alias("rows"),
        "first_start", "last_start",
    )


PROFILE_CHILD_TABLES = ["education", "judgment", "asset", "external_record", "affiliation"]


def dedupe_profile_children(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate each child table, publish it, and report rows before and after."""
    reports = []
    for name in PROFILE_CHILD_TABLES:
        raw = read_table(spark, root, name)
        written = publish_table(dedupe_rows(raw), name)
        counted = raw.select(F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
            written.select(F.lit(0).alias("i"), F.lit(1).alias("o"))
        )
        reports.append(
            counted.agg(F.sum("i").cast("bigint").alias("rows_in"), F.sum("o").cast("bigint").alias("rows_out")).select(
                F.lit(name).alias("table_name"), "rows_in", "rows_out"
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL (DuckDB) for the profile queries, used by the tests.

WITHDRAWN_SQL = " OR ".join(f"expediente_estado LIKE '{p}'" for p in WITHDRAWN_PATTERNS)

HUB_CTE = f"""
hub_rows AS (
  SELECT * FROM candidate
  WHERE hoja_vida_id IN (SELECT hoja_vida_id FROM elected)
    AND (expediente_estado IS NULL OR NOT ({WITHDRAWN_SQL}))
),
hub AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hoja_vida_id ORDER BY fuente <> 'congreso') AS rn FROM hub_rows
  ) WHERE rn = 1
)"""

CONGRESSPERSON_HUB_SQL = f"""
WITH {HUB_CTE.strip()}
SELECT hoja_vida_id, {q.digits_int('id_dni')} AS id_dni, id_nombres, id_apellido_paterno, id_apellido_materno,
  id_sexo, cargo_nombre,
  CASE WHEN cargo_nombre LIKE '%PARLAMENTO%' THEN '{ANDEAN_POST}'
       WHEN cargo_nombre LIKE '%CONGRESISTA%' THEN '{CONGRESS_POST}' END AS cargo_electo,
  org_politica_nombre, postula_distrito, postula_ubigeo, posicion, expediente_estado,
  {q.person_slug('id_nombres', 'id_apellido_paterno', 'id_apellido_materno')} AS person_slug
FROM hub
"""

PROFILE_EXTRA_DATA_SQL = f"""
WITH {HUB_CTE.strip()},
edu AS (SELECT DISTINCT * FROM education WHERE hoja_vida_id IN (SELECT hoja_vida_id FROM hub)),
fl AS (
  SELECT hoja_vida_id,
    {", ".join(f"max(CASE WHEN concluyo AND tipo = '{v}' THEN 1 ELSE 0 END) AS {f}" for v, _, f in EDUCATION_LADDER)}
  FROM edu GROUP BY 1
),
jud AS (SELECT DISTINCT * FROM judgment WHERE hoja_vida_id IN (SELECT hoja_vida_id FROM hub)),
jc AS (
  SELECT hoja_vida_id, count(*) FILTER (WHERE tipo = 'Penal') AS p, count(*) FILTER (WHERE tipo = 'Civil') AS c
  FROM jud GROUP BY 1
),
ast AS (SELECT DISTINCT * FROM asset WHERE hoja_vida_id IN (SELECT hoja_vida_id FROM hub)),
ac AS (
  SELECT hoja_vida_id,
    sum(CASE WHEN tipo_bien = 'MUEBLE' THEN valor::DECIMAL(12,2) END) AS m,
    count(*) FILTER (WHERE tipo_bien = 'MUEBLE') AS mn,
    sum(CASE WHEN tipo_bien = 'INMUEBLE' THEN valor::DECIMAL(12,2) END) AS i,
    count(*) FILTER (WHERE tipo_bien = 'INMUEBLE') AS inn
  FROM ast GROUP BY 1
)
SELECT hub.hoja_vida_id,
  {", ".join(f"coalesce({f}, 0)::SMALLINT AS {f}" for _, _, f in EDUCATION_LADDER)},
  CASE {" ".join(f"WHEN {f} = 1 THEN '{lab}'" for _, lab, f in reversed(EDUCATION_LADDER))} ELSE '{NO_EDUCATION}' END
    AS educacion_maxima,
  coalesce(jc.p, 0)::BIGINT AS sentencias_ec_penal_cnt, coalesce(jc.c, 0)::BIGINT AS sentencias_ec_civil_cnt,
  CASE WHEN coalesce(ac.mn, 0) = 0 THEN 0 ELSE ac.m END::DECIMAL(12,2) AS bienes_muebles_total,
  CASE WHEN coalesce(ac.inn, 0) = 0 THEN 0 ELSE ac.i END::DECIMAL(12,2) AS bienes_inmuebles_total
FROM hub LEFT JOIN fl USING (hoja_vida_id) LEFT JOIN jc USING (hoja_vida_id) LEFT JOIN ac USING (hoja_vida_id)
"""


def _amount_sql(c: str) -> str:
    txt = f"(CASE WHEN starts_with({c}, 'No') THEN '0' ELSE replace({c}, ',', '') END)"
    return (
        f"(CASE WHEN regexp_full_match({txt}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN try_cast({txt} AS DECIMAL(12,2)) END)"
    )


EXTERNAL_RECORD_CLEAN_SQL = f"""
WITH {HUB_CTE.strip()}
SELECT hoja_vida_id, designado, {", ".join(f"{_amount_sql(c)} AS {c}" for c in AMOUNT_COLUMNS)},
  procesos_electorales_participados, procesos_electorales_ganados, papeletas_sat, papeletas_monto, licencia_conducir,
  CASE WHEN sancion_servir_registro IS NULL OR sancion_servir_registro = '' THEN 'No registra'
       ELSE sancion_servir_registro END AS sancion_servir_registro,
  CASE WHEN sancion_servir_institucion IS NULL OR length(sancion_servir_institucion) = 1 THEN 'No registra'
       ELSE sancion_servir_institucion END AS sancion_servir_institucion
FROM external_record WHERE hoja_vida_id IN (SELECT hoja_vida_id FROM hub)
"""

DIRTY_LISTS_SQL = f"""
WITH {HUB_CTE.strip()},
heads AS (
  SELECT hoja_vida_id, postula_distrito, org_politica_nombre FROM hub
  WHERE cargo_nombre LIKE '%CONGRESISTA%' AND postula_distrito IS NOT NULL
    AND posicion BETWEEN 1 AND (CASE WHEN postula_distrito = 'LIMA' THEN 5 ELSE 2 END)
),
jud AS (SELECT DISTINCT * FROM judgment WHERE hoja_vida_id IN (SELECT hoja_vida_id FROM heads)),
jc AS (SELECT hoja_vida_id, count(*) FILTER (WHERE tipo = 'Penal') AS p, count(*) FILTER (WHERE tipo = 'Civil') AS c
       FROM jud GROUP BY 1),
r AS (
  SELECT h.postula_distrito, h.org_politica_nombre, coalesce(jc.p, 0) AS p, coalesce(jc.c, 0) AS c,
    {_amount_sql('e.deuda_sunat')} AS deuda, e.papeletas_sat, e.licencia_conducir, e.sancion_servir_registro
  FROM heads h JOIN external_record e USING (hoja_vida_id) LEFT JOIN jc USING (hoja_vida_id)
),
k AS (
  SELECT * FROM r WHERE coalesce(p + c > 0 OR deuda > 0 OR papeletas_sat > 0
    OR sancion_servir_registro NOT IN ('', 'No registra')
    OR {" OR ".join(f"licencia_conducir LIKE '{p}'" for p in LICENCE_RISK_PATTERNS)}, false)
)
SELECT postula_distrito, org_politica_nombre, sum(p)::BIGINT AS sentencias_penales, sum(c)::BIGINT AS sentencias_civiles,
  sum(deuda)::DECIMAL(22,2) AS deuda_sunat, sum(papeletas_sat)::BIGINT AS papeletas_sat,
  (count(*) FILTER (WHERE sancion_servir_registro NOT IN ('', 'No registra')))::BIGINT
    AS sancion_servir,
  string_agg(licencia_conducir, ',' ORDER BY licencia_conducir COLLATE "C") AS licencia_conducir
FROM k GROUP BY 1, 2
"""

_RISK_SQL = f"""deuda > 0 OR papeletas_sat > 0 OR sancion_servir_registro NOT IN ('', 'No registra')
    OR {" OR ".join(f"licencia_conducir LIKE '{p}'" for p in LICENCE_RISK_PATTERNS)}"""

RISK_PROFILE_SQL = f"""
WITH {HUB_CTE.strip()},
e AS (SELECT *, {_amount_sql('deuda_sunat')} AS deuda FROM external_record),
p AS (
  SELECT postula_distrito, org_politica_nombre,
    hoja_vida_id IN (SELECT hoja_vida_id FROM judgment WHERE tipo = 'Penal') AS criminal,
    hoja_vida_id IN (SELECT hoja_vida_id FROM judgment WHERE tipo = 'Civil') AS civil,
    hoja_vida_id IN (SELECT hoja_vida_id FROM e WHERE deuda > 0) AS tax_debt,
    hoja_vida_id IN (SELECT hoja_vida_id FROM e WHERE {_RISK_SQL}) AS registry
  FROM hub
)
SELECT ['district_party', 'district', 'party', 'all'][1 + grouping(postula_distrito, org_politica_nombre)] AS level,
  postula_distrito, org_politica_nombre, count(*)::BIGINT AS people, count_if(criminal)::BIGINT AS criminal,
  count_if(civil)::BIGINT AS civil, count_if(tax_debt)::BIGINT AS tax_debt,
  count_if(criminal OR civil OR registry)::BIGINT AS at_risk, 100.0::DOUBLE * count_if(criminal OR civil OR registry) / count(*) AS risk_percentage
FROM p GROUP BY CUBE (postula_distrito, org_politica_nombre)
"""

PARTY_HISTORY_SQL = f"""
WITH {HUB_CTE.strip()},
ids AS (SELECT DISTINCT {q.digits_int('id_dni')} AS dni FROM hub)
SELECT DISTINCT {q.digits_int('a.dni')} AS dni, org_politica, afiliacion_inicio, afiliacion_cancelacion, vigente
FROM affiliation a WHERE {q.digits_int('a.dni')} IN (SELECT dni FROM ids WHERE dni IS NOT NULL)
"""

DISTRICT_SEAT_COUNTS_SQL = f"""
WITH {HUB_CTE.strip()},
c AS (SELECT {q.digits_int('postula_ubigeo')} AS u, count(*)::BIGINT AS n FROM hub GROUP BY 1)
SELECT ubigeo, location_name, lat, lng, seats, c.n AS count_seats FROM district LEFT JOIN c ON district.ubigeo = c.u
"""

ENTITY_COUNTERS_SQL = f"""
WITH {HUB_CTE.strip()}
SELECT hoja_vida_id AS cv_id, {q.person_slug('id_nombres', 'id_apellido_paterno', 'id_apellido_materno')} AS person_slug,
  0::INTEGER AS congressperson_counts FROM hub
"""

LIST_HEADS_SQL = """
SELECT hoja_vida_id, postula_distrito, org_politica_nombre, posicion FROM candidate
WHERE fuente = 'congreso' AND cargo_nombre LIKE '%CONGRESISTA%' AND postula_distrito IS NOT NULL
  AND posicion BETWEEN 1 AND (CASE WHEN postula_distrito = 'LIMA' THEN 5 ELSE 2 END)
"""

MERGED_CANDIDACIES_SQL = f"""
WITH cg AS (SELECT * FROM candidate WHERE fuente = 'congreso'),
m AS (
  SELECT * FROM cg UNION ALL
  SELECT * FROM candidate WHERE fuente = 'parlamento_andino'
    AND (hoja_vida_id IS NULL OR hoja_vida_id NOT IN (SELECT hoja_vida_id FROM cg WHERE hoja_vida_id IS NOT NULL))
),
vp AS (SELECT DISTINCT hoja_vida_id FROM cg WHERE cargo_nombre LIKE '%VICEPRESIDENTE%')
SELECT hoja_vida_id, fuente,
  CASE WHEN cargo_nombre LIKE 'PRIMER VICEPRESIDENTE%' THEN
         CASE WHEN hoja_vida_id IN (SELECT hoja_vida_id FROM vp) THEN 'PRIMER VICEPRESIDENTE Y {CONGRESS_POST}'
              ELSE 'PRIMER VICEPRESIDENTE Y {ANDEAN_POST}' END
       WHEN cargo_nombre LIKE 'SEGUNDO VICEPRESIDENTE%' THEN
         CASE WHEN hoja_vida_id IN (SELECT hoja_vida_id FROM vp) THEN 'SEGUNDO VICEPRESIDENTE Y {CONGRESS_POST}'
              ELSE 'SEGUNDO VICEPRESIDENTE Y {ANDEAN_POST}' END
       ELSE cargo_nombre END AS cargo_nombre,
  org_politica_nombre
FROM m
"""

VACANCY_FLAG_SQL = f"""
WITH {HUB_CTE.strip()}
SELECT hoja_vida_id, org_politica_nombre,
  (CASE WHEN org_politica_nombre IN ({", ".join("'" + p + "'" for p in VACANCY_PARTIES)}) THEN 1 ELSE 0 END)::SMALLINT
    AS vacancia
FROM hub
"""

PERSON_CANDIDACIES_SQL = f"""
SELECT {q.digits_int('id_dni')} AS dni, count(DISTINCT hoja_vida_id)::BIGINT AS candidacies,
  count(DISTINCT cargo_nombre)::BIGINT AS posts, count(DISTINCT org_politica_nombre)::BIGINT AS parties,
  count(DISTINCT fuente)::BIGINT AS loads
FROM candidate WHERE {q.digits_int('id_dni')} IS NOT NULL GROUP BY 1
"""

TOP_ASSETS_BY_PARTY_SQL = """
WITH t AS (SELECT hoja_vida_id, sum(valor) AS total FROM (SELECT DISTINCT * FROM asset) WHERE valor IS NOT NULL GROUP BY 1),
p AS (
  SELECT hoja_vida_id, org_politica_nombre FROM (
    SELECT *, row_number() OVER (PARTITION BY hoja_vida_id ORDER BY fuente <> 'congreso') AS rn FROM candidate
  ) WHERE rn = 1
),
r AS (
  SELECT p.org_politica_nombre, t.hoja_vida_id, t.total,
    row_number() OVER (PARTITION BY p.org_politica_nombre ORDER BY t.total DESC, t.hoja_vida_id) AS rank
  FROM t JOIN p USING (hoja_vida_id)
)
SELECT org_politica_nombre, rank::INTEGER AS rank, hoja_vida_id, total FROM r WHERE rank <= 3
"""

CANDIDACY_AFFILIATION_MISMATCH_SQL = f"""
WITH c AS (
  SELECT DISTINCT hoja_vida_id, org_politica_nombre, {q.digits_int('id_dni')} AS person FROM candidate
  WHERE {q.digits_int('id_dni')} IS NOT NULL
),
a AS (
  SELECT DISTINCT {q.digits_int('dni')} AS person, org_politica FROM affiliation
  WHERE vigente AND {q.digits_int('dni')} IS NOT NULL
),
f AS (
  SELECT c.org_politica_nombre, c.hoja_vida_id,
    bool_or(coalesce(a.org_politica <> c.org_politica_nombre, false)) AS other,
    bool_or(coalesce(a.org_politica = c.org_politica_nombre, false)) AS own
  FROM c LEFT JOIN a USING (person) GROUP BY 1, 2
)
SELECT org_politica_nombre, count(*)::BIGINT AS candidacies, (count(*) FILTER (WHERE other))::BIGINT AS other_party,
  (count(*) FILTER (WHERE own))::BIGINT AS own_party
FROM f GROUP BY 1
"""

PARTY_HOPPERS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM affiliation),
t AS (SELECT {q.digits_int('dni')} AS dni, org_politica, {q.any_date('afiliacion_inicio')} AS s FROM a
      WHERE {q.digits_int('dni')} IS NOT NULL)
SELECT dni, count(DISTINCT org_politica)::BIGINT AS parties, count(*)::BIGINT AS rows, min(s) AS first_start,
  max(s) AS last_start
FROM t GROUP BY 1 HAVING count(DISTINCT org_politica) >= 2
"""

DEDUPE_PROFILE_CHILDREN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS rows_out"
    for t in PROFILE_CHILD_TABLES
)
