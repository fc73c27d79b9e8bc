"""Loading declared inputs and conforming names.

The bundled inputs (elected list, experience flags, judgments, districts
and the rename dictionaries) are CSV files bound by position to declared
schemas; the raw tables carry Spanish column names that the serving layer
renames through dictionaries. Deletions and key changes of candidacies are
carried to their child tables along the declared foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import parse_date
from curul.operators.filters import filter_like, rename_by_dictionary
from curul.operators.joins import cascade_changes as cascade
from curul.operators.joins import membership_flags
from curul.operators.setops import append_sources
from curul.plans.names import identities_frame
from curul.plans.profiles import WITHDRAWN_PATTERNS, hub_frame
from curul.sinks.tables import publish_table
from curul.sources.csv import read_csv_by_header, read_csv_positional, validate
from curul.sources.parquet import read_tables

# Declared schemas of the bundled CSV inputs, in file field order.
DECLARED_INPUTS = {
    "elected": "hoja_vida_id bigint, nombre string, partido string",
    "experience": "hoja_vida_id bigint, experiencia_privada smallint, experiencia_publica smallint",
    "judgment": "hoja_vida_id bigint, delito string, procesos smallint, tipo string, fallo string",
    "district": "ubigeo int, location_name string, lat string, lng string, seats smallint",
    "column_dictionary": "column_name string, column_name_en string",
    "table_dictionary": "table_name string, table_name_en string",
}

# Spanish column names of the raw tables and the English names the serving layer uses.
COLUMN_NAMES_EN = {
    "hoja_vida_id": "cv_id", "id_dni": "national_id", "id_nombres": "given_names",
    "id_apellido_paterno": "paternal_surname", "id_apellido_materno": "maternal_surname", "id_sexo": "sex",
    "nacimiento_fecha": "birth_date", "cargo_nombre": "post", "org_politica_nombre": "party",
    "postula_distrito": "district", "postula_ubigeo": "district_code", "posicion": "list_position",
    "expediente_estado": "file_status", "fuente": "source_load", "nombre": "name", "partido": "party",
    "tipo": "kind", "concluyo": "finished", "institucion": "institution", "carrera": "degree",
    "anio_fin": "end_year", "delito": "offence", "procesos": "proceedings", "fallo": "verdict",
    "tipo_bien": "asset_kind", "descripcion": "description", "placa": "plate", "valor": "value",
    "designado": "designated", "inmuebles_total": "real_estate_total", "muebles_total": "movables_total",
    "deuda_sunat": "tax_debt", "aportes_electorales": "campaign_contributions",
    "procesos_electorales_participados": "elections_run", "procesos_electorales_ganados": "elections_won",
    "papeletas_sat": "traffic_tickets", "papeletas_monto": "traffic_tickets_amount",
    "licencia_conducir": "driving_licence", "sancion_servir_registro": "civil_service_sanction",
    "sancion_servir_institucion": "civil_service_sanction_body", "dni": "national_id", "org_politica": "party",
    "afiliacion_inicio": "affiliation_start", "afiliacion_cancelacion": "affiliation_end", "vigente": "active",
}
# Raw table names and the names the serving layer uses.
TABLE_NAMES_EN = {
    "elected": "elected_list", "asset": "declared_asset", "external_record": "registry_record",
    "affiliation": "party_affiliation", "district": "location",
}
PROFILE_TABLES = ["candidate", "elected", "education", "judgment", "asset", "external_record", "affiliation", "district"]
# Foreign keys of the candidacy tables: (child, column, parent, parent column).
CANDIDACY_KEYS = [
    ("education", "hoja_vida_id", "candidate", "hoja_vida_id"),
    ("judgment", "hoja_vida_id", "candidate", "hoja_vida_id"),
    ("asset", "hoja_vida_id", "candidate", "hoja_vida_id"),
    ("external_record", "hoja_vida_id", "candidate", "hoja_vida_id"),
    ("elected", "hoja_vida_id", "candidate", "hoja_vida_id"),
]


def load_declared_inputs(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read each declared CSV ``<folder>/<name>.csv`` by position."""
    return {n: read_csv_positional(spark, f"{folder.rstrip('/')}/{n}.csv", DECLARED_INPUTS[n]) for n in names or DECLARED_INPUTS}


def declared_inputs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load every declared input, parsing every field once (a malformed row
    raises), and report its rows and columns."""
    loaded = load_declared_inputs(spark, folder)
    rows = [(name, validate(df), ",".join(df.columns)) for name, df in loaded.items()]
    return spark.createDataFrame(rows, "input string, rows bigint, columns string")


def experience_flags_frame(hub: DataFrame, experience: DataFrame) -> DataFrame:
    """Public and private experience flags per hub candidacy; 0 without a row."""
    met = {c: F.col(c) == 1 for c in ("experiencia_publica", "experiencia_privada")}
    return membership_flags(hub.select("hoja_vida_id"), experience, "hoja_vida_id", met)


def experience_flags(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Experience flags of the hub people of ``root`` from the declared file in ``folder``."""
    t = read_tables(spark, root, ["candidate", "elected"])
    exp = load_declared_inputs(spark, folder, ["experience"])["experience"]
    return experience_flags_frame(hub_frame(t["candidate"], t["elected"]), exp)


def plenary_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The calendar of plenary days from a CSV file without a declared schema:
    its text columns as stored and a typed ``date``, NULL where unreadable."""
    return read_csv_by_header(spark, path).withColumn("date", parse_date(F.col("date")))


def rename_to_english(spark: SparkSession, root: str) -> DataFrame:
    """Rename the raw profile tables' columns, then the tables, through the
    dictionaries, and publish them under their new names; report each table's
    new name, renamed columns and rows."""
    data = read_tables(spark, root, PROFILE_TABLES)
    renamed, _, _ = rename_by_dictionary(data, COLUMN_NAMES_EN, TABLE_NAMES_EN)
    reports = []
    for old in PROFILE_TABLES:
        new = TABLE_NAMES_EN.get(old, old)
        df = publish_table(renamed[new], f"english/{new}")
        moved = sum(1 for a, b in zip(data[old].columns, df.columns) if a != b)
        reports.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(old).alias("table_name"), F.lit(new).alias("table_name_en"),
                F.lit(moved).cast("int").alias("columns_renamed"), F.lit(",".join(df.columns)).alias("columns"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return append_sources(reports)


def cascade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Delete withdrawn candidacies, give the candidacies of one person one id, and
    carry both to every child table along the candidacy foreign keys. Reports rows
    before and after, and how many of the latter have a new id."""
    names = ["candidate"] + [c for c, _, _, _ in CANDIDACY_KEYS]
    data = {n: df.withColumn("old_id", F.col("hoja_vida_id")) for n, df in read_tables(spark, root, names).items()}
    withdrawn = filter_like(data["candidate"], "expediente_estado", WITHDRAWN_PATTERNS).select("hoja_vida_id")
    same_person = identities_frame(data["candidate"]).filter("hoja_vida_id != person_id")
    moved = same_person.select(F.col("hoja_vida_id").alias("old"), F.col("person_id").alias("new"))
    after = cascade(data, CANDIDACY_KEYS, deleted={"candidate": withdrawn}, rekeyed={"candidate": moved})
    reports = []
    for n in names:
        left = after[n].agg(F.count(F.lit(1)).alias("rows_after"), F.count_if(F.col("hoja_vida_id") != F.col("old_id")).alias("rows_rekeyed"))
        before = data[n].agg(F.count(F.lit(1)).alias("rows_before"))
        reports.append(before.join(left).select(F.lit(n).alias("table_name"), "*"))
    return append_sources(reports)
