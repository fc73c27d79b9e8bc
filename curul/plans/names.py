"""People under several spellings: misspelt labels, and one identity per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.parse import parse_date
from curul.functions.text import all_digits, person_slug
from curul.operators.graph import connected_components
from curul.operators.similarity import nearest_texts
from curul.session import shared_dir
from curul.sinks.tables import publish_table
from curul.sources.parquet import read_table


def candidate_slug():
    return person_slug(F.col("id_nombres"), F.col("id_apellido_paterno"), F.col("id_apellido_materno"))


def known_names(candidate: DataFrame) -> DataFrame:
    """Distinct slugs of all people who ever ran."""
    return candidate.select(candidate_slug().alias("name")).filter("name != ''").distinct()


def corrected_names(labels: DataFrame, known: DataFrame) -> DataFrame:
    """The known name that each label (first column) stands for, up to two typing errors away.

    ``known_names`` counts the known names at the smallest distance. With several the
    label is ambiguous and ``name`` is NULL; these labels are published as
    ``ambiguous_names``, a row for each name they may mean, to be settled by hand.
    A label without a name near enough has neither name nor distance.
    """
    shared_dir(labels.sparkSession)
    # slugs are dear and read several times
    labels, known = labels.select(F.col(labels.columns[0]).alias("label")).distinct().checkpoint(), known.checkpoint()
    matches = nearest_texts(labels, known)
    found = matches.groupBy("label", "distance").agg(F.count(F.lit(1)).alias("known_names"), F.min("name").alias("name"))
    several = found.filter("known_names > 1").select("label")
    publish_table(matches.join(several, "label", "left_semi"), "ambiguous_names")
    every = labels.join(found, "label", "left")
    count = F.coalesce("known_names", F.lit(0)).cast("long")
    return every.select("label", F.when(count == 1, F.col("name")).alias("name"), "distance", count.alias("known_names"))


def identities_frame(candidate: DataFrame) -> DataFrame:
    """``(hoja_vida_id, person_id, candidacies)``: the person behind each candidacy.

    Candidacies belong together if they share a national id, leading zeros aside, or a
    name and birth date, also by way of others. Every candidacy is linked to the first
    one with the same trait, so a trait that many share makes no pairs.
    """
    born = parse_date(F.col("nacimiento_fecha")).cast("string")
    dni = F.when(all_digits(F.col("id_dni")), F.regexp_replace("id_dni", "^0+(?=[0-9])", ""))
    slug = candidate_slug()
    traits = F.array(dni, F.when(slug != "", F.concat(slug, F.lit(" "), born)))
    rows = candidate.select("hoja_vida_id", F.explode(traits).alias("trait")).distinct()
    first = rows.dropna().groupBy("trait").agg(F.min("hoja_vida_id").alias("dst"))
    links = rows.join(first, "trait").select(F.col("hoja_vida_id").alias("src"), "dst")
    people = connected_components(links, candidate.select("hoja_vida_id").distinct())
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("candidacies"))
    return people.join(sizes, "component").select(F.col("id").alias("hoja_vida_id"), F.col("component").alias("person_id"), "candidacies")


def person_identities(spark: SparkSession, root: str) -> DataFrame:
    """One identity per person across all candidacies."""
    return identities_frame(read_table(spark, root, "candidate"))
