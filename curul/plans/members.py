"""Resolving member labels to elected candidacies.

Roll-call marks and bill author lists name members as 'Surnames, Given'
labels that vary in case and spacing and sometimes drop a given name or a
surname. A label resolves exactly when its member slug equals a hub person
slug. Otherwise it resolves by tokens: the label's given-name tokens must all
be given-name tokens of the person and its surname tokens all surname tokens
of the person; a label that fits more than one person stays unresolved
rather than guessing.

Candidate pairs come from an equi-join on a shared surname token (a
blocking key), never from comparing every label with every person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.text import label_given_names, label_surnames, slugify
from curul.plans.profiles import hub_frame
from curul.plans.sessions import label_slugs
from curul.sources.parquet import read_table


def _tokens(c):
    return F.filter(F.split(c, "-"), lambda t: t != "")


def person_tokens(hub: DataFrame) -> DataFrame:
    """Given-name and surname tokens of each hub person."""
    return hub.select(
        "hoja_vida_id",
        "person_slug",
        _tokens(slugify(F.col("id_nombres"))).alias("p_given"),
        F.array_union(
            F.coalesce(_tokens(slugify(F.col("id_apellido_paterno"))), F.array().cast("array<string>")),
            F.coalesce(_tokens(slugify(F.col("id_apellido_materno"))), F.array().cast("array<string>")),
        ).alias("p_surnames"),
    )


def resolve_labels(labels: DataFrame, hub: DataFrame) -> DataFrame:
    """Resolve distinct raw labels (column ``congressperson``) to a hub
    candidacy. Returns ``congressperson, congressperson_slug, hoja_vida_id,
    person_slug, method`` with method 'exact', 'tokens' or NULL."""
    lab = label_slugs(labels).select(
        "congressperson",
        F.col("slug").alias("congressperson_slug"),
        F.coalesce(_tokens(slugify(label_given_names(F.col("congressperson")))), F.array().cast("array<string>")).alias("given"),
        _tokens(slugify(label_surnames(F.col("congressperson")))).alias("surnames"),
    )
    people = person_tokens(hub).filter(F.col("person_slug").isNotNull())
    exact = (
        lab.join(people.groupBy("person_slug").agg(F.min("hoja_vida_id").alias("hoja_vida_id")),
                 lab["congressperson_slug"] == F.col("person_slug"))
        .select("congressperson", "hoja_vida_id", "person_slug", F.lit("exact").alias("method"))
    )
    rest = lab.join(exact.select("congressperson"), "congressperson", "left_anti")
    by_token = people.select("*", F.explode(F.array_distinct("p_surnames")).alias("token"))
    cands = rest.select("*", F.explode(F.array_distinct("surnames")).alias("token")).join(by_token, "token")
    fits = cands.filter(
        (F.size(F.array_except("given", "p_given")) == 0) & (F.size(F.array_except("surnames", "p_surnames")) == 0)
    ).select("congressperson", "hoja_vida_id", "person_slug").distinct()
    unique = fits.groupBy("congressperson").agg(
        F.count_distinct("person_slug").alias("people"),
        F.min("hoja_vida_id").alias("hoja_vida_id"),
        F.min("person_slug").alias("person_slug"),
    ).filter(F.col("people") == 1).select("congressperson", "hoja_vida_id", "person_slug", F.lit("tokens").alias("method"))
    resolved = exact.unionByName(unique)
    return lab.select("congressperson", "congressperson_slug").join(resolved, "congressperson", "left")


def member_labels(marks: DataFrame, bill: DataFrame) -> DataFrame:
    """Distinct member labels of roll-call marks and bill author lists."""
    return marks.select("congressperson").unionByName(
        bill.select(F.explode("authors").alias("congressperson"))
    ).distinct()


def fuzzy_member_matching(spark: SparkSession, root: str) -> DataFrame:
    """Every member label of marks and bills with the candidacy it resolves to."""
    hub = hub_frame(read_table(spark, root, "candidate"), read_table(spark, root, "elected"))
    labels = member_labels(read_table(spark, root, "roll_call_mark"), read_table(spark, root, "bill"))
    return resolve_labels(labels, hub)
