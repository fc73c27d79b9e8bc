"""Operator edge cases on small rows built here (names are invented)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curul.functions.parse import fill_placeholder, parse_amount, share
from curul.functions.text import label_slug, person_slug, slugify, trim_suffix_chars
from curul.operators.aggregates import (
    ATTENDANCE_CODES,
    absence_rate,
    count_children,
    count_into_dimension,
    highest_level,
    mean_of_shares,
    monthly_outcomes,
    row_shares,
    status_metrics_from_counts,
    sum_children,
)
from curul.operators.checks import check_not_null, check_resolved
from curul.operators.filters import (
    add_surrogate_key,
    classify_by_pattern,
    exclude_like,
    explode_delimited,
    filter_list_head,
    override_by_key,
)
from curul.operators.joins import drop_matching, keep_matching, resolve_ids, resolve_ids_where


def _col(spark, rows, ddl, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_slugify_cases(spark):
    rows = [("Río Azul - Frente Único",), ('  Ñuñez  O\'Brien ',), ("--a--",), ("a_b.c",), ("¿?",), (None,)]
    got = _col(spark, rows, "t string", slugify(F.col("t")))
    assert got == ["rio-azul---frente-unico", "nunez-obrien", "-a", "a_b-c", "", None]


def test_person_and_label_slugs(spark):
    assert _col(spark, [("Ana", "Pérez", None)], "a string, b string, c string",
                person_slug(F.col("a"), F.col("b"), F.col("c"))) == ["ana-perez"]
    rows = [("Pérez Soto, Ana María",), ("Sin Coma",), ("A, B, C",), (None,)]
    assert _col(spark, rows, "t string", label_slug(F.col("t"))) == ["ana-maria-perez-soto", "sin-coma", "b-a", ""]


def test_amounts_and_placeholders(spark):
    got = _col(spark, [("1,234.565",), ("No registra",), (None,), ("n/a",)], "t string", parse_amount(F.col("t")))
    assert got == [Decimal("1234.57"), Decimal("0.00"), None, None]
    c = F.col("t")
    got = _col(spark, [(None,), ("-",), ("",), ("ok",)], "t string", fill_placeholder(c, F.char_length(c) == 1))
    assert got == ["No registra", "No registra", "", "ok"]


def test_trim_suffix_and_shares(spark):
    got = _col(spark, [("x-2021-2022",), ("x-2027",)], "t string", trim_suffix_chars(F.col("t"), "-0123456"))
    assert got == ["x", "x-2027"]
    rows = [(1, 4), (0, 0), (1, None), (None, 4)]
    assert _col(spark, rows, "p int, t int", share(F.col("p"), F.col("t"))) == [25.0, 0.0, 0.0, None]


def test_explode_delimited(spark):
    df = spark.createDataFrame([(1, "a; b;"), (2, ""), (3, None)], "id int, c string")
    got = sorted((r["id"], r["c"]) for r in explode_delimited(df, "c", ";").collect())
    assert got == [(1, ""), (1, " b"), (1, "a"), (3, None)]


def test_exclude_and_list_heads(spark):
    df = spark.createDataFrame([("INSCRITO",), ("RENUNCIA",), (None,)], "s string")
    kept = [r["s"] for r in exclude_like(df, "s", ["%RENUNCI%"]).collect()]
    assert sorted(kept, key=str) == ["INSCRITO", None]
    rows = [("LIMA", 5), ("LIMA", 6), ("ICA", 2), ("ICA", 3), ("ICA", 0), (None, 1)]
    heads = filter_list_head(spark.createDataFrame(rows, "d string, p int"), "d", "p", {"LIMA": 5}, 2)
    assert sorted(tuple(r) for r in heads.collect()) == [("ICA", 2), ("LIMA", 5)]


def test_classify_last_rule_wins(spark):
    df = spark.createDataFrame([("A B",), ("B",), ("C",)], "t string")
    out = classify_by_pattern(df, "t", [("%A%", "first"), ("%B%", "second")], "k")
    assert [r["k"] for r in out.collect()] == ["second", "second", None]


def test_semi_and_anti_joins(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,)], "k int")
    assert sorted(r["k"] for r in keep_matching(child, parent, "k").collect() if r["k"] is not None) == [1]
    assert keep_matching(child, parent, "k").count() == 2
    assert [r["k"] for r in drop_matching(child, parent, "k").collect()] == [2]


def test_lookups_never_multiply_rows(spark):
    fact = spark.createDataFrame([("a",), ("z",)], "k string")
    dim = spark.createDataFrame([("a", 7), ("a", 3)], "k string, id int")
    got = sorted((r["k"], r["out"]) for r in resolve_ids(fact, dim, "k", "k", "id", "out").collect())
    assert got == [("a", 3), ("z", None)]
    guarded = resolve_ids_where(fact, dim, F.col("k"), "k", "id", "out", F.col("k") != "a")
    assert sorted((r["k"], r["out"]) for r in guarded.collect()) == [("a", None), ("z", None)]


def test_patches_ignore_absent_keys(spark):
    df = spark.createDataFrame([("b1", "x"), ("b2", "y")], "id string, leg string")
    out = override_by_key(df, "id", {"b1": {"leg": "new"}, "zz": {"leg": "never"}})
    assert sorted(tuple(r) for r in out.collect()) == [("b1", "new", True), ("b2", "y", False)]


def test_highest_level_counts_and_sums(spark):
    base = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    edu = spark.createDataFrame([(1, "TECNICA", True), (1, "NO_UNIVERSITARIA", True), (1, "POSTGRADO", False)],
                                "id int, tipo string, done boolean")
    ladder = [("TECNICA", "Tec", "f_tec"), ("NO_UNIVERSITARIA", "NoUni", "f_nouni"), ("POSTGRADO", "Post", "f_post")]
    out = {r["id"]: r for r in highest_level(base, edu, "id", ladder, "tipo", F.col("done"), "best", "None").collect()}
    assert (out[1]["f_tec"], out[1]["f_nouni"], out[1]["f_post"], out[1]["best"]) == (1, 1, 0, "NoUni")
    assert out[2]["best"] == "None"
    jud = spark.createDataFrame([(1, "Penal", 3), (1, "Penal", 1)], "id int, tipo string, procesos int")
    c = {r["id"]: (r["p"], r["c"]) for r in count_children(base, jud, "id", {"p": F.col("tipo") == "Penal", "c": F.col("tipo") == "Civil"}).collect()}
    assert c[1] == (2, 0) and c[2] == (0, 0)
    goods = spark.createDataFrame([(1, 10.0), (1, 5.0), (3, None)], "id int, v double")
    s = {r["id"]: r["t"] for r in sum_children(base, goods, "id", {"t": (F.lit(True), F.col("v"))}).collect()}
    assert s == {1: Decimal("15.00"), 2: Decimal("0.00"), 3: None}


def test_dimension_counts_stay_null(spark):
    dim = spark.createDataFrame([(1,), (2,)], "u int")
    fact = spark.createDataFrame([(1,), (1,)], "u int")
    got = {r["u"]: r["n"] for r in count_into_dimension(dim, fact, "u", F.col("u"), "n").collect()}
    assert got == {1: 2, 2: None}


def test_attendance_metrics_and_shares(spark):
    # eight marks of one member, the last with an unknown code
    df = spark.createDataFrame([("m", 8)], "k string, count int").select("*", *[F.lit(n).alias(c) for c, n in zip(ATTENDANCE_CODES, [4, 1, 1, 0, 0, 1, 0])])
    r = status_metrics_from_counts(df, "k").first()
    assert (r["count"], r["present_percentage"], r["absent_percentage"], r["license_percentage"], r["other_percentage"]) == (8, 50.0, 12.5, 12.5, 12.5)
    rows = spark.createDataFrame([("g", 1, 2), ("g", 8, 8), ("g", 0, 0)], "g string, present int, total int")
    m = mean_of_shares(row_shares(rows, ["present"], "total"), "g", ["present"], "total").first()
    assert (m["count"], m["present_percentage_mean"]) == (2, 75.0)


def test_pooled_absence_rate(spark):
    # two roll calls of one group: (1 present of 2) and (8 of 8): 100 - 100 * 9/10
    rows = [("g", True)] + [("g", False)] + [("g", True)] * 8
    df = spark.createDataFrame(rows, "g string, pre boolean")
    assert absence_rate(df, "g", F.col("pre")).first()["porcentaje"] == pytest.approx(10.0)


def test_monthly_outcomes_skip_nulls(spark):
    df = spark.createDataFrame([("2024-01-02", 66, 66), ("2024-01-03", 65, 66), ("2024-01-04", None, 66)],
                               "d string, yes int, quorum int").withColumn("d", F.to_date("d"))
    r = monthly_outcomes(df, F.col("d"), F.col("yes"), F.col("quorum")).first()
    assert (r["aprobado"], r["desaprobado"]) == (1, 1)


def test_resolved_and_not_null_checks(spark):
    df = spark.createDataFrame([("x", None), (None, None), ("y", 1)], "src string, id int")
    assert check_resolved(df, "t", "id", "src").first()["violations"] == 1
    assert check_not_null(df, "t", ["id"]).first()["violations"] == 2


def test_surrogate_keys_are_stable_and_unique(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2)], "k string, v int")
    one = add_surrogate_key(df, "t", ["k"], unique=False)
    two = add_surrogate_key(df.repartition(3).orderBy(F.rand(1)), "t", ["k"], unique=False)
    assert one.select("id").distinct().count() == 4
    assert sorted(r["id"] for r in one.collect()) == sorted(r["id"] for r in two.collect())


def test_casts_unions_and_pattern_filters(spark):
    from curul.operators.filters import cast_columns, filter_like
    from curul.operators.setops import append_sources

    rows = spark.createDataFrame([("1", "abc"), ("2", None)], "n string, t string")
    typed = cast_columns(rows, {"n": "int"})
    assert [f.dataType.simpleString() for f in typed.schema] == ["int", "string"]
    assert [r["n"] for r in filter_like(typed, "t", ["%b%", "x%"]).collect()] == [1]
    both = append_sources([typed, spark.createDataFrame([(3,)], "n int")])
    assert sorted((r["n"], r["t"]) for r in both.filter("t IS NULL").collect()) == [(2, None), (3, None)]
