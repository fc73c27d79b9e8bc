import pytest

from curul.operators.checks import check_foreign_keys
from curul.plans import quality as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.quality_report, Q.QUALITY_REPORT_SQL),
    (Q.check_primary_keys, Q.CHECK_PRIMARY_KEYS_SQL),
    (Q.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
    (Q.candidate_conformance, Q.CANDIDATE_CONFORMANCE_SQL),
    (Q.check_member_resolution, Q.CHECK_MEMBER_RESOLUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd, sql))


def test_references_of_several_tables_to_one_parent(spark):
    make = lambda *ids: spark.createDataFrame([(i,) for i in ids], "k int")
    found = check_foreign_keys({"a": make(1, 2, 2, None), "b": make(1), "c": make(), "d": make(3, 4, 2)}, "k", make(1, 1, 3, None))
    assert {(r["table"], r["column"], r["violations"]) for r in found.collect()} == {("a", "k", 2), ("b", "k", 0), ("c", "k", 0), ("d", "k", 2)}
