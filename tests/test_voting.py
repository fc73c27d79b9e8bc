import pytest

from curul.plans import voting as V
from tests.oracle import assert_same, duck

CASES = [
    (V.group_cohesion, V.GROUP_COHESION_SQL),
    (V.member_group_loyalty, V.MEMBER_GROUP_LOYALTY_SQL),
    (V.vote_agreement_pairs, V.VOTE_AGREEMENT_PAIRS_SQL),
    (V.group_switches, V.GROUP_SWITCHES_SQL),
    (V.absence_streaks, V.ABSENCE_STREAKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def test_planted_blocs_are_found(spark):
    """Members of two made-up blocs mostly follow their bloc; two others vote at random."""
    import random
    from itertools import combinations

    rng = random.Random(3)
    lines = {bloc: [rng.random() < 0.6 for _ in range(200)] for bloc in "ab"}
    votes = {f"{bloc}{i}": [v if rng.random() < 0.85 else not v for v in lines[bloc]] for bloc in "ab" for i in range(6)}
    votes |= {f"z{i}": [rng.random() < 0.6 for _ in range(200)] for i in range(2)}
    pairs = [(a, b, 200, sum(x == y for x, y in zip(votes[a], votes[b])) / 200) for a, b in combinations(sorted(votes), 2)]
    members = spark.createDataFrame([(m,) for m in votes], "id string")
    got = V.blocs_frame(spark.createDataFrame(pairs, "member_a string, member_b string, common long, agreement double"), members).collect()
    assert {(r["congressperson_slug"], r["bloc"], r["size"]) for r in got} == {
        (m, m if m[0] == "z" else f"{m[0]}0", 1 if m[0] == "z" else 6) for m in votes
    }


def test_streaks_dealt_to_many_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(V, "MARKS_PER_TASK", 500)
    got = V.absence_streaks(spark, sf001)
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    assert_same(got, duck(sf001, V.ABSENCE_STREAKS_SQL))


def test_blocs_count_pairs_once(spark, sf001, monkeypatch):
    taken = []
    monkeypatch.setattr(V, "blocs_frame", lambda pairs, members: taken.extend([pairs, members]))
    V.vote_blocs(spark, sf001)
    assert taken[0].count() and taken[1].count()
    for frame in taken:
        plan = frame._jdf.queryExecution().toString()
        assert "FlatMapGroupsInPandas" not in plan and "roll_call_mark" not in plan
