import pytest

from curul.plans import profiles as P
from tests.oracle import assert_same, duck

CASES = [
    (P.congressperson_hub, P.CONGRESSPERSON_HUB_SQL),
    (P.profile_extra_data, P.PROFILE_EXTRA_DATA_SQL),
    (P.external_record_clean, P.EXTERNAL_RECORD_CLEAN_SQL),
    (P.dirty_lists, P.DIRTY_LISTS_SQL),
    (P.party_history, P.PARTY_HISTORY_SQL),
    (P.district_seat_counts, P.DISTRICT_SEAT_COUNTS_SQL),
    (P.entity_counters, P.ENTITY_COUNTERS_SQL),
    (P.list_heads, P.LIST_HEADS_SQL),
    (P.merged_candidacies, P.MERGED_CANDIDACIES_SQL),
    (P.vacancy_flag, P.VACANCY_FLAG_SQL),
    (P.person_candidacies, P.PERSON_CANDIDACIES_SQL),
    (P.top_assets_by_party, P.TOP_ASSETS_BY_PARTY_SQL),
    (P.candidacy_affiliation_mismatch, P.CANDIDACY_AFFILIATION_MISMATCH_SQL),
    (P.party_hoppers, P.PARTY_HOPPERS_SQL),
    (P.dedupe_profile_children, P.DEDUPE_PROFILE_CHILDREN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def test_approx_asset_quantiles_ranks_within_one_percent(spark, sf001):
    got = P.approx_asset_quantiles(spark, sf001).toPandas().set_index("org_politica_nombre")
    totals = P.candidacy_totals(
        spark.read.parquet(f"{sf001}/candidate.parquet"), spark.read.parquet(f"{sf001}/asset.parquet")
    ).toPandas()
    for party, grp in totals.groupby("org_politica_nombre"):
        vals = sorted(grp["total"])
        n = len(vals)
        assert got.loc[party, "candidacies"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            v = got.loc[party, col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (party, col, v)
            assert min(abs(r - p * n) for r in ranks) <= max(1.0, 0.01 * n), (party, col)
