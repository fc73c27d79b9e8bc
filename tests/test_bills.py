import pytest

from curul.plans import bills as B
from tests.oracle import assert_same, duck

CASES = [
    (B.bill_authorship, B.BILL_AUTHORSHIP_SQL),
    (B.tracking_committees, B.TRACKING_COMMITTEES_SQL),
    (B.grouped_initiative_links, B.GROUPED_INITIATIVE_LINKS_SQL),
    (B.bill_dates, B.BILL_DATES_SQL),
    (B.bill_current_status, B.BILL_CURRENT_STATUS_SQL),
    (B.committee_workload, B.COMMITTEE_WORKLOAD_SQL),
    (B.bill_time_to_approval, B.BILL_TIME_TO_APPROVAL_SQL),
    (B.author_productivity, B.AUTHOR_PRODUCTIVITY_SQL),
    (B.bill_group_codes, B.BILL_GROUP_CODES_SQL),
    (B.bill_legislature_patch, B.BILL_LEGISLATURE_PATCH_SQL),
    (B.coauthorship_pairs, B.COAUTHORSHIP_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))
