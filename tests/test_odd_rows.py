"""Every SQL-checked query on the small tables with nulls, repeated rows and
repeated keys."""

import pytest

from tests import test_bills, test_profiles, test_sessions, test_voting
from tests.oracle import assert_same, duck

CASES = test_sessions.CASES + test_profiles.CASES + test_bills.CASES + test_voting.CASES


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd, sql))
