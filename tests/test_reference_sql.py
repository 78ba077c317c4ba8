"""Every job with reference SQL returns the same multiset as DuckDB, on two table sets."""

import pytest

from corpusmill.plans import jobs, oracles
from tests.compare import assert_same, duck

SQL = oracles.reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    expected = duck(SQL[name], root)
    assert_same(jobs.JOBS[name](spark, root), expected)
