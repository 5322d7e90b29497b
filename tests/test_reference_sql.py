"""Every job equals its reference SQL statement, as a multiset of rows."""

from collections import Counter

import pytest

from partfeed import jobs
from partfeed.reference_sql import reference_sql, sql_files
from tests.conftest import duck_views, normalize

JOBS = sorted(sql_files())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    got = Counter(normalize(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect())
    exp = Counter(normalize(r) for r in duck_views(folder).execute(reference_sql(name)).fetchall())
    assert got == exp, (sum(got.values()), sum(exp.values()), list((got - exp).items())[:3], list((exp - got).items())[:3])


def test_every_reference_statement_names_a_job():
    for name in JOBS:
        assert callable(getattr(jobs, name)), name
