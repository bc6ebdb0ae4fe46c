"""Every report job equals its expected-result SQL, on regular and on odd tables."""

import pytest

from compare import diff, duck_connection
from postmarket.jobs import curated_sql, reports, reports_sql

PAIRS = {}
for _mod in (curated_sql, reports_sql):
    for _name in dir(_mod):
        if _name.endswith("_SQL") and hasattr(reports, _name[:-4].lower()):
            PAIRS[_name[:-4].lower()] = getattr(_mod, _name)


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck_connection(sf001)), "odd": (odd, duck_connection(odd))}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_curated_sql(spark, cons, name, which):
    tables_dir, con = cons[which]
    problem = diff(getattr(reports, name)(spark, tables_dir), con, PAIRS[name])
    assert problem is None, problem
