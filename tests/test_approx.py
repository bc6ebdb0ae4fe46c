"""Approximate operators stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from fixtures import report, reports_df
from postmarket.jobs import reports
from postmarket.jobs.common import curated
from postmarket.operators import curate, profile


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_cardinality_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = reports.device_cardinality(spark, d).first().asDict()
    approx = reports.approx_device_cardinality(spark, d).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_affected_reports_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in reports.affected_reports_by_problem(spark, d).collect() if r[0] is not None}
    approx = {r[0]: r[1] for r in reports.approx_affected_reports(spark, d).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lag_quantiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    lags = sorted(r[0] for r in curated(spark, d).facts.where(F.col("reporting_lag_days").between(0, 36500))
                  .select("reporting_lag_days").collect())
    n = len(lags)
    for r in reports.approx_lag_quantiles(spark, d).collect():
        q, v = r["quantile"], r["lag_days"]
        at_most = sum(x <= v for x in lags) / n
        below = sum(x < v for x in lags) / n
        assert at_most >= q - 0.01 and below <= q + 0.01, (q, v)


def test_lag_quantiles_null_without_rows(spark):
    facts = curate.fact_adverse_event(reports_df(spark, [report("1", date_of_event=None)]))
    rows = profile.approx_lag_quantiles(facts).collect()
    assert [r["quantile"] for r in rows] == [0.25, 0.5, 0.9, 0.99]
    assert all(r["lag_days"] is None for r in rows)
