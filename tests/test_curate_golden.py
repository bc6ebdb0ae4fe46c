"""Golden cases for the curated tables, metrics and profiles, on rows built here."""

import datetime as dt

import pytest

from fixtures import device, patient, report, reports_df, text
from postmarket.operators import curate, metrics, profile, quality
from postmarket.operators.analyses import outcome_values


def test_dates_lag_and_year(spark):
    rows = [report("1"), report("2", date_received=""), report("3", date_received="20240230"),
            report("4", date_received=None), report("5", date_received="2024-03-01")]
    facts = {r["mdr_report_key"]: r for r in curate.fact_adverse_event(reports_df(spark, rows)).collect()}
    assert facts["1"]["reporting_lag_days"] == 9 and facts["1"]["report_year"] == 2024
    for k in "2345":
        assert facts[k]["date_received"] is None and facts[k]["reporting_lag_days"] is None
        assert facts[k]["report_year"] is None
    assert len(facts) == 5


def test_counts_round_half_up_and_lists_join(spark):
    rows = [report("1", number_devices_in_event="1.5", source_type=["A", None, "B"], type_of_report=[]),
            report("2", number_devices_in_event="UNK", source_type=None),
            report("3", number_devices_in_event="")]
    facts = {r["mdr_report_key"]: r for r in curate.fact_adverse_event(reports_df(spark, rows)).collect()}
    assert facts["1"]["number_devices_in_event"] == 2
    assert facts["2"]["number_devices_in_event"] is None and facts["3"]["number_devices_in_event"] is None
    assert facts["1"]["source_type"] == "A; ; B" and facts["1"]["type_of_report"] == ""
    assert facts["2"]["source_type"] is None


def test_lag_ranges(spark):
    received = dt.date(2024, 1, 10)
    lags_in = [-1, 0, 3650, 3651, 36501]
    events = [(received - dt.timedelta(days=n)).strftime("%Y%m%d") for n in lags_in] + [None]
    rows = [report(str(i), date_of_event=e) for i, e in enumerate(events)]
    facts = curate.fact_adverse_event(reports_df(spark, rows))
    lags = sorted(r[0] for r in facts.select("reporting_lag_days").collect() if r[0] is not None)
    assert lags == [-1, 0, 3650, 3651, 36501]
    star = curate.event_star(facts, curate.device_primary(curate.dim_device(reports_df(spark, rows))),
                             curate.patient_primary(curate.patient_outcome(reports_df(spark, rows))))
    m = metrics.metrics(star, None, ["avg_reporting_lag", "report_count"]).first()
    assert m["avg_reporting_lag"] == 1825 and m["report_count"] == 6
    p = profile.reporting_lag_profile(facts).first()
    assert p["median_lag_days"] == 3650


def test_primary_device_order(spark):
    rows = [report("1", device=[device("2", "Z"), device("10", "Y"), device(None, "X")]),
            report("2", device=[device("1", "B"), device("1", "A")]),
            report("3", device=[]), report("4", device=None)]
    raw = reports_df(spark, rows)
    prim = {r["mdr_report_key"]: r for r in curate.device_primary(curate.dim_device(raw)).collect()}
    assert prim["1"]["brand_name"] == "Y" and prim["2"]["brand_name"] == "A"
    assert "3" not in prim and "4" not in prim
    c = curate.Curated(raw)
    titles = {r["mdr_report_key"]: r["citation_title"] for r in c.corpus.collect()}
    assert titles["3"].startswith("(unknown device)")
    assert c.star.count() == 4


def test_primary_patient_sex(spark):
    rows = [report("1", patient=[patient("Male"), patient("Female")]),
            report("2", patient=[patient(""), patient(None)]), report("3", patient=None)]
    raw = reports_df(spark, rows)
    c = curate.Curated(raw)
    sex = {r["mdr_report_key"]: r["patient_sex"] for r in c.star.collect()}
    assert sex == {"1": "Female", "2": "Unknown", "3": None}


def test_outcomes_kept_as_json_and_nested_values(spark):
    rows = [report("1", patient=[patient(outcomes=["Other", "Death"])])]
    out = curate.patient_outcome(reports_df(spark, rows)).first()
    assert out["outcome_codes"] == '["Other","Death"]'
    df = spark.createDataFrame([('["Other",["Death"]]',)], "o string")
    assert df.select(outcome_values(df.o).alias("v")).first()["v"] == ["Other", "Death"]


def test_redaction_flags_and_text_rules(spark):
    segs = [text("a", "x (B)(4)"), text("b", "y (b)(6)"), text("c", "z (b) (4)"), text("d", None), text("e", "")]
    raw = reports_df(spark, [report("1", mdr_text=segs)])
    n = {r["mdr_text_key"]: r for r in curate.event_narrative(raw).collect()}
    assert n["a"]["redaction_flag"] and n["b"]["redaction_flag"] and not n["c"]["redaction_flag"]
    assert "d" not in n and n["e"]["narrative_length"] == 0


def test_problems_repeat_and_distinct_reports(spark):
    raw = reports_df(spark, [report("1", product_problems=["Leak", "Leak", "Break"])])
    c = curate.Curated(raw)
    assert c.problems.count() == 3
    per = {r["device_problem"]: r for r in metrics.affected_reports_by_problem(c.problem_star).collect()}
    assert per["Leak"]["affected_report_count"] == 1 and per["Leak"]["problem_rows"] == 2
    assert per[None]["affected_report_count"] == 1


def test_repeated_key_checks(spark):
    raw = reports_df(spark, [report("1"), report("1"), report("1"), report("2")])
    facts = curate.fact_adverse_event(raw)
    assert quality.duplicate_keys(facts).first()[0] == 1
    assert quality.surplus_rows(raw).first()[0] == 2


def test_empty_fact_table(spark):
    facts = curate.fact_adverse_event(reports_df(spark, []))
    row = profile.completeness(facts).first()
    assert row["total"] == 0 and row["pct_null_event_type"] is None


def test_report_measures_refused_by_problem(spark):
    c = curate.Curated(reports_df(spark, [report("1")]))
    with pytest.raises(ValueError):
        metrics.metrics(c.star, c.problem_star, ["report_count"], by=["device_problem"])
    mixed = metrics.metrics(c.star, c.problem_star, ["report_count", "affected_report_count"],
                            by=["product_code"]).first()
    assert mixed["report_count"] == 1 and mixed["affected_report_count"] == 1


def test_report_count_sums_to_fact_rows(spark, sf001):
    from postmarket.jobs.common import curated
    c = curated(spark, sf001)
    total = sum(r["report_count"] for r in metrics.report_metrics(c.star, by=("event_type",)).collect())
    assert total == c.facts.where("mdr_report_key IS NOT NULL").count()


def test_metrics_where_filter(spark, sf001):
    from pyspark.sql import functions as F
    from postmarket.jobs.common import curated
    c = curated(spark, sf001)
    filtered = metrics.metrics(c.star, None, ["report_count"], by=["event_type"],
                               where=F.col("report_year") >= 2020).collect()
    expected = c.star.where((F.col("report_year") >= 2020) & F.col("mdr_report_key").isNotNull()).count()
    assert sum(r["report_count"] for r in filtered) == expected
