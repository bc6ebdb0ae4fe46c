"""Current report versions, checks of a load, manifest documents and searches by any attribute."""

import datetime as dt
import json

import pytest

from fixtures import report, reports_df, text
from postmarket.operators import curate, metrics, quality, versions
from postmarket.sources.manifest import read_manifest_documents


def test_current_version_comes_whole_from_the_latest_partition(spark):
    old = report("1", _partition="2023q4-0001", mdr_text=[text("old", "An earlier account of the event.")])
    new = report("1", _partition="2024q1-0001", product_problems=["Crack"])
    undated = report("1", _partition="all_other-0001", event_type="Death")
    raw = reports_df(spark, [old, new, new, undated, report("2"), report(None), report(None)])
    current = {r.mdr_report_key: r for r in versions.current_reports(raw).collect()}
    assert set(current) == {"1", "2"}
    assert (current["1"]._partition, current["1"].stored_rows, current["1"].partition_count) == ("2024q1-0001", 4, 3)
    assert current["1"].product_problems == ["Crack"] and [t.mdr_text_key for t in current["1"].mdr_text] == ["t1"]
    assert versions.current_reports(reports_df(spark, [])).count() == 0


def test_rows_equal_in_the_order_give_one_of_them(spark):
    rows = [report("1", product_problems=[p]) for p in ("Leak", "Crack", "Burn")]
    picked = [versions.current_reports(reports_df(spark, r)).first().product_problems for r in (rows, rows[::-1])]
    assert picked[0] == picked[1]


def test_load_checks_report_what_fails(spark):
    raw = reports_df(spark, [report("1"), report("1"), report("2")])
    c = curate.Curated(raw)
    ledger = spark.createDataFrame([("2024q1-0001", "LOADED", 3), ("2024q2-0001", None, None)], "partition string, status string, loaded_records long")
    files = spark.createDataFrame([("a", 4)], "partition string, records long")
    found = {r.check_name: (r.actual, r.expected, r.passed) for r in quality.verify_load(raw, c.narratives, c.facts, ledger, files).collect()}
    assert found == {"manifest_total": (3, 4, False), "ledger_total": (3, 3, True), "unloaded_partitions": (1, 0, False),
                     "mismatched_partitions": (0, 0, True), "duplicate_keys": (1, 0, False), "citation_ids": (2, 3, False)}


def test_manifest_documents(spark, tmp_path):
    def write(name, document):
        (tmp_path / name).mkdir()
        (tmp_path / name / "event.json").write_text(document)
        return str(tmp_path / name)

    listed = [{"file": "https://example.invalid/2024q1/device-event-0002-of-0002.json.zip", "records": "12", "size_mb": "3"}, {"file": "b.json.zip"}]
    good = {"meta": {}, "results": {"device": {"event": {"export_date": "2026-12-06", "total_records": 12, "partitions": listed}}}}
    rows = read_manifest_documents(spark, write("good", json.dumps(good, indent=2))).collect()
    assert [(r.export_date, r.list_position, r.partition, r.records, r.total_records) for r in rows] == [
        (dt.date(2026, 12, 6), 0, "2024q1-0002", 12, 12), (dt.date(2026, 12, 6), 1, "b", 0, 12)]
    for name, document in {"other": '{"results": {"drug": {}}}', "broken": "{"}.items():
        with pytest.raises(Exception, match="results.device.event"):
            read_manifest_documents(spark, write(name, document)).collect()


def test_problem_measure_by_a_device_dimension(spark):
    c = curate.Curated(reports_df(spark, [report("1"), report("1"), report("2", product_problems=["Leak", "Crack"])]))
    star = curate.problem_star(c.problems, c.star, dimensions=["device_class", "medical_specialty"])
    rows = metrics.metrics(c.star, star, ["affected_report_count"], by=["device_class"]).collect()
    assert [(r.device_class, r.affected_report_count) for r in rows] == [("2", 2)]
