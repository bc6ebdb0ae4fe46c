"""Escalated reports, changes by republished files, and alerts for standing searches (all reports are made up for the tests)."""

from pyspark.sql import functions as F

from fixtures import device, report, reports_df, text
from postmarket.operators import alerts, curate, versions


def test_each_rise_of_a_report_is_listed_once(spark):
    def versions_of(key, *types):
        return [report(key, event_type=t, _partition=p) for t, p in zip(types, ("all_other-0001", "2023q1-0001", "2024q1-0001"))]

    raw = reports_df(spark, versions_of("1", "Malfunction", "Injury", "Death") + versions_of("2", "Death", "Injury", "Death")
                     + versions_of("3", "death", None, "Malfunction") + [report("4", event_type="Death"), report("4", event_type=None)]
                     + versions_of(None, "Injury", "Death"))
    c = curate.Curated(raw)
    rows = versions.escalated_reports(c.facts, c.primary_device).collect()
    assert sorted((r.mdr_report_key, r._partition, r.event_type, r.earlier_event_type or "") for r in rows) == [
        ("1", "2023q1-0001", "Injury", "Malfunction"), ("1", "2024q1-0001", "Death", "Injury"), ("3", "2024q1-0001", "Malfunction", "")]


def test_republished_file_lists_added_removed_and_changed_reports(spark):
    stored = reports_df(spark, [report("same"), report("same"), report("gone"), report("new text"), report("moved"), report(None),
                                report("elsewhere", _partition="2020q1-0001")])
    landed = reports_df(spark, [report("same"), report("added"), report("new text", mdr_text=[text("t", "Other.")], event_type=None),
                                report("moved", device=[device(brand=None, code="B")]), report("first", _partition="2025q1-0001")])
    republished = landed.select("_partition")
    rows = versions.republication_changes(stored, landed, republished).collect()
    assert {r.mdr_report_key: (r.change, r.changed_fields) for r in rows} == {
        "gone": ("removed", []), "added": ("added", []), "new text": ("changed", ["event_type", "mdr_text"]), "moved": ("changed", ["device"])}
    emptied = versions.republication_changes(stored, landed.limit(0), republished)
    assert {r.change for r in emptied.collect()} == {"removed"} and emptied.count() == 4


def test_value_moved_to_another_field_of_a_device_is_a_change(spark):
    def only(**kw):
        return [{**device(brand=None, code=None, mfr=None, generic=None), **kw}]

    stored, landed = (reports_df(spark, [report("1", device=only(**kw))]) for kw in ({"lot_number": "7"}, {"model_number": "7"}))
    assert versions.republication_changes(stored, landed, stored).first().changed_fields == ["device"]


def test_alerts_list_only_new_matches(spark):
    old = [report("1", event_type="Malfunction"), report("2", mdr_text=[text("t2", "The pump was found to be silent.")])]
    new = [report("1", event_type="Injury"), old[1], report("3", mdr_text=[text("t3", "During use: LEAKING seal, again.")])]
    requests = spark.createDataFrame([(1, "seal leaking", None, None), (2, "leaking", None, "Injury"), (3, "pump leaking", None, None), (4, "?!", None, None)],
                                     "query_id long, query_text string, product_code string, event_type string")
    before, after = (alerts.matching_rows(curate.Curated(reports_df(spark, rows)).corpus, requests) for rows in (old, new))
    assert sorted((r.query_id, r.mdr_text_key, r.mdr_report_key) for r in alerts.new_matches(before, after).collect()) == [(1, "t3", "3"), (2, "t1", "1")]
    assert alerts.new_matches(after, after).count() == 0


def test_texts_cut_to_asked_terms_match_alike(spark):
    c = curate.Curated(reports_df(spark, [report("1", mdr_text=[text("t1", "During use: LEAKING seal, again."), text("t2", "The pump was found to be silent.")])]))
    requests = spark.createDataFrame([(1, "seal leaking", None, None), (2, "pump leaking", None, None), (3, "?!", None, None)],
                                     "query_id long, query_text string, product_code string, event_type string")
    cut = alerts.asked_terms_only(c.narratives, requests)
    assert sorted((r.mdr_text_key, r.narrative_text) for r in cut.collect()) == [("t1", "leaking seal"), ("t2", "pump")]
    found = alerts.matching_rows(curate.search_corpus(cut, c.facts, c.primary_device), requests).collect()
    assert found == alerts.matching_rows(c.corpus, requests).collect() and [r.query_id for r in found] == [1]
