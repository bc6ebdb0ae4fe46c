"""What search requests describe and its outcomes; labels learned from reviewers. All reports and labels are made up."""

import datetime as dt

import pytest
from fixtures import device, patient, report, reports_df, text
from pyspark.sql import functions as F

from postmarket.operators import curate, learned_labels, mentions

LABELS = "mdr_text_key string, failure_mode string, severity_bucket string, labeled_by string, labeled_at timestamp_ntz"


def test_outcomes_of_described_reports(spark):
    told = "The SEAL was leaking; trocar replaced."
    c = curate.Curated(reports_df(spark, [
        report("1", mdr_text=[text("a", told), text("a", told)], patient=[patient(outcomes=("Death", "Other")), patient(outcomes=("Other",))]),
        report("1", mdr_text=[text("a", told)], patient=[patient(outcomes=("Other",))]),
        report("2", mdr_text=[text(None, told)], patient=[patient(outcomes=None)]),
        report("3", mdr_text=[text("c", "The seal was fine in every way."), text("d", "The trocar was leaking all day.")]),
        report("4", mdr_text=[text("e", told)], event_type="Injury", device=[device(code="XYZ")]),
        report(None, mdr_text=[text("f", told)]), report("5", mdr_text=[text("g", "seal trocar leaking"[:19])])]))
    requests = spark.createDataFrame([(1, "trocar, leaking seal!", None, None), (2, "leaking seal", "XYZ", "Injury"), (3, "leaking seal", "XYZ", "Death"),
                                      (4, " .. ", None, None), (5, None, None, None)], "query_id long, query_text string, product_code string, event_type string")
    found = mentions.described_reports(c.narratives, c.facts, c.primary_device, requests)
    rows = {(r.query_id, r.outcome): (r.outcome_reports, r.mention_reports) for r in mentions.mention_outcomes(found, c.patients).collect()}
    assert rows == {(1, "Death"): (1, 3), (1, "Other"): (2, 3), (1, None): (1, 3), (2, "Other"): (1, 1)}


def reviewed(spark, swap):
    """Descriptions whose wording and event type tell made-up labels that no word list knows."""
    kinds = [("It hummed a quiet tune for an hour.", "Injury"), ("It turned green near the window.", "Malfunction"), ("It smelled of fresh lemon at noon.", "Injury")]
    names = ["tune", "colour", "smell"]
    if swap:
        names = ["colour", "tune", "smell"]
    rows, labels = [], []
    for i in range(90):
        body, kind = kinds[i % 3]
        rows.append(report(str(i), event_type=kind, product_problems=None, mdr_text=[text(f"k{i:03d}", f"Case {i}. {body}"), text(f"m{i}", body, "Other")]))
        if i < 60:
            labels.append((f"k{i:03d}", names[i % 3], kind, "rv", dt.datetime(2026, 1, 2)))
            labels.append((f"k{i:03d}", "old", "old", "rv", dt.datetime(2026, 1, 1)))
    return reports_df(spark, rows + rows[:5]), spark.createDataFrame(labels, LABELS), names


@pytest.mark.parametrize("swap", [False, True])
def test_labels_mean_what_reviewers_use_them_for(spark, tmp_path, monkeypatch, swap):
    monkeypatch.setattr(learned_labels, "FEATURES", 1 << 10)
    raw, labels, names = reviewed(spark, swap)
    table, agreement = learned_labels.enrich_corpus(raw, labels, str(tmp_path))
    rows = {r.mdr_text_key: (r.failure_mode, r.severity_bucket) for r in table.collect()}
    assert len(rows) == table.count() == 90
    assert all(rows[f"k{i:03d}"] == (names[i % 3], "Malfunction" if i % 3 == 1 else "Injury") for i in range(90))
    assert [tuple(r) for r in agreement.collect()] == [(12, 12, 12)]


def test_without_training_labels_predictions_are_null(spark, tmp_path):
    raw, labels, _ = reviewed(spark, False)
    root = str(tmp_path)
    first, _ = learned_labels.enrich_corpus(raw, labels.where(F.col("mdr_text_key").endswith("0")), root)
    assert first.count() == 90 and first.where("failure_mode is not null or severity_bucket is not null").count() == 0
    again, _ = learned_labels.enrich_corpus(raw.limit(3), labels.where("mdr_text_key = 'k002'"), root)
    assert {(r.failure_mode, r.severity_bucket) for r in again.collect()} == {("smell", "Injury")} and again.count() <= 3


def test_hardly_any_text_without_label_travels(spark):
    segments = spark.range(5000).select(F.concat(F.lit("t"), "id").alias("mdr_text_key"), "id")
    labelled = segments.where("id % 100 = 7").select("mdr_text_key")
    kept = {r.id for r in learned_labels.maybe_labelled(segments, labelled).collect()}
    assert set(range(7, 5000, 100)) <= kept and len(kept) < 60
    assert learned_labels.maybe_labelled(segments, labelled.limit(0)).count() == 0
