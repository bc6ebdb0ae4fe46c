"""Load lifecycle on a small store built here: backfill, rerun, failure, republish, repair,
scopes, and incremental curated refresh. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fixtures import report, reports_df
from postmarket.operators import quality
from postmarket.plans import ingest
from postmarket.plans.ingest import read_raw as read_store
from postmarket.plans.refresh import CuratedStore
from postmarket.plans.store import VersionedTable, write_partitioned
from postmarket.schemas import LOAD_LEDGER, MANIFEST_ENTRIES, RAW_STORE, STAGED_RECORDS
from postmarket.sources.manifest import manifest_scan, scope_filter

BASE = "https://example.invalid/device/event"


def url(q, n=1):
    return f"{BASE}/{q}/device-event-{n:04d}-of-0002.json.zip"


def manifest(spark, export, files):
    rows = [(export, dt.datetime(2026, 12, 6), i, f, r) for i, (f, r) in enumerate(files)]
    return spark.createDataFrame(rows, MANIFEST_ENTRIES)


def line(key, **kw):
    doc = {"mdr_report_key": key, "event_type": "Injury", "date_received": "20240110",
           "device": [{"device_sequence_number": "1", "brand_name": "New", "device_report_product_code": "ABC"}],
           "mdr_text": [{"mdr_text_key": f"t{key}", "text_type_code": "Description of Event or Problem",
                         "text": "The unit stopped working during use."}]}
    doc.update(kw)
    return json.dumps(doc)


def staged(spark, files):
    rows = [(f, "m.json", i + 1, body, dt.datetime(2026, 12, 7)) for f, bodies in files.items()
            for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, STAGED_RECORDS)


@pytest.fixture
def store(spark, tmp_path):
    """A store holding older rows for 2024q1 and 2024q2, and an empty ledger."""
    paths = ingest.IngestPaths.under(str(tmp_path / "lake"))
    old = [report("a1", _partition="2024q1-0001", _src_file=url("2024q1")),
           report("a2", _partition="2024q1-0001", _src_file=url("2024q1")),
           report("b1", _partition="2024q2-0001", _src_file=url("2024q2"))]
    raw = reports_df(spark, old).withColumn("_line_no", F.lit(None).cast("bigint")) \
        .withColumn("_payload", F.lit(None).cast("string"))
    write_partitioned(raw, paths.store)
    VersionedTable(spark, paths.ledger, LOAD_LEDGER).write(spark.createDataFrame([], LOAD_LEDGER))
    return paths


def rows_by_partition(spark, paths):
    s = spark.read.schema(RAW_STORE).parquet(paths.store)
    return {r[0]: r[1] for r in s.groupBy("_partition").count().collect()}


def test_only_failing_and_landing_lines_are_parsed_again(spark, store, monkeypatch):
    parsed, parse = [], ingest.parsed_lines

    def watched(lines, **kw):
        parsed.append((sorted(r[0] for r in lines.select("src_file").collect()), kw))
        return parse(lines, **kw)

    monkeypatch.setattr(ingest, "parsed_lines", watched)
    good, bad = url("2024q1"), url("2024q2")
    ingest.run_ingest(spark, store, manifest(spark, "2026-12-06", [(good, 2), (bad, 1)]),
                      staged(spark, {good: [line("n1"), line("n2")], bad: ['{"mdr_report_key": "n4", "event']}))
    assert parsed == [([good, good, bad], {}), ([bad], {}), ([good, good], {"known_valid": True})]


def test_backfill_rerun_and_failed_file(spark, store):
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 2), (url("2024q2"), 2), (url("2024q3"), 1)])
    lines = staged(spark, {url("2024q1"): [line("n1"), line("n2")],
                           url("2024q2"): [line("n3"), '{"mdr_report_key": "n4", "event'],
                           url("2024q3"): [line("n5"), ""]})
    first = ingest.run_ingest(spark, store, entries, lines, mode="BACKFILL")
    s = first.summary.first()
    assert (s["files_in_scope"], s["files_loaded"], s["files_failed"], s["rows_loaded"]) == (3, 2, 1, 3)
    assert rows_by_partition(spark, store) == {"2024q1-0001": 2, "2024q2-0001": 1, "2024q3-0001": 1}
    keys = {r[0] for r in spark.read.schema(RAW_STORE).parquet(store.store)
            .where("_partition = '2024q2-0001'").select("mdr_report_key").collect()}
    assert keys == {"b1"}
    led = {r["partition"]: r for r in first.ledger.collect()}
    assert led["2024q2-0001"]["status"] == "FAILED" and len(led["2024q2-0001"]["error_message"]) <= 1000
    assert first.errors.count() == 1
    quarantined = spark.read.parquet(store.quarantine).count()
    assert quarantined == 2

    again = ingest.run_ingest(spark, store, entries, lines, mode="BACKFILL").summary.first()
    assert (again["files_in_scope"], again["files_loaded"], again["rows_loaded"]) == (1, 0, 0)
    assert rows_by_partition(spark, store) == {"2024q1-0001": 2, "2024q2-0001": 1, "2024q3-0001": 1}

    sync = ingest.run_ingest(spark, store, entries, lines, mode="SYNC", detect="export")
    assert sync.summary.first()["files_in_scope"] == 1
    history = spark.read.parquet(store.history)
    assert history.count() == 3


def test_republished_empty_file_clears_partition(spark, store):
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 0)])
    result = ingest.run_ingest(spark, store, entries, staged(spark, {url("2024q1"): ["", "  "]}),
                               mode="BACKFILL")
    assert result.summary.first()["files_loaded"] == 1
    assert "2024q1-0001" not in rows_by_partition(spark, store)
    assert rows_by_partition(spark, store) == {"2024q2-0001": 1}


def test_fetched_file_of_blank_lines_lands_empty(spark, store):
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 3), (url("2024q2"), 2)])
    result = ingest.run_ingest(spark, store, entries, staged(spark, {url("2024q1"): ["", " "]}),
                               mode="BACKFILL")
    led = {r["partition"]: r for r in result.ledger.collect()}
    assert led["2024q1-0001"]["status"] == "LOADED" and led["2024q1-0001"]["loaded_records"] == 0
    assert led["2024q2-0001"]["status"] == "FAILED"
    assert rows_by_partition(spark, store) == {"2024q2-0001": 1}


def test_new_export_reloads_every_file_unless_counting(spark, store):
    files = [(url("2024q1"), 2), (url("2024q2"), 1)]
    lines = staged(spark, {url("2024q1"): [line("n1"), line("n2")], url("2024q2"): [line("n3")]})
    ingest.run_ingest(spark, store, manifest(spark, "2026-11-29", files), lines, mode="BACKFILL")
    changed = [(url("2024q1"), 2), (url("2024q2"), 5)]
    new_export = manifest(spark, "2026-12-06", changed)
    led = VersionedTable(spark, store.ledger, LOAD_LEDGER).read()
    by_export = ingest.plan_sync(manifest_scan(new_export), led, "export")
    by_count = ingest.plan_sync(manifest_scan(new_export), led, "count")
    assert by_export.count() == 2
    assert [(r["partition"], r["reason"]) for r in by_count.collect()] == [("2024q2-0001", "count_changed")]


def test_refused_arguments(spark, store):
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 1)])
    lines = staged(spark, {})
    for kw in ({"mode": "FULL"}, {"scope": "2019_on"}, {"max_partitions": -1}, {"detect": "hash"}):
        with pytest.raises(ValueError):
            ingest.run_ingest(spark, store, entries, lines, **kw)


def test_scope_patterns(spark):
    entries = manifest(spark, "2026-12-06", [(url("2019q3"), 1), (url("2019q3", 2), 1), (url("2015q1"), 1),
                                             (f"{BASE}/all_other/device-event-0001-of-0001.json.zip", 1),
                                             (f"{BASE}/odd/name.json.zip", 1)])
    files = manifest_scan(entries)
    ids = {r[0] for r in files.select("partition").collect()}
    assert ids == {"2019q3-0001", "2019q3-0002", "2015q1-0001", "all_other-0001", "name"}
    assert scope_filter(files, "full", "2019q3").count() == 0
    assert scope_filter(files, "full", "2019q3%").count() == 2
    assert {r[0] for r in scope_filter(files, "2016_on").select("partition").collect()} == \
        {"2019q3-0001", "2019q3-0002", "all_other-0001"}


def test_repair_marks_mismatch_pending_and_backfill_restores(spark, store):
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 2)])
    lines = staged(spark, {url("2024q1"): [line("n1"), line("n2")]})
    ingest.run_ingest(spark, store, entries, lines, mode="BACKFILL")
    table = VersionedTable(spark, store.ledger, LOAD_LEDGER)
    broken = table.read().withColumn("loaded_records", F.lit(7).cast("bigint"))
    raw = read_store(spark, store.store)
    mism = quality.partition_mismatches(raw, broken)
    assert [r["partition"] for r in mism.collect()] == ["2024q1-0001"]
    repaired = ingest.repair_ledger(broken, mism)
    table.write(repaired)
    assert [r["status"] for r in table.read().collect()] == ["PENDING"]
    again = ingest.run_ingest(spark, store, entries, lines, mode="BACKFILL").summary.first()
    assert again["files_loaded"] == 1
    assert quality.partition_mismatches(read_store(spark, store.store), table.read()).count() == 0


def test_incremental_refresh_equals_full_rebuild(spark, store, tmp_path):
    inc = CuratedStore(spark, str(tmp_path / "curated_inc"))
    inc.refresh(read_store(spark, store.store))
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 1), (url("2024q3"), 1)])
    lines = staged(spark, {url("2024q1"): [line("n9")], url("2024q3"): [line("n5")]})
    ingest.run_ingest(spark, store, entries, lines, mode="BACKFILL")
    raw = read_store(spark, store.store)
    inc.refresh(raw)
    full = CuratedStore(spark, str(tmp_path / "curated_full"))
    full.refresh(raw, full=True)
    for name in ("fact_adverse_event", "dim_device", "event_narrative", "patient_outcome",
                 "bridge_device_problem"):
        a = sorted(map(str, inc.read(name).collect()))
        b = sorted(map(str, full.read(name).collect()))
        assert a == b, name
    counts = {r["table_name"]: r["rows"] for r in inc.row_counts().collect()}
    assert counts["fact_adverse_event"] == raw.count()


def test_stored_curated_tables_give_the_same_metrics(spark, store, tmp_path):
    from postmarket.operators import curate, metrics
    from postmarket.plans.refresh import StoredCurated
    raw = read_store(spark, store.store)
    cs = CuratedStore(spark, str(tmp_path / "curated"))
    cs.refresh(raw)
    stored, derived = StoredCurated(cs), curate.Curated(raw)
    for c in (stored, derived):
        assert c.devices_with(["brand_name"]).columns == ["mdr_report_key", "brand_name", "_partition"]
    a = sorted(map(tuple, metrics.report_metrics(stored.star, by=("event_type",)).collect()))
    b = sorted(map(tuple, metrics.report_metrics(derived.star, by=("event_type",)).collect()))
    assert a == b
