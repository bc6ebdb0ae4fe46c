"""Loads and streams that are stopped between two steps, and unusual outputs. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from fixtures import report, reports_df
from postmarket.plans import ingest
from postmarket.plans.refresh import CURATED_TABLES, CuratedStore
from postmarket.plans.store import VersionedTable
from postmarket.schemas import LOAD_LEDGER
from postmarket.streaming import sync
from test_lifecycle import BASE, line, manifest, rows_by_partition, staged, store, url  # the fixture `store` too


def curated_rows(spark, root):
    tables = CuratedStore(spark, root)
    return {name: sorted(map(str, tables.read(name).collect())) for name in CURATED_TABLES}


def test_a_half_written_version_is_passed_over(spark, store, tmp_path):
    table = VersionedTable(spark, store.ledger, LOAD_LEDGER)
    (tmp_path / "lake" / "load_control" / "v2").mkdir()
    assert table.current_version() == 1
    assert table.write(table.read()) == 3 and table.current_version() == 3


STEPS = {"publish": (ingest, "replace_partitions"), "ledger": (ingest, "ledger_after"), "curated": (sync, "StoredCurated"),
         "index": (sync.SearchIndexStore, "refresh"), "quality": (sync.quality, "quality_metrics")}


@pytest.mark.parametrize("step", list(STEPS))
def test_stream_stopped_at_a_step_ends_as_one_that_ran_through(spark, store, tmp_path, monkeypatch, step):
    root = str(tmp_path / "lake")
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 1), (url("2024q3"), 1)])
    entries.coalesce(1).write.parquet(f"{root}/incoming")
    lines = staged(spark, {url("2024q1"): [line("n1")], url("2024q3"): [line("n2")]})
    targets = sync.SyncTargets(root)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(*STEPS[step], stop)
        with pytest.raises(Exception):
            sync.sync_stream(spark, f"{root}/incoming", targets, lines)
    ledger = sync.sync_stream(spark, f"{root}/incoming", targets, lines)
    assert {r["partition"]: r["status"] for r in ledger.collect()} == {"2024q1-0001": "LOADED", "2024q3-0001": "LOADED"}
    assert rows_by_partition(spark, store) == {"2024q1-0001": 1, "2024q2-0001": 1, "2024q3-0001": 1}
    assert spark.read.parquet(store.history).count() == 1
    assert spark.read.parquet(targets.quality).groupBy("metric_name").count().where("count != 1").count() == 0
    assert sync.SearchIndexStore(spark, targets.index).index().lengths.where("mdr_text_key in ('tn1', 'tn2')").count() == 2
    rebuilt = CuratedStore(spark, str(tmp_path / "rebuilt"))
    rebuilt.refresh(ingest.read_raw(spark, store.store), full=True)
    assert curated_rows(spark, targets.curated) == curated_rows(spark, str(tmp_path / "rebuilt"))


@pytest.mark.parametrize("full", [False, True])
def test_refresh_clears_child_rows_that_are_gone(spark, tmp_path, full):
    tables = CuratedStore(spark, str(tmp_path / "curated"))
    with_problem = reports_df(spark, [report("a", _partition="p1", product_problems=["Leak"]), report("b", _partition="p2")])
    tables.refresh(with_problem)
    later = reports_df(spark, [report("a", _partition="p1", product_problems=None, _src_file="newer")])
    tables.refresh(later, full=full)
    fresh = CuratedStore(spark, str(tmp_path / "fresh"))
    counts = {r["table_name"]: r["rows"] for r in fresh.refresh(later).collect()}
    assert counts["bridge_device_problem"] == 0
    assert curated_rows(spark, str(tmp_path / "curated")) == curated_rows(spark, str(tmp_path / "fresh"))


def test_an_odd_file_name_does_not_stop_the_others(spark, store):
    odd = f"{BASE}/2024q4/late batch (2)=x.json.zip"
    entries = manifest(spark, "2026-12-06", [(url("2024q1"), 1), (odd, 1)])
    run = ingest.run_ingest(spark, store, entries, staged(spark, {url("2024q1"): [line("n1")], odd: [line("n2")]}))
    assert run.summary.first()["files_loaded"] == 2
    name = run.outcomes.where(F.col("file") == odd).first()["partition"]
    assert rows_by_partition(spark, store)[name] == 1
    emptied = manifest(spark, "2026-12-13", [(odd, 0)])
    ingest.run_ingest(spark, store, emptied, staged(spark, {}), mode="SYNC")
    assert name not in rows_by_partition(spark, store)
