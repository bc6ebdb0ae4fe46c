"""Releases switch all tables at once and stay readable. The reports are made up."""

import pytest
from fixtures import report, reports_df
from pyspark.sql import functions as F

from postmarket.plans import releases


def held(store, table, release=None):
    return sorted((r["_partition"], r.mdr_report_key) for r in store.read(table, release).collect())


def test_a_release_keeps_its_tables_after_the_next(spark, tmp_path, monkeypatch):
    store = releases.ReleaseStore(spark, str(tmp_path))
    first = [report("1", _partition="p1"), report("2", _partition="p2"), report("3", _partition="p3", mdr_text=None)]
    assert store.publish(reports_df(spark, first)) == 1
    later = reports_df(spark, [first[0], report("2b", _partition="p2", _src_file="newer"), report("4", _partition="p4")])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(store.record, "write", stop)
        with pytest.raises(RuntimeError):
            store.publish(later)
    for table in releases.RELEASED_TABLES:
        assert ("p4", "4") not in held(store, table)
    assert store.publish(later) == 2
    for table in releases.RELEASED_TABLES:
        assert held(store, table) == [("p1", "1"), ("p2", "2b"), ("p4", "4")]
        assert held(store, table, 1) == [("p1", "1"), ("p2", "2")] + [("p3", "3")] * (table != "event_narrative")
    folders = {r["_partition"]: r.folder for r in store.record.read().collect()}
    before = {r["_partition"]: r.folder for r in store.record.read(1).collect()}
    assert folders["p1"] == before["p1"] and folders["p2"] != before["p2"]
    assert store.publish(later.limit(0)) == 3
    rows = {(r.release, r.table_name): (r.row_count, r.report_count, r.is_current) for r in store.overview().collect()}
    assert len(rows) == 18 and rows[3, "dim_device"] == (0, 0, True) and rows[2, "raw_device_event"] == (3, 3, False)


def test_rows_are_released_where_they_are_read(spark, tmp_path):
    store = releases.ReleaseStore(spark, str(tmp_path))
    store.publish(reports_df(spark, [report(str(i), _partition=f"p{i % 2}") for i in range(30)]).repartition(3))
    for table in (releases.RAW_TABLE, "fact_adverse_event"):
        assert store.read(table).select(F.input_file_name()).distinct().count() == 3
