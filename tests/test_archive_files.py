"""Zip archives: split as a stream, loaded whole or not at all."""

import io
import json
import zipfile

import pytest

from postmarket.plans.archive_load import load_archives
from postmarket.sources import archive_files

BASE = "https://example.invalid/"


def results(text):
    found = []
    try:
        for report in archive_files.outer_results(io.BytesIO(text.encode())):
            found.append(report)
    except archive_files.Damaged:
        found.append(None)
    return found


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
@pytest.mark.parametrize("text, expected", [
    ('{"results":[]}', []),
    (' {"meta": {"results": [{"x": 1}]}, "results" : [ {"a": "]}é\\" "} ,\n{"b": [1, {"c": 2}]}] , "n": 12 } \n', ['{"a": "]}é\\" "}', '{"b": [1, {"c": 2}]}']),
    ('{"results":[{"a":1},{"a":1,"a":2}]}', ['{"a":1}', None]),
    ('{"results":[{"a":1}', ['{"a":1}', None]),
    ('{"results":[{"a":1},]}', ['{"a":1}', None]),
    ('{"results":[{"a":1}]', ['{"a":1}', None]),
    ('{"results":[{"a":1}]} x', ['{"a":1}', None]),
    ('{"results":[null]}', [None]),
    ('{"results":[{"a":NaN}]}', [None]),
    ('{"results":[],"results":[]}', [None]),
    ('{"results":{}}', [None]),
    ('{"other":[]}', [None]),
    ("[]", [None]),
    ("", [None]),
])
def test_outer_results_are_split_wherever_the_text_is_cut(monkeypatch, chunk, text, expected):
    monkeypatch.setattr(archive_files, "CHUNK_BYTES", chunk)
    assert results(text) == expected


def test_memory_follows_the_largest_report(monkeypatch):
    monkeypatch.setattr(archive_files, "CHUNK_BYTES", 1000)

    class Endless:
        """More reports than could ever be held."""
        started, most = False, 0

        def read(self, size):
            self.most = max(self.most, size)
            if self.started:
                return b'{"a":"xxxxxxxx"},' * 50
            self.started = True
            return b'{"results":['

    source = Endless()
    reports = archive_files.outer_results(source)
    for _ in range(20_000):
        assert next(reports) == '{"a":"xxxxxxxx"}'
    assert source.most <= 2000


def zipped(path, members):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)


def test_a_damaged_archive_fails_alone(spark, tmp_path):
    folder, store, failures = tmp_path / "archives", str(tmp_path / "store"), str(tmp_path / "failures")

    def name(quarter):
        return folder / quarter / "device-event-0001-of-0001.json.zip"

    def document(*keys):
        return json.dumps({"meta": {"results": [{}]}, "results": [{"mdr_report_key": k, "event_type": "Injury"} for k in keys]})

    zipped(name("2024q1"), {"notes.txt": "no reports", "a.json": document("1", "2", "2", None), "b.json": document("9")})
    zipped(name("2024q2"), {"a.json": document("3")[:-1]})
    zipped(name("2024q3"), {"a.json": document()})
    zipped(name("2024q4"), {"notes.txt": ""})
    zipped(name("2025q1"), {"a.json": document("4", "5")})
    whole = name("2025q1").read_bytes()
    name("2025q1").write_bytes(whole[:60] + bytes(8) + whole[68:])
    zipped(name("2025q2"), {"a.json": document("6")})
    name("2025q2").write_bytes(name("2025q2").read_bytes()[:-30])

    outcomes = {r.file: r for r in load_archives(spark, str(folder), store, failures, base_url=BASE).collect()}
    assert {f.removeprefix(BASE)[:6]: (r.partition, r.status, r.loaded_records, r.report_keys) for f, r in outcomes.items()} == {
        "2024q1": ("2024q1-0001", "LOADED", 4, 2), "2024q2": ("2024q2-0001", "FAILED", 0, 0), "2024q3": ("2024q3-0001", "LOADED", 0, 0),
        "2024q4": ("2024q4-0001", "FAILED", 0, 0), "2025q1": ("2025q1-0001", "FAILED", 0, 0), "2025q2": ("2025q2-0001", "FAILED", 0, 0)}
    rows = spark.read.parquet(store)
    assert sorted((r["_partition"], r.mdr_report_key, r.event_type) for r in rows.where("mdr_report_key is not null").collect()) == [
        ("2024q1-0001", "1", "Injury"), ("2024q1-0001", "2", "Injury"), ("2024q1-0001", "2", "Injury")]
    assert rows.count() == 4
    reasons = {r.partition: r.reason for r in spark.read.parquet(failures).collect()}
    assert set(reasons) == {"2024q2-0001", "2024q4-0001", "2025q1-0001", "2025q2-0001"} and all(reasons.values())
