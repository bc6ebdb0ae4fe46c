"""Archive-line validation against a brute-force Python check, and landing by whole file."""

import json

import pytest
from pyspark.sql import functions as F

from postmarket.jobs import loading
from postmarket.schemas import STAGED_RECORDS
from postmarket.sources.archives import read_archives
from postmarket.sources.manifest import partition_id
from postmarket.sources.tables import read_table


class _Repeated(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated("repeated key")
    return dict(pairs)


def expected_line(body):
    """(valid, key) for a non-blank line, or None for a blank one."""
    if body is None or not body.strip():
        return None
    try:
        value = json.loads(body, object_pairs_hook=_no_repeats)
    except ValueError:
        return (False, None)
    if not isinstance(value, dict):
        return (False, None)
    key = value.get("mdr_report_key")
    return (True, key if isinstance(key, str) else None)


# Made-up archive lines covering the dirty shapes a fetched file can hold.
EDGE_LINES = [
    '{"mdr_report_key":"1","event_type":"Death"}', "{}", "null", "[]", '"text"', "", "   ", "\t",
    '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', '{"a":[{"c":1,"c":2}]}', '{"a":1} x', '{"a":1}{"b":2}',
    '{"mdr_report_key":"2"', '  {"mdr_report_key":"3"}  ', '{"mdr_report_key":123}',
    '{"mdr_report_key":null}', '{"s":"brace } and \\" quote {"}', '{"s":"x"} // note',
    '{"deep":{"a":{"b":{"c":{"d":[1,[2,[3]]]}}}}}', '{"mdr_report_key":"4","text":"caf\\u00e9 \\n"}',
    "\u00a0\u00a0", "\u2028", '\u00a0{"a":1}', '\t\r\n{"a":1}', '{"a":1}\x0c', '{"a":1}\t\n',
    '{"x":' + "[" * 20 + "1" + "]" * 20 + "}", '{"x":' + "[" * 20 + "1" + "]" * 20 + "} []",
    '{"x":' + "[" * 20 + "1" + "]" * 19 + "}",
]


def _check(rows):
    for r in rows:
        exp = expected_line(r["body"])
        got = r["got"]
        if exp is None:
            assert got is None, r["body"]
        else:
            assert got == exp, (r["body"], got, exp)


def _compare(spark, staged):
    got = {(r["src_file"], r["line_no"]): (r["valid"], r["mdr_report_key"])
           for r in read_archives(staged).collect()}
    rows = [{"body": r["body"], "got": got.get((r["src_file"], r["line_no"]))} for r in staged.collect()]
    _check(rows)


def test_edge_lines(spark):
    staged = spark.createDataFrame([("f", "m", i + 1, b, None) for i, b in enumerate(EDGE_LINES)], STAGED_RECORDS)
    _compare(spark, staged)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fetched_lines(spark, request, which):
    _compare(spark, read_table(spark, request.getfixturevalue(which), "staged_records"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_land_raw_lands_whole_files_only(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    staged = read_table(spark, tables_dir, "staged_records").collect()
    per_file = {}
    for r in staged:
        exp = expected_line(r["body"])
        if exp is not None:
            per_file.setdefault(r["src_file"], []).append((r["line_no"], exp))
    landing = {f for f, lines in per_file.items() if all(v for _, (v, _k) in lines)}
    expected = {(f, n, k) for f in landing for n, (_v, k) in per_file[f]}
    got = {(r["_src_file"], r["line_no"], r["mdr_report_key"]) for r in loading.land_raw(spark, tables_dir).collect()}
    assert got == expected
    ledger = {r["partition"]: r for r in loading.upsert_ledger(spark, tables_dir).collect()}
    files = spark.createDataFrame([(f,) for f in per_file], "f string")
    ids = {r[0]: r[1] for r in files.select("f", partition_id(F.col("f"))).collect()}
    for f, lines in per_file.items():
        row = ledger[ids[f]]
        if f in landing:
            assert row["status"] == "LOADED" and row["loaded_records"] == len(lines)
        else:
            assert row["status"] == "FAILED" and row["loaded_records"] == 0
