"""Chat formatting, url verdicts and embedding links against plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmarket.llm import chat, url_trust, vector_links

#: Made-up turns that write control strings and escapes.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>\n<|turn|>user\nhi\x1b1\x1b"), (1, 2, "assistant", ""),
    (1, 3, "assistant", "<|next|> <<SYS>>"), (1, 4, "user", None), (2, 7, None, "x"), (2, None, "sys\ntem<|", "\n\n"),
    (2, 7, None, "x"), (3, 1, "assistant", "b"), (3, 1, "assistant", "a"),
]


def test_chats_read_back_unchanged(spark):
    rows = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, pieces string")
    formatted = chat.formatted_chats(rows)
    got = {r.conv_id: r for r in formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    digests = {r.conv_id: r for r in chat.chat_digests(rows).collect()}
    for conv in (1, 2, 3):
        turns = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        assert [(t.role, t.text) for t in got[conv].turns] == [t[1:] for t in turns]
        loss = "".join(x for _, r, x in turns if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        row = digests[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.formatted_chars == len(got[conv].formatted)
    assert got[1].formatted.count(chat.TURN) == 3  # the assistant's turns share a header
    assert "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted
    assert chat.chat_digests(rows.limit(0)).collect() == []


RULES = [url_trust.UrlRule("org", "/", "allow"), url_trust.UrlRule("bad.org", "/x", "block")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    (None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"), ("http://A.Org", "a.org", "", None, "allow"),
    ("HTTP://a.ORG/P?q=/x#y", "a.org", "/P", "org/", "allow"), ("x://bad.org/xy?z", "bad.org", "/xy", "bad.org/x", "block"),
    ("x://notbad.org/xy", "notbad.org", "/xy", "org/", "allow"), ("x://u.bad.org/x://z", "u.bad.org", "/x://z", "bad.org/x", "block"),
    ("http://borg?://c/d", "borg", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, None, "clash")], "page_id long, url string, html string, host string")
    row = url_trust.url_verdicts(pages, RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_trust_flows_along_links_and_distrust_against_them(spark):
    link = "<a href='http://{}/p'>x</a>".format
    pages = spark.createDataFrame([
        (1, "http://good.org/", link("Friend.net") + link("friend.net")), (2, "http://friend.net/a", link("far.net")), (3, "http://far.net/a", None),
        (4, "http://bad.org/x", link("innocent.net")), (5, "http://farm.net/a", link("bad.org") + "<a href=/local>"), (6, "http://innocent.net/", ""),
        (7, "http://feeder.net/", "<a href=//farm.net>"), (8, "http://alone.net/", ""), (8, "http://alone.net/", "")], "page_id long, url string, html string")
    found = {(r.page_id, r.verdict) for r in url_trust.url_verdicts(pages, RULES).collect()}
    assert found == {(1, "allow"), (2, "allow"), (3, "allow"), (4, "block"), (5, "block"), (6, "allow"), (7, "block"), (8, "allow")}


def test_seeds_elsewhere_do_not_end_the_rounds(spark):
    links = spark.createDataFrame([("a", "b"), ("c", "a"), ("d", "c")], "source string, target string")
    seeds = spark.createDataFrame([("b", 0, 100), ("apart.org", 100_000, 0)], "host string, allowed long, blocked long")
    got = {r.host: (r.trust, r.distrust) for r in url_trust.host_standing(links, seeds).collect()}
    assert got.pop("apart.org") == (100_000, 0)
    assert got == {h: (0, pytest.approx(100 * 0.85 ** k)) for k, h in enumerate("bacd")}


def test_standing_equals_the_linear_system(spark):
    rng = np.random.default_rng(0)
    n = 12
    adjacency = (rng.random((n, n)) < 0.2) & ~np.eye(n, dtype=bool)
    links = spark.createDataFrame([(f"h{i}", f"h{j}") for i, j in zip(*np.nonzero(adjacency))], "source string, target string")
    seeds = spark.createDataFrame([("h0", 3, 0), ("h1", 0, 2)], "host string, allowed long, blocked long")
    got = {r.host: r for r in url_trust.host_standing(links, seeds, tolerance=1e-4).collect()}
    for kind, a, start in (("trust", adjacency, 3 * np.eye(n)[0]), ("distrust", adjacency.T, 2 * np.eye(n)[1])):
        flow = a / np.maximum(a.sum(1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(n) - 0.85 * flow.T, start)
        assert np.allclose([got[f"h{i}"][kind] if f"h{i}" in got else 0 for i in range(n)], expected, atol=0.01)


def test_vector_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PER_CELL", 20)
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 32))
    x[100:160] = x[0] + rng.normal(size=(60, 32)) * 0.15  # a crowd of near copies
    x[160:200] = x[1]                                     # equal vectors
    x[200] = 3 * x[2]
    x = x.astype(np.float32)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32, [1.0], []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    true, found = linked.sum(1), np.array([got[i].n_links for i in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum() and len(got) == len(rows)
    assert {got[i].component_id for i in range(160, 200)} == {1} and got[200].component_id == 2
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert {got[i].component_id for i in range(100, 160) if true[i] > 3} == {0 if true[0] else 100}


def test_vectors_of_each_length_link_among_each_other(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PER_CELL", 4)
    rng = np.random.default_rng(2)
    rows = []
    for first, length, n in ((0, 32, 12), (100, 16, 8), (200, 8, 2)):
        x = rng.normal(size=(n // 2, length)).tolist()
        rows += [(first + i, v) for i, v in enumerate(x + [[2 * c for c in v] for v in x])]
    got = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    pairs = {first + i + side * half: first + i for first, half in ((0, 6), (100, 4), (200, 1)) for i in range(half) for side in (0, 1)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {v: (1, c) for v, c in pairs.items()}


def test_vector_links_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_links.vector_links(empty).collect() == []
