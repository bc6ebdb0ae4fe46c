"""Operators on document texts, with nulls, empty and long texts, repeated rows and clashing column names."""

import io
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from postmarket.llm import decontamination, html_text, language_id, mixing, simhash, token_files, toxicity
from postmarket.llm.components import connected_components

SCHEMA = ("doc_id long, text string, lang string, fingerprint string, component_id long, score double, tokens long, "
          "copies int, start long, item_id long, node long")


def documents(spark, rows):
    """Documents with other columns named like the operators' results."""
    return spark.createDataFrame([(i, t, None, "x", 7, 0.5, 1, 3, 9, 4, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_documents(spark):
    return documents(spark, [(5, None), (3, ""), (4, " \n "), (9, "one"), (9, "one"), (8, "Ünï cödé ✓ \x1c 漢字"), (1, "word " * 60_000)])


def brute_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_follow_the_definition():
    for text in ("", " \t", "One", "a b", "A b c", "a b c a b c a b c", "É é  x\x0by\u00a0z w", "q " * 70_000 + "end"):
        assert simhash.text_fingerprint(text.encode(), 3) == brute_fingerprint(text, 3)


def test_near_duplicates_on_odd_rows(spark, odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1), (3, 3), (4, 3), (5, 3), (8, 8), (9, 9), (9, 9)]
    assert {r.fingerprint for r in rows if r.doc_id in (3, 4, 5)} == {"0" * 16}
    kept = simhash.one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 8, 9]
    assert simhash.near_duplicates(odd_documents.limit(0)).collect() == []


def test_one_row_of_each_group_stays_without_usable_ids(spark):
    docs = documents(spark, [(None, "a b c"), (None, "a b c"), (None, "d e f"), (7, "g h i"), (7, "G h i"), (7, "j k l"), (None, "j k l")])
    kept = [(r.doc_id, r.text.lower()) for r in simhash.one_per_group(docs).collect()]
    assert sorted(kept, key=str) == [(7, "g h i"), (7, "j k l"), (None, "a b c"), (None, "d e f")]


@pytest.mark.parametrize("crowded", [0, 3, 64])
def test_fingerprint_links_join_what_all_pairs_join(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(crowded)
    values = {int(v) for v in rng.integers(0, 1 << 63, 60)}
    for v in list(values)[:20]:
        for _ in range(4):  # chains that drift away by up to two bits a step
            v ^= 1 << int(rng.integers(64)) | 1 << int(rng.integers(64))
            values.add(v)
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    found = dict(connected_components(simhash.fingerprint_links(prints, 2), "left", "right").collect())
    close = [(a, b) for a in values for b in values if a != b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    label = {v: v for v in values}
    while any(label[a] > label[b] for a, b in close):
        for a, b in close:
            label[a] = min(label[a], label[b])
    assert {v: found.get(v, v) for v in values} == label


def test_thresholds_cover_the_distance():
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for n in (1000, 10 ** 9):
        plan = simhash.plan_probes(n, both, 2)
        parts = 64 - sum(len(part) for part, _ in plan)
        assert sum(t + 1 for _, t in plan) == 3 and parts >= 0
    with pytest.raises(ValueError):
        simhash.fingerprint_links(None, 3)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i * 7919 % 1000, (i + 1) * 7919 % 1000) for i in range(300)]
    star = [(2000, 2001 + i) for i in range(500)]
    links = spark.createDataFrame([*chain, *star, (5000, 5000), (None, 3)], "a long, b long")
    found = dict(connected_components(links, "a", "b").collect())
    assert {found[a] for a, _ in chain} == {min(min(c) for c in chain)}
    assert {found[b] for _, b in star} == {2000} and 5000 not in found


def test_passages_are_found_whole_and_reordered(spark):
    words = [f"w{i}" for i in range(40)]
    passage, noise = " ".join(words), " ".join(f"n{i}" for i in range(300))
    moved = " ".join(words[20:]) + " - " + noise + " " + ", ".join(words[:20]).upper()
    half = " ".join(words[:20])
    docs = documents(spark, [(1, noise + passage), (2, noise + " " + passage + "!"), (3, moved), (4, half), (5, None), (6, half + " " + half)])
    bench = spark.createDataFrame([(10, passage, "x"), (10, passage, "y"), (11, None, "x"), (12, "too short", "x")], "item_id long, text string, doc_id string")
    rows = decontamination.contaminated(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(1, 10), (2, 10), (3, 10)]
    assert [len(r.tiles) for r in sorted(rows)] == [1, 1, 2]
    clean = decontamination.without_benchmarks(docs, bench)
    assert sorted(r.doc_id for r in clean.collect()) == [4, 5, 6] and clean.columns == docs.columns
    assert decontamination.contaminated(docs, bench.limit(0)).collect() == []


def test_passages_in_scripts_without_spaces_and_short_items(spark):
    chinese, thai = "水在零度结冰而在一百度沸腾这是常识", "น้ำเดือดที่หนึ่งร้อยองศา"
    docs = documents(spark, [(1, "前面的话。" + chinese + "，后面的话"), (2, "ก่อน " + thai + " หลัง"), (3, "So: who wrote Hamlet? Nobody knows."), (4, "who wrote the play"),
                             (5, chinese[:6]), (None, chinese), (7, ""), (7, chinese), (7, chinese)])
    bench = spark.createDataFrame([(1, chinese), (2, thai), (3, "Who wrote Hamlet?"), (4, "Who?"), (None, chinese), (5, "")], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (1, None), (2, 2), (3, 3), (None, 1), (None, None), (7, 1), (7, 1), (7, None), (7, None)], key=str)
    assert sorted(r.doc_id for r in decontamination.without_benchmarks(docs, bench).collect()) == [4, 5, 7]
    assert decontamination.contaminated(docs.limit(0), bench).count() == 0


def _plainly_tiled(document: list[str], item: list[str], least: int) -> int:
    """Covered words by looking for the longest free common run again and again."""
    used, covered = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while i + n < len(item) and j + n < len(document) and i + n not in covered and j + n not in used and item[i + n] == document[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return len(covered)
        covered.update(range(i, i + n))
        used.update(range(j, j + n))


def test_leaks_equal_plain_tiling_of_every_pair(spark):
    rng = np.random.default_rng(5)
    items = [[f"w{w}" for w in rng.integers(0, 60, size=24)] for _ in range(6)]
    texts = []
    for n in range(60):
        item = items[n % 6]
        cuts = sorted(rng.integers(0, 24, size=2))
        pieces = [item[:cuts[0]], item[cuts[0]:cuts[1]], item[cuts[1]:]]
        texts.append(sum((pieces[k] + [f"x{k}"] for k in rng.permutation(3)), []))
    found = decontamination.contaminated(documents(spark, [(i, " ".join(t)) for i, t in enumerate(texts)]),
                                         spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    shares = {(d, i): _plainly_tiled(text, item, 5) / 24 for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert {(r.doc_id, r.item_id): r.coverage for r in found.collect()} == {pair: share for pair, share in shares.items() if share >= 0.8}
    assert 5 < sum(share >= 0.8 for share in shares.values()) < 60


def test_passages_are_sought_once_in_each_text(spark, monkeypatch):
    written = {}
    store = decontamination.stored

    def watched(df, name):
        written[name] = df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        return store(df, name)

    monkeypatch.setattr(decontamination, "stored", watched)
    passage = "one two three four five six seven"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert decontamination.without_benchmarks(documents(spark, [(1, passage), (2, "eight")]), bench).count() == 1
    assert written == {"benchmark-items": 1, "benchmark-suspects": 1, "benchmark-tiles": 1}


def test_greedy_tiles_never_overlap():
    tiles = decontamination.greedy_tiles([(0, 100, 10), (5, 205, 12), (0, 300, 6)], 20, 5)
    assert sorted(tiles) == [(0, 100, 5), (5, 205, 12)]


def test_languages(spark, odd_documents):
    texts = {"en": "the cat sat on the mat with another thing", "de": "der Hund und die Katze schlafen auf der Straße"}
    labelled = spark.createDataFrame([(t, lang) for lang, t in texts.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    profiles = language_id.train_profiles(labelled)
    assert profiles.languages == ("de", "en")
    found = language_id.predicted_language(F.col("text"), profiles)
    docs = documents(spark, [(1, "the mat and the cat"), (2, "die Katze und der Hund"), (3, None), (4, "123 !?"), (5, "")])
    assert {r.doc_id: r.l.lang for r in docs.select("doc_id", found.alias("l")).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r.s.score <= 1 for r in odd_documents.select(found.alias("s")).collect())
    none = language_id.predicted_language(F.col("text"), language_id.train_profiles(labelled.limit(0)))
    assert {r[0].lang for r in docs.select(none).collect()} == {"und"}


def test_gram_counts_do_not_depend_on_slices(monkeypatch):
    letters = language_id._letters()
    text = "aé b. " * 40
    whole = dict(zip(*language_id.gram_counts(text, letters)))
    monkeypatch.setattr(language_id, "SLICE", 60)
    assert dict(zip(*language_id.gram_counts(text, letters))) == whole


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = language_id.predicted_language(F.col("text"), language_id.train_profiles(docs.filter(~held_out)))
    right = docs.filter(held_out & F.col("lang").isNotNull()).select((found["lang"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.95


def test_toxicity_ranks_unseen_texts(spark):
    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 7))) for _ in range(400)]
    insults = ["zumblewort", "krazzlefink", "vorpignard"]  # made up for the test
    rows = []
    for i in range(900):
        words = list(rng.choice(plain, 40))
        if i % 3 == 0:
            words[5], words[20] = rng.choice(insults, 2)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = documents(spark, [r[:2] for r in rows])
    labels = spark.createDataFrame([(i, t, 1) for i, _, t in rows[:600]] + [(5000, 1, 1), (1, None, 1)], "doc_id long, toxic int, quality int")
    score = toxicity.toxicity_score(F.col("text"), toxicity.train_toxicity(docs, labels))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", score.alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, _, t in rows[600:]]) > 0.95
    blank = documents(spark, [(1, None), (2, ""), (3, "zumblewort " * 200_000)]).select("doc_id", score.alias("s"))
    found = {r.doc_id: r.s for r in blank.collect()}
    assert found[1] == found[2] < 0.5 < found[3] <= 1


def test_toxicity_without_labels(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity.toxicity_score(F.col("text"), toxicity.train_toxicity(odd_documents, labels))
    assert all(0 <= r[0] < 0.5 for r in odd_documents.select(score).collect())


def test_mixing_meets_targets(spark):
    rng = np.random.default_rng(1)
    alphabets = {"a": "abcde ", "b": "fghij ", "c": "#$%&! "}
    rows = [(i, "".join(rng.choice(list(alphabets["aaaabbc"[i % 7]]), 200))) for i in range(700)] + [(900, None), (901, "")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, "aaaabbc"[i % 7]) for i in range(300)] + [(1, None)], "doc_id long, domain string")
    model = mixing.train_domains(docs, labels)
    free = mixing.mix(docs, model, {"a": 2, "b": 2, "c": 1})
    assert np.allclose(np.array(free.expected) / sum(free.targets), [0.4, 0.4, 0.2], atol=0.01)
    assert free.rates().agg(F.min("rate")).first()[0] >= 0
    kept = mixing.mix(docs, model, {"a": 2, "b": 2, "c": 1}, floor=1.0)
    out = kept.apply(docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} == {i for i, _ in rows}
    copies = {r.doc_id: r.copies for r in kept.rates().collect()}
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == copies


def test_mixing_without_rows_or_labels(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, domain string")
    model = mixing.train_domains(odd_documents, labels)
    assert mixing.mix(odd_documents, model, {"a": 1}, floor=1.0).apply(odd_documents).count() == odd_documents.count()
    assert mixing.mix(odd_documents.limit(0), model, {"a": 1}).rates().collect() == []


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, odd_documents, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    written = token_files.write_token_files(odd_documents, tokenizer_file, 2)
    rows = sorted(written.documents().collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 3, 4, 5, 8, 9, 9]
    start, texts = 0, {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for row in rows:
        ids = np.array(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write_token_files(odd_documents.limit(0), tokenizer_file, 2).documents().collect() == []


def test_words_encode_as_the_whole_text_does(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 5)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["It's  we'll", "a\u0301 e \u0301x", "don' t\x1cx\u2028y\u00a0z", "ΣΑΣ ΟΔΟΣ ß", "\ufeff1234 5%$#\r\n\x0bq", "👩‍👩‍👧 漢字かな", "<|endoftext|> x",
             "DON'T9½x <|a É'S--ǅ=\u0338 İ a\x1cb x²٣ ﬁ'll"]
    with open(tokenizer_file, encoding="utf-8") as source:
        encoder = token_files.WordEncoder(source.read(), 2)
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_reading_single_documents_and_damage():
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink)
    for i in range(5):
        writer.add(i * 10, np.arange(i + 1, dtype="<u4").tobytes())
    writer.finish()
    assert [(i, ids.tolist()) for i, ids in token_files.read_tokens(sink, [30, 0, 7])] == [(0, [0]), (30, [0, 1, 2, 3])]
    damaged = bytearray(sink.getvalue())
    damaged[8] ^= 0xFF  # deliberately broken for the test
    with pytest.raises(Exception):
        list(token_files.read_tokens(io.BytesIO(bytes(damaged)), [0]))
    with pytest.raises(ValueError):
        list(token_files.read_tokens(io.BytesIO(b"not a token file")))


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a < b<p>c", "a < b c"),
    ("<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><li><a href=/>Home</a></nav>"
     "<article><h1>Head</h1><p>One<b>two</b>&nbsp; three<br>four</p><p>Of.</p><form>Mail me</form><p>End.</p>"
     "<section class='comments'><article><p>I disagree</p></article></section></article><aside>Other news</aside><footer>(c)</footer>",
     "Head Onetwo three four Of. End."),
    ("<div class='top-menu'><ul><li>A</li><li>B</li></ul></div><div id=content><h2>Title</h2><p>" + "Some long text. " * 10 + "</p><p>Short.</p></div>"
     "<div class=\"cookie-notice\">We use cookies to make this page work much better for all of our many readers today.</div><!-- <p>no</p> -->",
     "Title " + "Some long text. " * 10 + "Short."),
    ("<nav>Menu<article><p>Never closed</p></article>", "Never closed"),
    ("<footer>only a footer", ""),
    ("<article><h1><a href=/t>Title</a></h1><p>Text.</p><ul><li><a href=/1>Source</a></li></ul></article><p>Not this.</p>", "Title Text. Source"),
    ("<ul><li><a href=/>Home</a></ul><h1><a href=/t>Title</a></h1><p>" + "Some long text. " * 10 + "<p><a href=/1>Linked.</a><p>Short.<p><a href=/2>Linked too.</a>"
     "<p><a href=/3>And this.</a><p>Brief.<p>" + "More long text. " * 10 + "<p>End.<ul><li><a href=/x>Next</a></ul>",
     "Title " + "Some long text. " * 10 + "Linked. Short. Linked too. And this. Brief. " + "More long text. " * 10 + "End."),
    ("<div class='content has-sidebar'><article><p>Story.</p><div class=share>Send</div></article><div class=sidebar>Other</div></div>", "Story."),
    ("<div class=no-sidebar><p>" + "Some long text. " * 10 + "</p><div class=sidebar>Other</div></div>", ("Some long text. " * 10).strip()),
    ("<main><article class='post category-search'><p>One.</p></article><article class=post><p>Two, longer.</p></article>"
     "<div id=comments class=comments-area><article class=comment-body><p>" + "I disagree. " * 20 + "</p></article></div></main>", "One. Two, longer."),
    ("<main><h1>Title</h1><article class='post comments-open'><p>Story.</p></article></main>", "Title Story."),
    ("<html><head><meta charset=utf-8><title>T</title><body><p>No end of head.</p>", "No end of head."),
    ("<head><title>T<body><p>No end of title.", "No end of title."), ("<title>T<p>No head.", "No head."),
    ("<article><p class=notice>We moved.<p>First.<ul><li class=share>Send<li>Second.</ul><table><tr><td class=ad>Buy<td>Third.</table></article>",
     "First. Second. Third."),
    ("<article><p>" + "Short tale. " * 8 + "</p></article><div class='post-comments'>" + "<p>I disagree. " * 60 + "</div>", ("Short tale. " * 8).strip()),
    ("<h1>T</h1><p>" + "Short tale. " * 8 + "</p><section class=user-comments>" + "<p>I disagree. " * 60 + "</section>", "T " + ("Short tale. " * 8).strip()),
    ("<article><p>Story.</p><ol class=commentlist><li>" + "I disagree. " * 60 + "</ol></article>", "Story."),
    ("<div class='post no-comments'><p>" + "Some long text. " * 10 + "</div>", ("Some long text. " * 10).strip()),
    ("<article><p title=O'Neil>Said O'Neil.</p><p data-x='a>b'>Then.</p></article>", "Said O'Neil. Then."),
    ("<article><div><video src=v>No player.</div><p>Story.</p><span class=ad>Buy <span>it</span> now</span> End.</article>", "Story. End."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_extracted_text_column(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x</p>" * 30_000)], "page_id long, html string")
    rows = dict(pages.select("page_id", html_text.extracted_text(F.col("html"))).collect())
    assert rows[1] == "" and len(rows[2]) == 59_999
