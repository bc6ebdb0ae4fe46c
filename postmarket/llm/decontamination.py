"""Documents that contain passages of evaluation benchmarks, by greedy string tiling.

Runs of shared words seed matches between a document and a benchmark item; Spark joins both on the hashes of
such runs, so only pairs that share enough of them are compared. Then the longest match is marked first, then the
longest of what is left, never overlapping, so passages that were cut up or reordered still cover the item. The
share of the item's words that is covered decides.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from postmarket.llm.stored import stored

TILE_WORDS = 5
#: Shorter items are too common as plain speech to tell a leak. Those under ``TILE_WORDS`` words must occur in one piece.
SHORTEST_ITEM = 3
COVERAGE = 0.8
#: Bits of the map that sorts out runs of no benchmark before the join: 8 MB, whatever the benchmark's size.
MAP_BITS = 1 << 26
#: A run of words found in very many documents is joined in this many parts.
SEED_PARTS = 16
#: Word hashes that a task remembers.
REMEMBERED_WORDS = 1_000_000
# Scripts written without spaces (Thai to Burmese, Khmer, Japanese and Chinese): each letter counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
TOKEN = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
SEEDS = "struct<words:int,seeds:array<struct<seed:long,places:int>>>"
TILES = "struct<coverage:double,tiles:array<struct<item_word:int,document_word:int,words:int>>>"


class _Words(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        return np.array([self[w] for w in TOKEN.findall(text.lower())], np.uint64)


def _rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``width`` words, modulo 2**64."""
    total = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(total)]
    return total ^ (total >> np.uint64(31))


def greedy_tiles(runs: list[tuple[int, int, int]], item_words: int, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (item word, document word, words), longest first, from maximal ones.

    A match that a longer one overlaps goes on as its free stretches of ``least`` words or more.
    """
    waiting = [(-n, i, j) for i, j, n in runs]
    heapq.heapify(waiting)
    in_item, in_document, tiles = np.zeros(item_words, bool), set(), []
    while waiting and not in_item.all():
        n, i, j = heapq.heappop(waiting)
        taken = in_item[i:i - n].copy()
        for k in range(-n):
            taken[k] = taken[k] or j + k in in_document
        if not taken.any():
            tiles.append((i, j, -n))
            in_item[i:i - n] = True
            in_document.update(range(j, j - n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([1], taken.astype(np.int8), [1]))))
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a >= least:
                heapq.heappush(waiting, (-int(b - a), i + int(a), j + int(a)))
    return tiles


def tiled(document: np.ndarray, item: np.ndarray) -> list[tuple[int, int, int]]:
    """The greedy tiles (item word, document word, words) of two sequences of word hashes."""
    width = min(TILE_WORDS, len(item))
    ours, theirs = _rolling(document, width), _rolling(item, width)
    order = np.argsort(theirs, kind="stable")
    first, after = (np.searchsorted(theirs[order], ours, side) for side in ("left", "right"))
    diagonals = defaultdict(list)
    for at in np.flatnonzero(after > first).tolist():
        for place in order[first[at]:after[at]].tolist():
            diagonals[at - place].append(place)
    runs = []
    for shift, starts in diagonals.items():
        starts = np.array(starts)
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
            i, n = int(run[0]), int(run[-1] - run[0]) + width
            if (document[i + shift:i + shift + n] == item[i:i + n]).all():
                runs.append((i, i + shift, n))
    return greedy_tiles(runs, len(item), width)


def _item_seeds(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    known = _Words()
    for texts in batches:
        rows = []
        for words in map(known.of, texts):
            seeds = _rolling(words, min(TILE_WORDS, len(words))) if len(words) >= SHORTEST_ITEM else words[:0]
            seeds, places = np.unique(seeds, return_counts=True)
            rows.append((len(words), [{"seed": int(s), "places": int(n)} for s, n in zip(seeds.view(np.int64), places)]))
        yield pd.DataFrame(rows, columns=["words", "seeds"])


def _place(seed: Column) -> Column:
    """A seed's bit in the map, counted from 1 as Spark's bitmaps do."""
    return seed.bitwiseAND(F.lit(MAP_BITS - 1)) + 1


def _known_seeds(text: Column, items: DataFrame) -> Column:
    """The distinct runs of a text that may be some item's."""
    places = items.select(F.inline("seeds")).select(_place(F.col("seed")).alias("place"))
    buckets = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bitmap = np.zeros(MAP_BITS // 8, np.uint8)
    for bucket, bits in buckets.toLocalIterator():
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    widths = [r[0] for r in items.select(F.least("words", F.lit(TILE_WORDS))).distinct().collect()]

    @F.pandas_udf("array<long>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Words()
        for texts in batches:
            rows = []
            for words in map(known.of, texts):
                seeds = np.concatenate([words[:0], *(_rolling(words, width) for width in widths)])
                place = (seeds & np.uint64(MAP_BITS - 1)).astype(np.int64)
                rows.append(np.unique(seeds[bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1]).view(np.int64))
            yield pd.Series(rows)

    # Else Spark repeats it for the filter on its result, with Python workers of their own.
    return found.asNondeterministic()(text)


def _tiles(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    known = _Words()
    for texts, items in batches:
        rows = []
        for text, item in zip(texts, items):
            words = known.of(item)
            tiles = tiled(known.of(text), words)
            rows.append((sum(n for *_, n in tiles) / len(words),
                         [{"item_word": i, "document_word": j, "words": n} for i, j, n in sorted(tiles)]))
        yield pd.DataFrame(rows, columns=["coverage", "tiles"])


def _leaks(documents: DataFrame, benchmark: DataFrame, coverage: float) -> DataFrame:
    """(digest, item, coverage, tiles) for every distinct text and benchmark text that it covers, both by their digests."""
    items = stored(benchmark.select(F.md5("text").alias("item"), F.col("text").alias("item_text")).dropna().dropDuplicates(["item"])
                   .withColumn("s", F.pandas_udf(_item_seeds, SEEDS).asNondeterministic()("item_text")).select("item", "item_text", "s.words", "s.seeds")
                   .filter(F.size("seeds") > 0), "benchmark-items")
    suspects = stored(documents.select("text", _known_seeds(F.coalesce("text", F.lit("")), items).alias("seeds"))
                      .filter(F.size("seeds") > 0).withColumn("digest", F.md5("text")).dropDuplicates(["digest"]), "benchmark-suspects")
    part = F.pmod(F.xxhash64("digest"), F.lit(SEED_PARTS)).cast("int")
    here = suspects.select("digest", part.alias("part"), F.explode("seeds").alias("seed"))
    there = (items.select("item", "words", F.inline("seeds"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SEED_PARTS - 1)))))
    # A tile of n words holds n - 4 runs of five words, which is a fifth of n at least.
    needed = coverage * F.col("words") / F.least("words", F.lit(TILE_WORDS))
    pairs = here.join(there, ["seed", "part"]).groupBy("digest", "item", "words").agg(F.sum("places").alias("shared")).filter(F.col("shared") >= needed)
    texts = pairs.select("digest", "item").join(items.select("item", "item_text"), "item").join(suspects.select("digest", "text"), "digest")
    covered = texts.select("digest", "item", F.pandas_udf(_tiles, TILES)("text", "item_text").alias("t")).select("digest", "item", "t.coverage", "t.tiles")
    return stored(covered, "benchmark-tiles").filter(F.col("coverage") >= coverage)


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every document and benchmark item it holds.

    Case and punctuation are ignored. Items of fewer than ``SHORTEST_ITEM`` words never match. Null and empty texts
    hold nothing. A repeated document row repeats its matches; a repeated item counts once. Other columns of
    either table aren't read.
    """
    names = benchmark.select("item_id", F.md5("text").alias("item")).distinct()
    leaks = _leaks(documents, benchmark, coverage).join(names, "item")
    return (documents.select("doc_id", F.md5("text").alias("digest")).join(leaks, "digest")
            .select("doc_id", "item_id", "coverage", "tiles"))


def without_benchmarks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = _leaks(documents, benchmark, coverage).select(F.col("digest").alias("_leak")).distinct()
    return documents.join(leaks, F.md5(documents["text"]) == F.col("_leak"), "left_anti")
