"""Ranked lexical search over bit-sliced Bloom signatures.

An index holds documents in blocks. A document's signature is a Bloom filter of its terms and of
how often they occur at least; a block stores the signatures as slices, one bitmap over its
documents for each bit. The slices of a term, taken together, name every document with the term
and a few without it, so weighted sums of slices are upper bounds of the documents' scores.
Documents whose bound stays below an item's k-th best known score can't rank; all others are
scored exactly from their texts.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Its
weight falls with the number of documents that hold it, and its repeats count less and less, the
more so in long documents. Scores are whole numbers, so that every run ranks alike.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from postmarket.llm.stored import stored
from postmarket.operators.ranking import top_k_per_group

#: A signature tells whether a term occurs at least this often.
LEVELS = (1, 2, 3, 4, 6, 9, 14)
HASHES = 4
#: Bits for each entry of a signature; between this and twice as many are used.
BITS_PER_ENTRY = 12
BLOCK_DOCUMENTS = 1024
#: Bits of all signatures in a block: long documents share a block with fewer others.
BLOCK_BITS = 1 << 22
#: Items bounded together in one pass over a block.
ITEMS_PER_BATCH = 256
#: Batches that a task keeps ready, to bound its memory.
BATCHES_KEPT = 64
#: The best bounds are scored first, this many times as many as are asked for: their scores tell what can be left out.
SCORED_FIRST = 10

_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_MIXERS = np.arange(len(LEVELS), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_TURNS = np.arange(HASHES, dtype=np.uint64)


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(_SPACED).split()


def _places(entries: np.ndarray, bits: int) -> np.ndarray:
    """The signature bits of hashed entries, a row for each; ``bits`` is a power of two."""
    mixed = entries * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed >> np.uint64(20)) | np.uint64(1)
    return (mixed[:, None] + step[:, None] * _TURNS) & np.uint64(bits - 1)


def _hashed(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))


class _Block:
    """Documents whose signatures have the same number of bits, until they are written."""

    def __init__(self, bits: int):
        self.bits, self.room = bits, max(8, min(BLOCK_DOCUMENTS, BLOCK_BITS // bits))
        self.ids, self.texts, self.lengths, self.most, self.entries, self.terms = [], [], [], [], [], Counter()

    def add(self, doc_id, text: int, counts: Counter, often: np.ndarray, entries: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.texts.append(text)
        self.lengths.append(int(often.sum()))
        self.most.append(int(often.max()))
        self.entries.append(_places(entries, self.bits).ravel())
        self.terms.update(counts.keys())

    def row(self) -> dict:
        slices = np.zeros((self.bits, -(-len(self.ids) // 8) * 8), bool)
        for k, places in enumerate(self.entries):
            slices[places, k] = True
        return {"ids": self.ids, "texts": self.texts, "lengths": self.lengths, "most": self.most, "bits": self.bits,
                "slices": np.packbits(slices, axis=1).tobytes(),
                "terms": [t.decode("utf-8", "replace") for t in self.terms], "holding": list(self.terms.values())}


def signature_index(documents: DataFrame) -> DataFrame:
    """One row for each block of documents, written to the shared folder.

    ``ids`` and ``texts`` (a digest of the text) name its documents, ``lengths`` and ``most`` count
    their terms and their most frequent term's repeats, ``slices`` holds the bitmaps, ``terms`` and
    ``holding`` how many of its documents have each term. Texts without terms are left out.
    """
    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("texts", T.ArrayType(T.LongType())),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("most", T.ArrayType(T.LongType())),
        T.StructField("bits", T.LongType()), T.StructField("slices", T.BinaryType()),
        T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("holding", T.ArrayType(T.LongType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, _Block] = {}
        into = None
        for batch in batches:
            into = into or pa.schema([("ids", pa.list_(batch.schema.field("doc_id").type)), ("texts", pa.list_(pa.int64())),
                                      ("lengths", pa.list_(pa.int64())), ("most", pa.list_(pa.int64())), ("bits", pa.int64()),
                                      ("slices", pa.binary()), ("terms", pa.list_(pa.string())), ("holding", pa.list_(pa.int64()))])
            for doc_id, digest, text in zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist(), batch["text"]):
                counts = Counter(text_terms(text.as_py()))
                if not counts:
                    continue
                often = np.fromiter(counts.values(), np.int64, len(counts))
                hashes = _hashed(list(counts))
                entries = np.concatenate([hashes[often >= least] ^ mixer for least, mixer in zip(LEVELS, _MIXERS)])
                bits = 1 << max(8, (len(entries) * BITS_PER_ENTRY - 1).bit_length())
                if bits not in open_blocks:
                    open_blocks[bits] = _Block(bits)
                block = open_blocks[bits]
                block.add(doc_id, digest, counts, often, entries)
                if len(block.ids) == block.room:
                    yield pa.RecordBatch.from_pylist([open_blocks.pop(bits).row()], into)
        for block in open_blocks.values():
            yield pa.RecordBatch.from_pylist([block.row()], into)

    texts = documents.select("doc_id", _digest().alias("digest"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return stored(texts.mapInArrow(build, schema), "signature-index")


def _digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _weighted_items(items: DataFrame, index: DataFrame) -> DataFrame:
    """(item_id, terms, weights) with each term once; ``counted``: documents with terms and all their terms."""
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(plain, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    asked = stored(items.select("item_id", F.explode(F.array_distinct(found)).alias("term")).distinct(), "item-terms")
    held = (index.select(F.explode(F.arrays_zip("terms", "holding")).alias("t")).select(F.col("t.terms").alias("term"), "t.holding")
            .join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holding").alias("df")))
    counted = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)).cast("long").alias("documents"),
                        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)).alias("length")).first()
    rarity = (2.0 * counted["documents"] + 2.0) / (2.0 * F.coalesce("df", F.lit(0)) + 1.0)
    weight = F.floor(1000.0 * F.log(rarity)).cast("long")
    terms = asked.join(held, "term", "left").withColumn("weight", weight)
    grouped = terms.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("t"))
    return grouped.select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
                          F.lit(counted["documents"]).alias("documents"), F.lit(counted["length"]).alias("length"))


def _slowed(lengths: np.ndarray, documents: int, length: int) -> np.ndarray:
    """How much a document's length holds back repeats: 100 at the mean length, 10 at least."""
    return 10 + (90 * lengths * documents) // max(1, length)


def _gain(often: np.ndarray, slowed: np.ndarray) -> np.ndarray:
    """What a term that occurs so often adds for each unit of its weight."""
    return (1_000_000_000 * often) // (1000 * often + 8 * slowed)


class _Questions:
    """A batch of items: their distinct hashed terms, and for each item its weights and its terms' places among them."""

    def __init__(self, items: list[dict]):
        self.ids, self.least = [i["item_id"] for i in items], [i["least"] for i in items]
        self.weights = [np.array(i["weights"], np.float64) for i in items]
        self.terms, places = np.unique(_hashed([t.encode() for i in items for t in i["terms"]]), return_inverse=True)
        self.places = np.split(places, np.cumsum([len(w) for w in self.weights[:-1]]))


def _block_bounds(block: dict, asked: _Questions, documents: int, length: int) -> np.ndarray:
    """Upper bounds of the scores, a row for each item and a column for each document of the block."""
    size, bits = len(block["ids"]), int(block["bits"])
    slices = np.frombuffer(block["slices"], np.uint8).reshape(bits, -1)
    slowed = _slowed(np.asarray(block["lengths"], np.int64), documents, length)
    most = np.asarray(block["most"], np.int64)
    bounds = np.zeros((len(asked.ids), size))
    have, before = None, np.zeros(size, np.int64)
    for i in range(len(LEVELS)):
        rows = np.bitwise_and.reduce(slices[_places(asked.terms ^ _MIXERS[i], bits)], axis=1)
        have = rows if have is None else have & rows
        if not have.any():
            break
        at_most = np.minimum(LEVELS[i + 1] - 1, most) if i + 1 < len(LEVELS) else most
        gain = _gain(at_most, slowed)
        held = np.unpackbits(have, axis=1, count=size)
        more = np.maximum(gain - before, 0)
        for row, weights, places in zip(bounds, asked.weights, asked.places):
            row += weights @ held[places] * more
        before = np.maximum(gain, before)
    return bounds


def _bounded(index: DataFrame, items: DataFrame, best: int | None, id_type: T.DataType) -> DataFrame:
    """(item_id, doc_id, digest, bound) of each block's ``best`` documents for every item, or of all that reach the item's ``least``."""
    least = F.col("least") if best is None else F.lit(1).cast("long")
    groups = max(1, math.ceil(items.count() / ITEMS_PER_BATCH))
    batches = stored(items.withColumn("_batch", F.pmod(F.xxhash64("item_id"), F.lit(groups)))
                     .groupBy("_batch", "documents", "length")
                     .agg(F.collect_list(F.struct("item_id", "terms", "weights", least.alias("least"))).alias("items")), "item-batches")
    schema = T.StructType([items.schema["item_id"], T.StructField("doc_id", id_type),
                           T.StructField("digest", T.LongType()), T.StructField("bound", T.DoubleType())])

    def bound(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {}
        for batch in rows:
            into = pa.schema([("item_id", batch.schema.field("items").type.value_type.field("item_id").type),
                              ("doc_id", batch.schema.field("ids").type.value_type), ("digest", pa.int64()), ("bound", pa.float64())])
            for k in range(batch.num_rows):
                block = {name: batch[name][k].as_py() for name in ("ids", "texts", "lengths", "most", "bits", "slices", "documents", "length")}
                number = batch["_batch"][k].as_py()
                if number not in ready:
                    if len(ready) == BATCHES_KEPT:
                        ready.clear()
                    ready[number] = _Questions(batch["items"][k].as_py())
                asked = ready[number]
                found = []
                for least, row in zip(asked.least, _block_bounds(block, asked, block["documents"], block["length"])):
                    keep = np.flatnonzero(row >= least)
                    if best is not None and len(keep) > best:
                        keep = keep[np.argpartition(-row[keep], best)[:best]]
                    found.append((keep, row[keep]))
                columns = [[item for item, (keep, _) in zip(asked.ids, found) for _ in keep], [block["ids"][d] for keep, _ in found for d in keep],
                           [block["texts"][d] for keep, _ in found for d in keep], np.concatenate([bounds for _, bounds in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, into)], schema=into)

    # Every item meets every block: the stated questions against all documents, whole blocks at a time.
    return index.drop("terms", "holding").crossJoin(batches).mapInArrow(bound, schema)


def _exact_score(text: pd.Series, terms: pd.Series, weights: pd.Series, documents: pd.Series, length: pd.Series) -> pd.Series:
    scores, seen, counts, total = [], None, None, 0
    for words, asked, weight, n, all_terms in zip(text, terms, weights, documents, length):
        if words is not seen:
            found = text_terms(words)
            seen, counts, total = words, Counter(found), len(found)
        often = np.array([counts[t.encode()] for t in asked], np.int64)
        slowed = _slowed(np.array([total]), int(n), int(all_terms))
        scores.append(int((np.asarray(weight, np.int64) * _gain(often, slowed)).sum()))
    return pd.Series(scores, dtype="int64")


# Spark repeats a deterministic function for the filter on its result, with Python workers of their own.
_exact_score_once = F.pandas_udf(_exact_score, T.LongType()).asNondeterministic()


def _ranked(candidates: DataFrame, items: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """The k best of the candidates by exact score, ties by doc_id.

    Documents of one text score alike, so of each text only the k first ids can rank, and it is scored once.
    """
    first = stored(top_k_per_group(candidates, ["item_id", "digest"], k, [F.col("doc_id").asc_nulls_last()], "_place"), "search-candidates")
    wanted = first.filter("_place = 1").select("digest", "doc_id").distinct()
    texts = (documents.select("doc_id", _digest().alias("digest"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).alias("d")
             .join(wanted.alias("w"), (F.col("d.digest") == F.col("w.digest")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")), "left_semi")
             .dropDuplicates(["digest"]))
    pairs = first.select("item_id", "digest").distinct().join(texts.select("digest", "text"), "digest")
    asked = items.select(F.col("item_id").alias("_item"), "terms", "weights", "documents", "length")
    scored = pairs.join(asked, F.col("item_id").eqNullSafe(F.col("_item"))).select(
        F.col("item_id").alias("_item"), F.col("digest").alias("_digest"),
        _exact_score_once("text", "terms", "weights", "documents", "length").alias("score"))
    hits = first.join(scored, F.col("item_id").eqNullSafe(F.col("_item")) & (F.col("digest") == F.col("_digest"))).filter("score > 0")
    return top_k_per_group(hits.select("item_id", "doc_id", "score"), ["item_id"], k, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10, index: DataFrame | None = None) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text), ranked from 1.

    Returns item_id, rank, doc_id and score. Only scores above 0 rank; equal scores rank by doc_id, null
    last. Null texts have no terms. A repeated row is a document of its own. Rows that share an item_id are
    one item with the terms of all of them, each once. Without documents or items nothing is returned.
    ``index`` is what ``signature_index`` made of the same documents; else it is built.
    """
    index = signature_index(documents) if index is None else index
    id_type = documents.schema["doc_id"].dataType
    asked = stored(_weighted_items(items, index), "search-items")
    first = SCORED_FIRST * k
    likely = top_k_per_group(_bounded(index, asked, first, id_type), ["item_id"], first, [F.col("bound").desc(), F.col("digest"), F.col("doc_id")], "_likely")
    known = stored(_ranked(likely.select("item_id", "doc_id", "digest"), asked, documents, k), "search-known")
    # The k-th best score among them: whatever is bounded below it can't be among the k best of all.
    kth = known.filter(F.col("rank") == k).select(F.col("item_id").alias("_item"), F.col("score").alias("least"))
    asked = stored(asked.join(kth, F.col("item_id").eqNullSafe(F.col("_item")), "left").drop("_item")
                   .withColumn("least", F.coalesce("least", F.lit(1).cast("long"))), "search-floors")
    return _ranked(_bounded(index, asked, None, id_type).drop("bound"), asked, documents, k).select("item_id", F.col("rank").cast("int"), "doc_id", "score")
