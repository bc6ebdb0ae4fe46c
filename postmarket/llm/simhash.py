"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are matched by a generalised pigeonhole: the 64 bits are dealt into parts,
correlated bits together, and each part gets its own bit threshold so that two fingerprints
within the allowed distance must agree within the threshold of some part. A dynamic
program picks the thresholds with the fewest expected candidates from bit statistics of
all fingerprints. Candidates share a (possibly altered) part value and are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from postmarket.llm.components import connected_components
from postmarket.llm.stored import stored

BITS = 64
#: Buckets with more fingerprints than this are linked through shared neighbours instead of pair by pair.
CROWDED = 64


def text_fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The SimHash of UTF-8 text: a bit is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased and words are split at ASCII white space. Repeated shingles count
    each time. A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(words_per_shingle, len(words)) - 1:].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), 1 << 16):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[at:at + (1 << 16)], last[at:at + (1 << 16)])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """``text_fingerprint`` of a string column as a signed long; null text counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        out = np.fromiter((text_fingerprint(t, words_per_shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(out.view(np.int64))

    return hashed(F.coalesce(text, F.lit("")).cast("binary"))


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have both bit i and bit j set."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["print"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little").astype(np.float64)
            both += bits.T @ bits
            n += len(bits)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n).astype(np.int64)})

    sums = np.zeros(BITS * BITS + 1)
    for row in prints.select("print").mapInPandas(partial, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        sums[row[0]] = row[1]
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def _parts(both: np.ndarray, n: int, count: int) -> list[list[int]]:
    """The bits in ``count`` parts of nearly equal size, each grown by its most correlated bit."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for k in range(count):
        part = [free.pop(0)]
        while len(part) < (BITS - sum(map(len, parts))) // (count - k):
            best = max(free, key=lambda b: (tied[b, part].sum(), -b))
            free.remove(best)
            part.append(best)
        parts.append(sorted(part))
    return parts


def plan_probes(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold, at the lowest expected cost.

    The thresholds of m parts add up to max_bits - m + 1; a part at -1 isn't probed. The
    cost of a threshold is its expected number of candidate pairs plus the probes it needs.
    """
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    plans = []
    for count in range(1, max_bits + 3):
        parts = _parts(both, n, count)
        costs = []
        for part in parts:
            chance = np.zeros(max_bits + 2)
            chance[0] = 1.0
            for b in part:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            costs.append([0.0] + [n * n / 2 * chance[:t + 1].sum() + n * sum(comb(len(part), i) for i in range(t + 1))
                                  for t in range(max_bits + 1)])
        best = {0: (0.0, [])}  # by the sum of thresholds so far, each shifted by one to start at 0
        for cost in costs:
            best = {total: min((best[total - t][0] + cost[t], best[total - t][1] + [t - 1])
                               for t in range(max_bits + 2) if total - t in best)
                    for total in range(max_bits + 2)}
        plans.append((best[max_bits + 1][0], [(part, t) for part, t in zip(parts, best[max_bits + 1][1]) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that alter up to ``most`` of the bits, as signed longs; the first alters none."""
    return [_signed(sum(1 << b for b in chosen)) for k in range(most + 1) for chosen in combinations(bits, k)]


def _altered(col: str, masks: list[int]) -> Column:
    return F.explode(F.array(*(F.col(col).bitwiseXOR(F.lit(m).cast("long")) for m in masks)))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(left, right) links whose components are those of all pairs within ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint in column ``print``. Buckets of up to
    ``CROWDED`` fingerprints are compared pair by pair. In larger ones every fingerprint
    writes the values half the distance away: two fingerprints share such a value exactly
    if they are within the distance, so linking each to the smallest that shares it loses
    no component and costs a fixed number of rows each. That needs an even distance.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    n, both = _bit_statistics(prints)
    found = [prints.select(F.col("print").alias("left"), F.col("print").alias("right")).limit(0)]
    crowded_prints = []
    for part, threshold in plan_probes(n, both, max_bits):
        key = F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in part))).cast("long"))
        index = prints.select(key.alias("key"), F.col("print").alias("right"))
        probes = prints.select(key.alias("own"), F.col("print").alias("left"))
        probes = probes.select(_altered("own", _flips(part, threshold)).alias("key"), "left")
        crowded = index.groupBy("key").count().filter(F.col("count") > CROWDED).select("key")
        near = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits
        found.append(probes.join(index.join(crowded, "key", "left_anti"), "key")
                     .filter(F.col("left") < F.col("right")).filter(near).select("left", "right"))
        crowded_prints += [index.join(crowded, "key", "left_semi").select(F.col("right").alias("print")),
                           probes.join(crowded, "key", "left_semi").select(F.col("left").alias("print"))]
    dense = crowded_prints[0]
    for more in crowded_prints[1:]:
        dense = dense.union(more)
    shared = stored(dense.distinct().select(_altered("print", _flips(list(range(BITS)), max_bits // 2)).alias("key"), "print"),
                    "simhash-neighbours")
    least = shared.groupBy("key").agg(F.min("print").alias("left"), F.count("*").alias("n")).filter("n > 1")
    found.append(shared.join(stored(least, "simhash-least"), "key").filter(F.col("left") < F.col("print"))
                 .select("left", F.col("print").alias("right")))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.distinct()


def _fingerprint_components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct``, one row per fingerprint in column ``print``, with the ``component`` of each."""
    labels = connected_components(fingerprint_links(distinct.select("print"), max_bits), "left", "right")
    return distinct.join(labels, distinct["print"] == labels["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id reachable over links between fingerprints at most
    ``max_bits`` apart, the document itself included. Equal fingerprints are linked, empty
    and null texts among each other too. Columns besides doc_id and text aren't read. A
    repeated row gives a repeated result; a null doc_id never names a component.
    """
    hashed = stored(documents.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("print")),
                    "simhash-prints")
    distinct = stored(hashed.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    named = _fingerprint_components(distinct, max_bits)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(named.join(smallest, "component").select("print", "component_id"), "simhash-classes")
    return hashed.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: one row of each group stays, with all its columns.

    That is the one with the smallest doc_id, null ones last. A digest of the row decides between equal
    doc_ids, so the choice doesn't depend on the order of the rows.
    """
    rows = stored(documents.select(
        F.struct("*").alias("document"), fingerprint(F.col("text"), words_per_shingle).alias("print"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("digest"), F.monotonically_increasing_id().alias("row")), "simhash-rows")
    doc_id = F.col("document.doc_id")
    rank = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "digest", "row")
    distinct = stored(rows.groupBy("print").agg(F.min(rank).alias("first")), "simhash-distinct")
    kept = _fingerprint_components(distinct, max_bits).groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    dropped = stored(rows.select("row").join(kept, "row", "left_anti"), "simhash-dropped")
    return rows.join(dropped, "row", "left_anti").select("document.*")
