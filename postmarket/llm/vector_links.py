"""Near-duplicate embeddings through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of codes is a cell of the
product grid. A vector is stored in its nearest cell and looks for neighbours in the cells
next nearest, in the order of how far it would have to move to get there, until the
distance that holds the target share of true neighbours. What it meets there is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from postmarket.llm.components import connected_components
from postmarket.llm.stored import stored

#: Vectors that a cell holds on average, and the most that are compared in one block.
PER_CELL, BLOCK = 512, 2048


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the squared distance up to which cells are visited."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def efforts(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each half, the squared distance each vector would move to reach the region of each code."""
        out = []
        for book, half in zip(self.books, np.split(unit, [unit.shape[1] // 2], axis=1)):
            away = ((half ** 2).sum(1)[:, None] - 2 * half @ book.T + (book ** 2).sum(1)).clip(0)
            own = away.argmin(axis=1)
            apart = np.sqrt(((book[own][:, None] - book[None]) ** 2).sum(2)).clip(1e-12)
            out.append(((away - away.min(axis=1, keepdims=True)) / (2 * apart)) ** 2)
        return out[0], out[1]

    def cells(self, unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The home cell of each vector, and all cells that it visits."""
        first, second = self.efforts(unit)
        codes = second.shape[1]
        home = first.argmin(axis=1) * codes + second.argmin(axis=1)
        visits = []
        for a, b in zip(first, second):
            i, j = np.flatnonzero(a <= self.reach), np.flatnonzero(b <= self.reach)
            near = a[i][:, None] + b[j] <= self.reach
            visits.append((i[:, None] * codes + j)[near])
        return home, visits


def _codebook(x: np.ndarray, codes: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    book = x[rng.choice(len(x), min(codes, len(x)), replace=False)]
    for _ in range(rounds):
        near = ((book ** 2).sum(1) - 2 * x @ book.T).argmin(axis=1)
        sizes = np.bincount(near, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, near, x)
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


def build_index(sample: np.ndarray, vectors: int, least_cosine: float, recall: float) -> MultiIndex:
    """Codebooks from unit vectors, sized for ``vectors`` rows, and the reach for the target recall.

    The reach comes from neighbours at the least cosine, in random directions off the sample.
    """
    rng = np.random.default_rng(7)
    codes = int(np.clip(np.ceil(np.sqrt(vectors / PER_CELL)), 1, 256))
    index = MultiIndex(tuple(_codebook(half, codes, rng) for half in np.split(sample, [sample.shape[1] // 2], axis=1)), 0.0)
    start = sample[rng.choice(len(sample), min(4000, len(sample)), replace=False)]
    off = rng.normal(size=start.shape)
    off -= (off * start).sum(1, keepdims=True) * start
    off /= np.linalg.norm(off, axis=1, keepdims=True).clip(1e-12)
    home, _ = index.cells(least_cosine * start + np.sqrt(1 - least_cosine ** 2) * off)
    first, second = index.efforts(start)
    rows, width = np.arange(len(start)), second.shape[1]
    needed = first[rows, home // width] + second[rows, home % width]
    return MultiIndex(index.books, float(np.quantile(needed, recall)))


def _star(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """One pair (first, other) for every node of each connected group in a block of links."""
    pairs, rows_left, cols_left = [], linked.any(axis=1), linked.any(axis=0)
    while rows_left.any():
        seed = int(rows_left.argmax())
        rows_left[seed] = False
        rows = np.array([seed])
        while len(rows):
            cols = np.flatnonzero(linked[rows].any(axis=0) & cols_left)
            cols_left[cols] = False
            rows = np.flatnonzero(linked[:, cols].any(axis=1) & rows_left)
            rows_left[rows] = False
            pairs += [(left[seed], node) for node in (*right[cols], *left[rows])]
    return pairs


def vector_links(embeddings: DataFrame, least_cosine: float = 0.95, recall: float = 0.995,
                 sample_rows: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other vectors found with a cosine of ``least_cosine`` or more, equal vectors included,
    ``component_id`` is the smallest vec_id reachable over links. A pair that either side finds
    counts for both. Vectors that are null, zero, or hold a null or non-finite component, and rows without a
    vec_id, link with nothing. Vectors of each length have an index of their own and link among each other. Its
    codebooks are fitted on at most ``sample_rows`` vectors, taken by hash; every vector is indexed and looks for
    neighbours. Equal vectors are compared once, and large cells in blocks, so a frequent vector or cell never
    fills a task.
    """
    rows = embeddings.select("vec_id", "embedding")
    fine = F.coalesce(F.col("vec_id").isNotNull()
                      & F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
                      & F.exists("embedding", lambda v: v != 0), F.lit(False))
    distinct = stored(rows.filter(fine).select("vec_id", F.col("embedding").cast("array<float>")).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                      "vectors-distinct")
    counts = {r["length"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("length")).count().collect()}
    alone = rows.filter(~fine).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not counts:
        return alone.withColumn("kept", F.lit(True))
    indexes = {}
    for length, count in counts.items():
        if count > PER_CELL:  # fewer share one cell
            sample = (distinct.filter(F.size("embedding") == length).select("node", "embedding")
                      .orderBy(F.xxhash64("node")).limit(sample_rows).toPandas())
            indexes[length] = build_index(_unit(sample["embedding"]), count, least_cosine, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(same), BLOCK):
                    part = same.iloc[at:at + BLOCK]
                    home, visits = indexes[length].cells(_unit(part["embedding"])) if length in indexes else (0, [[0]] * len(part))
                    yield part.assign(length=length, home=home, visits=visits)

    placed = stored(distinct.mapInPandas(place, "embedding array<float>, node long, copies long, length int, home int, visits array<int>"), "vectors-placed")
    stays = placed.select("length", F.col("home").alias("cell"), F.lit(1).alias("stays"), F.lit(0).alias("calls"))
    calls = placed.select("length", F.explode("visits").alias("cell"), F.lit(0).alias("stays"), F.lit(1).alias("calls"))
    # At most one row for each cell of a grid, 65,536 for each length.
    blocks = F.broadcast(stored(stays.union(calls).groupBy("length", "cell").agg(
        F.ceil(F.sum("stays") / BLOCK).cast("int").alias("stay_blocks"), F.ceil(F.sum("calls") / BLOCK).cast("int").alias("call_blocks"))
        .filter("stay_blocks > 0"), "vectors-blocks"))
    part = F.xxhash64("node")
    members = (placed.withColumn("cell", F.col("home")).join(blocks, ["length", "cell"])
               .withColumn("stay", F.pmod(part, F.col("stay_blocks")).cast("int"))
               .withColumn("call", F.explode(F.sequence(F.lit(0), F.col("call_blocks") - 1))))
    callers = (placed.withColumn("cell", F.explode("visits")).join(blocks, ["length", "cell"])
               .withColumn("call", F.pmod(part, F.col("call_blocks")).cast("int"))
               .withColumn("stay", F.explode(F.sequence(F.lit(0), F.col("stay_blocks") - 1))))
    columns = ["length", "cell", "stay", "call", "node", "copies", "embedding", "home"]
    both = members.select(*columns, "visits", F.lit(True).alias("member")).union(
        callers.select(*columns, F.lit(None).cast("array<int>").alias("visits"), F.lit(False).alias("member")))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        there, here = block[block["member"]], block[~block["member"]]
        if not len(there) or not len(here):
            return pd.DataFrame({"node": [], "other": [], "links": [], "star": []})
        a, b = here["node"].to_numpy(), there["node"].to_numpy()
        linked = (_unit(here["embedding"]) @ _unit(there["embedding"]).T >= least_cosine) & (a[:, None] != b)
        found = linked @ there["copies"].to_numpy()
        homes, place_of = np.unique(here["home"].to_numpy(), return_inverse=True)
        returned = np.stack([np.isin(homes, v) for v in there["visits"]])[:, place_of].T
        told = here["copies"].to_numpy() @ (linked & ~returned)
        stars = np.array(_star(linked, a, b), np.int64).reshape(-1, 2)
        counts = pd.DataFrame({"node": np.concatenate((a, b)), "links": np.concatenate((found, told))})
        return pd.concat((counts[counts["links"] > 0].assign(other=-1, star=False),
                          pd.DataFrame({"node": stars[:, 0], "other": stars[:, 1], "links": 0, "star": True})))

    met = stored(both.groupBy("length", "cell", "stay", "call").applyInPandas(compare, "node long, other long, links long, star boolean"), "vectors-met")
    links = met.filter("not star").groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(met.filter("star"), "node", "other")
    known = stored(distinct.join(links, "node", "left").join(component, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vectors-known")
    linked = rows.filter(fine).join(known, "embedding").select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
