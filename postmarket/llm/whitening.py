"""Whitened principal components of embeddings, from a covariance gathered in Spark.

Entries are put on a grid of whole numbers, so that counts and sums are exact however the rows are
dealt out. Spark sums the centred products; the covariance that comes back is as large as the
dimensions squared, whatever the number of rows. Its eigenvectors are found in single precision and
then corrected by matrix products in extended precision (Ogita and Aishima's iteration), which
doubles their correct digits each time. Directions whose eigenvalues lie too close together for
that are told apart by solving their small common block on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

#: Grid steps for one unit, and what is added so that no entry is negative.
GRID, OFFSET = 64.0, 1_000_000
LARGEST_LONG = 2.0 ** 63
#: Eigenvalues below this share of the largest are rounding errors of a direction without spread.
LEAST_SPREAD = 1e-12
#: Eigenvalues closer than this share of the largest are a cluster; products below SETTLED count as zero.
CLUSTER, SETTLED = 1e-5, 1e-17


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    exact = matrix.astype(np.longdouble)
    scale = np.abs(exact).max()
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = exact / scale
    x = np.linalg.eigh(exact.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(matrix), dtype=np.longdouble)
    norm = np.linalg.norm(exact.astype(float), 2)
    for _ in range(rounds):
        skew = one - x.T @ x
        turned = x.T @ (exact @ x)
        values = np.diag(turned) / (1 - np.diag(skew))
        apart = turned - np.diag(np.diag(turned))
        if max(np.abs(skew).max(), np.abs(apart).max()) < SETTLED:
            break
        error = 2 * (np.linalg.norm(apart.astype(float), 2) + norm * np.linalg.norm(skew.astype(float), 2))
        near = max(error, CLUSTER * norm)
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= near
        x = x + x @ np.where(close, skew / 2, (turned + values[None, :] * skew) / np.where(close, 1, gaps))
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        ends = np.flatnonzero(np.append(-np.diff(values) > near, True)) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            basis = x[:, start:end]
            # A cluster is solved by itself, around its mean, where its small differences count in full.
            block = basis.T @ (exact @ basis) - values[start:end].mean() * (basis.T @ basis)
            if np.abs(block - np.diag(np.diag(block))).max() > SETTLED / 10:
                size = np.abs(block).max()
                x[:, start:end] = basis @ np.linalg.eigh(((block + block.T) / (2 * size)).astype(float))[1][:, ::-1]
    values = np.diag(x.T @ (exact @ x)) / np.diag(x.T @ x)
    order = np.argsort(-values)
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * scale).astype(float), x.astype(float)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors of one length into whitened components; ``axes`` has a column for each component."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (self.rows * grid - self.sums) / self.rows

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.axes


def _grid_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, size, grid) of the vectors whose entries are all finite numbers."""
    entry = F.col(vector_column)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * GRID).cast("long") + OFFSET)
    return (vectors.filter(entry.isNotNull() & finite & (F.size(entry) > 0))
            .select(F.col(id_column), F.size(entry).alias("size"), whole.alias("grid")))


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, row numbers, matrix) for each vector length in the batch."""
    sizes = batch["size"].to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield int(size), rows, batch["grid"].take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(grid: DataFrame, measured: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The sum of ``measured`` (a flat array of a fixed length for each vector length) over all rows, by vector length."""
    into = pa.schema([("size", pa.int32()), ("place", pa.int32()), ("part", pa.int64() if kind == "long" else pa.float64())])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, matrix in _by_size(batch):
                totals[size] = totals.get(size, 0) + measured(size, matrix)
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), size, np.int32)), pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array(total)], schema=into)

    rows = (grid.select("size", "grid").mapInArrow(partial, f"size int, place int, part {kind}")
            .groupBy("size", "place").agg(F.sum("part").alias("total")).collect())  # as many as the measured entries
    found: dict[int, np.ndarray] = {}
    for row in rows:
        found.setdefault(row["size"], {})[row["place"]] = row["total"]
    return {size: np.array([entries[i] for i in range(len(entries))]) for size, entries in found.items()}


def _products(grid: DataFrame, models: dict[int, Whitening]) -> dict[int, np.ndarray]:
    """The mean products of each pair of a model's components over all rows, by vector length."""

    def measured(size: int, matrix: np.ndarray) -> np.ndarray:
        values = models[size].whiten(matrix)
        return (values.T @ values).ravel()

    return {size: total.reshape(models[size].axes.shape[1], -1) / models[size].rows for size, total in _summed(grid, measured, "double").items()}


def fit_whitening(grid: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each vector length, fitted on all rows of (size, grid)."""
    sums = _summed(grid, lambda size, m: np.append(m.sum(axis=0), len(m)), "long")
    centre = {size: Whitening(int(s[-1]), s[:-1], np.eye(size), np.ones(size)) for size, s in sums.items()}

    fitted = {}
    for size, covariance in _products(grid, centre).items():
        values, vectors = refined_eigenvectors((covariance + covariance.T) / 2)
        used = np.flatnonzero(values > LEAST_SPREAD * max(values[0], 0))[:components]
        fitted[size] = Whitening(centre[size].rows, centre[size].sums, vectors[:, used] / np.sqrt(values[used]), values[used] / np.trace(covariance))
    spread = {size: w for size, w in fitted.items() if w.axes.shape[1]}
    errors = {}
    if spread:
        kept = grid.filter(F.col("size").isin(list(spread)))
        errors = {size: float(np.abs(c - np.eye(len(c))).max()) for size, c in _products(kept, spread).items()}
    return {size: Whitening(w.rows, w.sums, w.axes, w.explained, errors[size]) for size, w in spread.items()}


def whitened(vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector on its leading whitened components, a row for each vector and component.

    Returns the id, component (from 1, by falling eigenvalue), n (vectors fitted), deviation (squared distance
    from the mean in grid steps times n squared, exact), whitened, explained (the component's share of the whole
    variance) and identity_error (how far the whitened covariance is from the identity at most).

    Vectors that are null, empty or hold a null or non-finite entry are left out of the fit and the result.
    Repeated rows and ids count each time. Vectors of each length are fitted by themselves. Directions without
    spread have no component, so equal vectors, or a single one, give no rows. A deviation beyond a long is null.
    """
    grid = _grid_vectors(vectors, id_column, vector_column)
    fitted = fit_whitening(grid, components)
    schema = T.StructType([
        T.StructField(id_column, vectors.schema[id_column].dataType), T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, matrix in _by_size(batch):
                if size not in fitted:
                    continue
                model = fitted[size]
                values, width = model.whiten(matrix), model.axes.shape[1]
                shifted = model.rows * matrix - model.sums
                deviation = pa.array((shifted * shifted).sum(axis=1), mask=(shifted.astype(float) ** 2).sum(axis=1) >= LARGEST_LONG)
                each = pa.array(np.repeat(np.arange(len(rows)), width))
                columns = [batch[id_column].take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                           pa.array(np.full(values.size, model.rows)), deviation.take(each), pa.array(values.ravel()),
                           pa.array(np.tile(model.explained, len(rows))), pa.array(np.full(values.size, model.identity_error))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return grid.mapInArrow(project, schema)
