"""Ranking helpers that keep top-k work distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmarket.session import new_workspace


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows), so the
    numbering window only ever sees k rows. ``order`` must end in a unique tie-breaker.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k, order: list[Column], rank_col: str = "rank",
                    max_k: int | None = None) -> DataFrame:
    """Rows ranked 1..k within each group; ``k`` may be a column (per-group limits).

    A ranking window followed by a constant rank filter lets Spark cut each group to k
    rows on the map side before the shuffle, so a large group does not travel whole.
    With per-group limits, ``max_k`` is the constant bound used for that cut.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if isinstance(k, int):
        return ranked.where(F.col(rank_col) <= k)
    if max_k is not None:
        ranked = ranked.where(F.col(rank_col) <= max_k)
    return ranked.where(F.col(rank_col) <= k)


def computed_once(small: DataFrame) -> DataFrame:
    """A result written to the checkpoint folder, compressed, so that a plan joining it several times doesn't derive it each time."""
    path = new_workspace(small.sparkSession, "computed-once")
    small.write.parquet(path)
    return small.sparkSession.read.schema(small.schema).parquet(path)


def leading_value(df: DataFrame, key: str, weight: Column | None = None) -> DataFrame:
    """One-row DataFrame holding the non-null ``key`` with the greatest weight (row count by
    default), ties to the smallest value. Joining on it never grows the other side."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(w.alias("_w"))
    return agg.orderBy(F.col("_w").desc(), F.col(key).asc()).limit(1).select(key)
