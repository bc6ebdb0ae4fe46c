"""Mixing documents to target weights of domains that are known only in part.

A classifier learnt from a table of labelled documents gives every document a probability
for each domain. Projected-gradient least squares then fits a rate for each document, never
below a floor, so that the expected tokens of each domain meet their target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postmarket.llm.stored import stored


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    weights: np.ndarray  # a row for each byte value and a last one for the constant, a column for each domain


def _byte_profile(texts: list[bytes]) -> np.ndarray:
    """The root of the share of each byte value: marks alphabets, accents and symbols alike."""
    out = np.zeros((len(texts), 257))
    for i, text in enumerate(texts):
        out[i, :256] = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(1, len(text)))
    out[:, 256] = 1
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_domains(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000, rounds: int = 400,
                  penalty: float = 1e-5) -> DomainModel:
    """A linear classifier from at most ``sample_rows`` rows of ``labels`` (doc_id, domain), chosen by a hash of doc_id.

    Without any labelled document there is one domain, ``unlabelled``.
    """
    chosen = labels.select("doc_id", "domain").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)

    @F.pandas_udf("array<double>")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_byte_profile(list(texts))))

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("domain", profile(F.coalesce("text", F.lit("")).cast("binary")).alias("x")).collect())
    domains = tuple(sorted({r["domain"] for r in rows}))
    if not domains:
        return DomainModel(("unlabelled",), np.zeros((257, 1)))
    x = np.array([r["x"] for r in rows])
    y = np.eye(len(domains))[[domains.index(r["domain"]) for r in rows]]
    w, speed, step = np.zeros((x.shape[1], len(domains))), 0.0, 2.0 / np.linalg.eigvalsh(x.T @ x / len(x))[-1]
    for k in range(rounds):  # accelerated gradient descent
        ahead = w + k / (k + 3) * speed
        new = ahead - step * (x.T @ (_softmax(x @ ahead) - y) / len(x) + penalty * ahead)
        w, speed = new, new - w
    return DomainModel(domains, w)


def domain_posteriors(text: Column, model: DomainModel) -> Column:
    """A struct of tokens (words at white space, at least 1) and a probability for each domain; null is empty."""

    @F.pandas_udf("tokens long, posterior array<double>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = list(texts)
            yield pd.DataFrame({"tokens": [max(1, len(t.split())) for t in texts],
                                "posterior": list(_softmax(_byte_profile(texts) @ model.weights))})

    return judged(F.coalesce(text, F.lit("")).cast("binary"))


def _rate(posterior: Column, steps: list[np.ndarray], floor: float) -> Column:
    """The rate after the gradient steps so far: each moves it along the posterior, then up to the floor if below."""
    moves = F.array(*(F.array(*(F.lit(float(v)) for v in step)) for step in steps)) if steps else None
    if moves is None:
        return F.lit(max(1.0, floor))
    return F.aggregate(moves, F.lit(max(1.0, floor)), lambda rate, move: F.greatest(
        F.lit(floor), rate + F.aggregate(F.zip_with(posterior, move, lambda p, m: p * m), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(judged: DataFrame, targets: list[float], floor: float = 0.0, tolerance: float = 0.005,
              rounds: int = 40) -> tuple[list[np.ndarray], list[float]]:
    """Gradient steps whose rates over ``judged`` (tokens, posterior) give the targets, and the totals they give.

    Minimises the squared distance between the expected domain totals, sum(rate * tokens * posterior),
    and ``targets`` by projected gradient steps, scaled by the inverse of the domains' token-weighted
    overlap. A round needs only the totals, one row: a rate follows from the steps and the
    document's own posterior, so nothing is kept per document between rounds. Stops once all
    totals are within ``tolerance`` of the target sum, or after ``rounds`` with the best so far.
    """
    k = len(targets)
    pair = [F.sum(F.col("tokens") * F.col("posterior")[i] * F.col("posterior")[j]) for i in range(k) for j in range(k)]
    overlap = np.array([v or 0.0 for v in judged.agg(*pair).first()], float).reshape(k, k)
    inverse = np.linalg.pinv(overlap + np.eye(k) * 1e-9 * max(1.0, np.trace(overlap)))
    steps: list[np.ndarray] = []
    best = (math.inf, 0, [0.0] * k)
    while True:
        totals = np.array(_domain_totals(judged, k, _rate(F.col("posterior"), steps, floor)))
        gap = np.array(targets) - totals
        off = float(np.abs(gap).max() / max(1.0, sum(targets)))
        best = min(best, (off, len(steps), totals.tolist()))
        if off <= tolerance or len(steps) == rounds:
            return steps[:best[1]], best[2]
        steps.append(inverse @ gap)


def _domain_totals(judged: DataFrame, domains: int, rate: Column) -> list[float]:
    rated = judged.select("tokens", "posterior", rate.alias("rate"))
    sums = rated.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[i]) for i in range(domains))).first()
    return [v or 0.0 for v in sums]


def _copies(rate: Column, doc_id: Column) -> Column:
    """Whole copies for a rate: the fraction becomes one more copy for that share of documents, by hash."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


@dataclass(frozen=True)
class Mixture:
    """Fitted rates. ``judged`` has doc_id, tokens and posterior of every document."""

    judged: DataFrame
    model: DomainModel
    targets: list[float]
    expected: list[float]
    steps: list[np.ndarray]
    floor: float

    def rates(self) -> DataFrame:
        """(doc_id, tokens, posterior, rate, copies) of every document."""
        rated = self.judged.withColumn("rate", _rate(F.col("posterior"), self.steps, self.floor))
        return rated.withColumn("copies", _copies(F.col("rate"), F.col("doc_id")))

    def apply(self, documents: DataFrame) -> DataFrame:
        """The documents with all their columns, each as often as its rate asks, worked out from its text in place."""
        judged = documents.select(F.struct("*").alias("document"), domain_posteriors(F.col("text"), self.model).alias("domain"))
        copies = _copies(_rate(F.col("domain.posterior"), self.steps, self.floor), F.col("document.doc_id"))
        return judged.select("document", F.explode(F.array_repeat(F.lit(1), copies)).alias("copy")).select("document.*")


def mix(documents: DataFrame, model: DomainModel, weights: dict[str, float], floor: float = 0.0,
        total_tokens: float | None = None) -> Mixture:
    """Fit rates so that domain token totals follow ``weights`` (any scale; domains left out aim at 0).

    ``total_tokens`` defaults to the present total; with a floor of 1 or more it is instead the
    least total at which no domain has to shrink, so every document stays and scarce domains
    are repeated. Null texts count as one token. Repeated rows are rated each.
    """
    judged = stored(documents.select("doc_id", domain_posteriors(F.col("text"), model).alias("domain"))
                    .select("doc_id", "domain.tokens", "domain.posterior"), "mixing-posteriors")
    present = _domain_totals(judged, len(model.domains), F.lit(1.0))
    wanted = [weights.get(d, 0.0) for d in model.domains]
    share = [w / sum(wanted) for w in wanted] if sum(wanted) else [have / max(1.0, sum(present)) for have in present]
    if total_tokens is None:
        total_tokens = sum(present)
        if floor >= 1:
            total_tokens = max([total_tokens, *(floor * have / part for have, part in zip(present, share) if part > 0)])
    targets = [total_tokens * part for part in share]
    steps, expected = fit_rates(judged, targets, floor)
    return Mixture(judged, model, targets, expected, steps, floor)
