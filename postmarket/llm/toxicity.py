"""Toxicity scores from how much better a toxic dictionary compresses a text than an ordinary one.

Two zstandard dictionaries share the same common words. The toxic one also holds the byte
sequences that labelled toxic texts use often and ordinary texts hardly ever. A text is cut
into small windows; a window that the toxic dictionary makes shorter holds toxic material.
The gains over all windows, calibrated on labelled texts, give a score from 0 to 1.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from postmarket.llm.stored import stored

WINDOW_WORDS = 3
SEQUENCE_BYTES = 6
#: Windows compressed in one call: bounds the memory for a very long text.
WINDOWS_PER_CALL = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, window_log=15, hash_log=14, chain_log=14, search_log=3,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _lengths(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    frames = compressor.multi_compress_to_buffer(windows, threads=1)
    return np.fromiter((len(frames[i]) for i in range(len(frames))), np.int64, len(frames))


class _Gains:
    """Compares the two dictionaries on the windows of many texts at a time."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = _compressor(ordinary), _compressor(toxic)
        # Ends every window: known to both dictionaries, so that each window is worth compressing.
        self.tail = b" " + ordinary[-48:]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: summed gain and strong windows, each by the root of the windows, and the log of the windows."""
        gain, strong, count = (np.zeros(len(texts)) for _ in range(3))
        windows, owner = [], []

        def settle() -> None:
            if windows:
                saved = np.maximum(_lengths(self.ordinary, windows) - _lengths(self.toxic, windows), 0)
                np.add.at(gain, owner, saved)
                np.add.at(strong, owner, saved >= SEQUENCE_BYTES // 2)
                np.add.at(count, owner, 1)
                windows.clear()
                owner.clear()

        for i, text in enumerate(texts):
            words = text.lower().split()
            for at in range(0, len(words), WINDOW_WORDS):
                windows.append(b" " + b" ".join(words[at:at + WINDOW_WORDS]) + self.tail)
                owner.append(i)
                if len(windows) == WINDOWS_PER_CALL:
                    settle()
        settle()
        root = np.sqrt(np.maximum(count, 1))
        return np.column_stack((gain / root, strong / root, np.log1p(count)))


def _feature_column(text: Column, ordinary: bytes, toxic: bytes) -> Column:
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = _Gains(ordinary, toxic)
        for texts in batches:
            yield pd.Series(list(gains.features(list(texts))))

    return measured(F.coalesce(text, F.lit("")).cast("binary"))


def _dictionaries(words: list[tuple[str, int, int]], toxic_texts: int, ordinary_texts: int,
                  common_words: int = 1500, share: float = 0.02, lift: float = 40.0) -> tuple[bytes, bytes]:
    """The contents of both dictionaries from (word, toxic texts with it, ordinary texts with it)."""
    in_toxic, in_ordinary = Counter(), Counter()
    for word, toxic, ordinary in words:
        padded = b" " + word.encode() + b" "
        for piece in {padded[i:i + SEQUENCE_BYTES] for i in range(max(1, len(padded) - SEQUENCE_BYTES + 1))}:
            in_toxic[piece] += toxic
            in_ordinary[piece] += ordinary
    least = max(4, share * toxic_texts)
    marked = sorted((n, piece) for piece, n in in_toxic.items()
                    if n >= least and n / max(1, toxic_texts) >= lift * (in_ordinary[piece] + 0.5) / max(1, ordinary_texts))
    telling = {piece for _, piece in marked}
    common = []
    for word, *_ in sorted(words, key=lambda w: (w[1] + w[2], w[0]))[-common_words:]:
        padded = b" " + word.encode() + b" "
        if not any(padded[i:i + SEQUENCE_BYTES] in telling for i in range(len(padded))):
            common.append(word.encode())
    ordinary = b" ".join(common).rjust(64)
    return ordinary, b"".join(piece for _, piece in marked) + ordinary


def _calibrated(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> tuple[float, ...]:
    """Weights of a logistic curve over the features and a constant, by Newton steps."""
    x = np.column_stack((features, np.ones(len(features))))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(bend, slope), -5, 5)
    return tuple(w.tolist())


def train_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Fit the dictionaries and the calibration on at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1, null rows are left out). The sample is taken by a
    hash of doc_id; two thirds make the dictionaries, one third calibrates on unseen texts.
    """
    chosen = (labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select(F.coalesce("text", F.lit("")).alias("text"), "toxic",
                            (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0).alias("calibrates")), "toxicity-sample")
    fit = sample.filter("not calibrates")
    texts = {row["toxic"]: row["n"] for row in fit.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    words = (fit.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
             .filter("word != '' and length(word) <= 40").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
             .filter("toxic + ordinary >= 2"))
    ordinary, toxic = _dictionaries([tuple(w) for w in words.toLocalIterator()], texts.get(1, 0), texts.get(0, 0))
    rows = sample.filter("calibrates").select("toxic", _feature_column(F.col("text"), ordinary, toxic).alias("x")).collect()
    if not rows:
        return ToxicityModel(ordinary, toxic, (0.0, 0.0, 0.0, -5.0))
    return ToxicityModel(ordinary, toxic, _calibrated(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, 0 to 1, higher where the text is likelier toxic; null counts as empty."""
    x = _feature_column(text, model.ordinary, model.toxic)
    weights = F.array(*(F.lit(w) for w in (*model.weights[:-1], )))
    total = F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(model.weights[-1]), lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
