"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks its most frequent n-grams of one to three characters. A text is
given the language whose profile its own ranking is least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

PROFILE_SIZE = 300
UNKNOWN = "und"
#: Characters counted at a time: bounds the memory for a very long text.
SLICE = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of n-gram ``grams[i]`` (ascending) in ``languages[j]``, or PROFILE_SIZE."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(grams, return_inverse=True)
    return unique, np.bincount(place, counts, len(unique)).astype(np.int64)


def gram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and their counts; case is ignored and anything but letters parts words.

    An n-gram is its code points, 21 bits each. Word ends count as a blank.
    """
    found = []
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes = np.where(letters[codes], codes, 32)
        codes = np.concatenate(([32], codes, [32]))
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << 21 | codes[1:]
        triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != 32]
        found.append(np.unique(np.concatenate((codes[codes != 32], pairs, triples)), return_counts=True))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return found[0] if len(found) == 1 else _merged(*(np.concatenate(x) for x in zip(*found)))


def train_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Profiles from all texts of ``labelled`` (text, lang); rows with a null in either are left out."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, waiting, size = _letters(), {}, 0

        def settled() -> Iterator[pd.DataFrame]:
            for lang, parts in waiting.items():
                grams, counts = _merged(*(np.concatenate(x) for x in zip(*parts)))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                part = gram_counts(text, letters)
                waiting.setdefault(lang, []).append(part)
                size += len(part[0])
                if size > 4_000_000:
                    yield from settled()
                    size = 0
        yield from settled()

    sums = (labelled.select("lang", "text").dropna().mapInPandas(counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = sums.withColumn("rank", rank).filter(F.col("rank") < PROFILE_SIZE).select("lang", "gram", "rank").collect()
    languages = tuple(sorted({r["lang"] for r in top}))
    grams = np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(grams), len(languages)), PROFILE_SIZE, np.int64)
    for row in top:
        ranks[np.searchsorted(grams, row["gram"]), languages.index(row["lang"])] = row["rank"]
    return LanguageProfiles(languages, grams, ranks)


def predicted_language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct of lang and score (0 to 1: how close the ranking is to the language's profile).

    Null texts, texts without a letter and empty profiles give ``und`` with score 0. Ties go to
    the language first in the alphabet.
    """

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for texts in batches:
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for i, text in enumerate(texts):
                grams, counts = gram_counts(text or "", letters)
                if not len(grams) or not profiles.languages:
                    continue
                top = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
                at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
                ranks = np.where((profiles.grams[at] == top)[:, None], profiles.ranks[at], PROFILE_SIZE)
                away = np.abs(ranks - np.arange(len(top))[:, None])
                distance = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE, away).sum(axis=0)
                best = int(np.argmin(distance))
                langs[i], scores[i] = profiles.languages[best], 1 - distance[best] / (PROFILE_SIZE * len(top))
            yield pd.DataFrame({"lang": langs, "score": scores})

    return nearest(text)
