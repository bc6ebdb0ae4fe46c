"""Secrets in texts: plain patterns, and credentials that would be hard to guess.

The patterns find assigned secrets, cloud access keys and long hexadecimal strings. Beyond them, any
value in a credential's place is judged by how many guesses it would take: it is cut into words,
dates, repeats, keyboard walks and single characters in the cheapest way, and the cheapest way tells
the guesses. `welcome2024` is a word and a year and no secret worth the name; a random string is one.
How soon a word would be tried follows from how common it is in the texts themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from postmarket.llm.stored import stored

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_CHARACTERS = 6

#: A credential's name and value, or the password in a url.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|login|authori[sz]ation|(?:api|access|private|secret|signing|auth)[\x20_-]?key)"""
    r"""["']?[\x20\t]*(?:[:=]>?|\x20is\x20)[\x20\t]*(?:(?:bearer|basic)\x20+)?(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>,;]+))"""
    r"""|://[^\s:/@]+:([^\s:/@]+)@""", re.IGNORECASE)
#: One of these is in every text with a match of ASSIGN or CREDENTIAL.
HINTS = ("pass", "pwd", "secret", "token", "credential", "login", "authori", "key", "://")

#: Words at least this common make the dictionary, which therefore has no more of them than its inverse.
LEAST_SHARE = 1 / 200_000
LEAST_GUESS_BITS = 30.0
LONGEST_WORD = 32
#: Distinct words that a task gathers before it passes their counts on.
WORDS_HELD = 200_000

_WORD = re.compile(r"[^\W\d_]{3,}")
_LOOKALIKES = str.maketrans("013457@$!", "oleastasi")
_DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)(?:1[0-2]|0?[1-9])\1(?:3[01]|[12]\d|0?[1-9])|(?:3[01]|[12]\d|0?[1-9])([-/.]?)(?:1[0-2]|0?[1-9])\2(?:19|20)\d\d)")
_YEAR = re.compile(r"(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
_YEAR_BITS, _DATE_BITS = math.log2(200), math.log2(200 * 366 * 4)
#: Keys side by side, row under row, and the alphabet, which is typed in order just as readily.
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_AT = {key: (row, column) for row, keys in enumerate(_ROWS) for column, key in enumerate(keys)}
_KEY_BITS, _TURN_BITS = math.log2(47), math.log2(6)


def _step(a: str, b: str) -> tuple[int, int] | None:
    """The way from one key to a neighbouring one, or from one letter to the next or previous."""
    if a in _AT and b in _AT:
        down, right = _AT[b][0] - _AT[a][0], _AT[b][1] - _AT[a][1]
        if (down, right) != (0, 0) and abs(down) <= 1 and abs(right) <= 1:
            return down, right
    return (9, ord(b) - ord(a)) if a.isalnum() and b.isalnum() and abs(ord(b) - ord(a)) == 1 else None


def _character_bits(c: str) -> float:
    if c.isdigit():
        return math.log2(10)
    return math.log2(26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 200)


def guess_bits(value: str, words: dict[str, float]) -> float:
    """The binary logarithm of the guesses that the value takes, cut up in the cheapest way.

    ``words`` gives the bits of every dictionary word. Each further piece costs one bit for its place.
    """
    n, lower = len(value), value.lower()
    if len(lower) != n:  # a letter whose small form is longer
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    plain = lower.translate(_LOOKALIKES)
    best, spelled = [0.0] + [math.inf] * n, math.inf

    def offer(end: int, bits: float) -> None:
        best[end] = min(best[end], bits)

    walk_end = 0
    for i in range(n):
        # Characters one by one, from the cheapest end before them.
        if i:
            best[i] = min(best[i], spelled)
        at = best[i] + (1 if i else 0)
        spelled = min(spelled, at) + _character_bits(value[i])
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            bits = words.get(lower[i:j])
            changed = 0.0
            if bits is None:
                bits, changed = words.get(plain[i:j]), 2.0
            if bits is not None:
                capitals = sum(map(str.isupper, value[i:j]))
                offer(j, at + bits + changed + (0 if not capitals else 1 if capitals == j - i or (capitals == 1 and value[i].isupper()) else capitals + 1))
        if value[i].isdigit():
            for pattern, bits in ((_DATE, _DATE_BITS), (_YEAR, _YEAR_BITS)):
                if found := pattern.match(value, i):
                    offer(found.end(), at + bits)
        if found := _REPEAT.match(value, i):
            piece = found[1]
            offer(found.end(), at + sum(map(_character_bits, piece)) + math.log2(len(found[0]) // len(piece)))
        if i >= walk_end - 2:
            bits, way, j = _KEY_BITS, None, i + 1
            while j < n and (step := _step(lower[j - 1], lower[j])):
                bits += _TURN_BITS if step != way else 0
                way, j = step, j + 1
                if j - i >= 3:
                    offer(j, at + bits + math.log2(j - i))
            walk_end = j
    return min(best[n], spelled)


def _credentials(text: str) -> Iterator[tuple[int, int]]:
    """Where the values in a credential's place begin and end."""
    for found in CREDENTIAL.finditer(text):
        group = found.lastindex
        start, end = found.span(group)
        if group == 3:
            end = start + len(found[3].rstrip(".!?)]}"))
        yield start, end


def text_secrets(text: str, words: dict[str, float], least_bits: float = LEAST_GUESS_BITS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; the end isn't included."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    small = text.lower()
    if any(hint in small for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARACTERS]
        known = sorted((start, end) for start, _, end in found)
        for start, end in _credentials(text):
            if not any(a <= start and end <= b for a, b in known) and guess_bits(text[start:end], words) >= least_bits:
                found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def word_bits(documents: DataFrame, least_share: float = LEAST_SHARE) -> dict[str, float]:
    """The bits of every common word of all texts, by its share of all words; credentials don't count as words."""
    into = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                lower = text.as_py().lower()
                if any(hint in lower for hint in HINTS):
                    lower = CREDENTIAL.sub(" ", lower)
                counts.update(_WORD.findall(lower))
                if len(counts) >= WORDS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], schema=into)
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], schema=into)

    words = stored(documents.filter(F.col("text").isNotNull()).select("text").mapInArrow(counted, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.filter((F.col("n") >= total * least_share) & (F.length("word") <= LONGEST_WORD))
    return {row["word"]: math.log2(total / row["n"]) for row in common.toLocalIterator()}


def secret_spans(text: Column, words: dict[str, float], least_bits: float = LEAST_GUESS_BITS) -> Column:
    """An array of (kind, start, end) for each text: code points, end not included, by start, then kind.

    ``assign``, ``access`` and ``hex`` come from the patterns; ``guess`` marks other credential values that take
    2 ** ``least_bits`` guesses or more. Null and empty texts have none.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    @F.pandas_udf(T.ArrayType(span))
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in text_secrets(t, words, least_bits)] for t in texts])

    return scanned(F.coalesce(text, F.lit("")))
