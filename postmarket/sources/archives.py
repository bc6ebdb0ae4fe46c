"""Fetched archive lines: validation and parsing into report rows.

Each staged line should hold one report as compact JSON. A line is valid when it is
exactly one complete JSON object with no key repeated inside any object. Parsing and
the duplicate-key test are Spark's own (``try_parse_json`` refuses repeated keys);
because that parser stops after the first value, a structural test rejects anything
after the object: string literals are blanked, then balanced brackets are folded from
the inside out, and a single object folds to exactly one token. Report documents fold in
a few rounds; a deeper document keeps folding, one round per remaining open bracket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmarket.schemas import REPORT
from postmarket.sources.manifest import partition_id

# A JSON string literal, written with possessive quantifiers so long texts cannot
# exhaust the regex engine's stack.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# An innermost object or array: brackets with no brackets inside.
INNERMOST = r"\{[^{}\[\]]*+\}|\[[^{}\[\]]*+\]"
# The four white-space characters JSON allows between tokens.
JSON_SPACE = r"[ \t\n\r]"
# Fixed folding rounds; report documents nest four levels deep.
FIXED_ROUNDS = 12
# White space for blank lines: ASCII space characters, Unicode separators and the other
# characters trimming treats as blank.
BLANK_LINE = r"^[\s\p{Z}\x1c-\x1f\x85]*$"

REPORT_DDL = REPORT.simpleString()


def is_blank(body: Column) -> Column:
    return body.isNull() | body.rlike(BLANK_LINE)


def _open_brackets(s: Column) -> Column:
    return F.length(s) - F.length(F.translate(s, "{[", ""))


def single_object(body: Column) -> Column:
    """True when the text is one JSON object and nothing else but white space."""
    s = F.regexp_replace(body, JSON_STRING, '""')
    s = F.regexp_replace(s, JSON_SPACE + "++", "")
    for _ in range(FIXED_ROUNDS):
        s = F.regexp_replace(s, INNERMOST, "0")
    deeper = F.aggregate(F.sequence(F.lit(1), F.greatest(_open_brackets(s), F.lit(1))), s,
                         lambda acc, _i: F.regexp_replace(acc, INNERMOST, "0"))
    folded = F.when(_open_brackets(s) > 0, deeper).otherwise(s)
    return body.rlike("^" + JSON_SPACE + "*\\{") & (folded == "0")


def parsed_lines(staged: DataFrame, known_valid: bool = False) -> DataFrame:
    """Non-blank staged lines with their parse: ``valid``, ``mdr_report_key`` and ``report``.

    ``report`` is the line as a typed report struct (null when invalid); the key is the
    top-level ``mdr_report_key`` when it is a JSON string. Lines ``known_valid`` from an
    earlier pass aren't judged again.
    """
    lines = staged.where(~is_blank(F.col("body")))
    v = F.try_parse_json(F.col("body"))
    with_v = lines.withColumn("_v", v)
    valid = F.lit(True) if known_valid else F.col("_v").isNotNull() & single_object(F.col("body"))
    key_v = F.try_variant_get(F.col("_v"), "$.mdr_report_key", "variant")
    key = F.when(F.schema_of_variant(key_v) == "STRING", F.try_variant_get(key_v, "$", "string"))
    return (with_v.withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumn("mdr_report_key", F.when(F.col("valid"), key))
            .withColumn("report", F.when(F.col("valid"), F.try_variant_get(F.col("_v"), "$", REPORT_DDL)))
            .withColumn("partition", partition_id(F.col("src_file")))
            .drop("_v"))


def read_archives(staged: DataFrame) -> DataFrame:
    """One row per non-blank fetched line: file, partition id, line number, validity, key."""
    return parsed_lines(staged).select("src_file", "partition", "line_no", "valid", "mdr_report_key")
