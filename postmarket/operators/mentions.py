"""Reports whose narratives describe what a search request asks for, and what became of the patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmarket.operators.analyses import outcome_values
from postmarket.operators.curate import CORPUS_MIN_LENGTH
from postmarket.operators.search import query_terms, terms


def described_reports(narratives: DataFrame, facts: DataFrame, primary: DataFrame, requests: DataFrame) -> DataFrame:
    """The distinct (query_id, mdr_report_key) with one narrative that holds every term of the request, in any order.

    A request's non-null ``product_code`` and ``event_type`` must equal the report's. Requests without terms match
    nothing. Texts are reduced to the asked terms where they are read.
    """
    asked = query_terms(requests)
    needed = asked.groupBy("query_id").agg(F.count(F.lit(1)).alias("_needed"))
    words = (narratives.where(F.col("mdr_report_key").isNotNull() & (F.col("narrative_length") >= CORPUS_MIN_LENGTH))
             .select("mdr_report_key", F.xxhash64("narrative_text").alias("_text"), F.array_distinct(terms(F.col("narrative_text"))).alias("_words")))
    held = (words.select("mdr_report_key", "_text", F.explode("_words").alias("term")).join(asked, "term").distinct()
            .groupBy("query_id", "mdr_report_key", "_text").agg(F.count(F.lit(1)).alias("_held")))
    found = held.join(needed, "query_id").where("_held = _needed").select("query_id", "mdr_report_key").distinct()
    wanted = requests.select("query_id", F.col("product_code").alias("_code"), F.col("event_type").alias("_type"))
    types = facts.select("mdr_report_key", "event_type").distinct()
    matched = (found.join(wanted, "query_id").join(types, "mdr_report_key")
               .join(primary.select("mdr_report_key", "product_code"), "mdr_report_key", "left"))
    fits = [F.col(want).isNull() | (F.col(want) == F.col(has)) for want, has in (("_code", "product_code"), ("_type", "event_type"))]
    return matched.where(fits[0] & fits[1]).select("query_id", "mdr_report_key").distinct()


def mention_outcomes(reports: DataFrame, patients: DataFrame) -> DataFrame:
    """For each request, how many of its reports list each patient outcome; a null outcome counts those that list none.

    ``reports`` are distinct (query_id, mdr_report_key). A report may list several outcomes, so ``outcome_reports``
    don't add up to ``mention_reports``, the request's reports.
    """
    listed = (patients.select("mdr_report_key", F.explode(outcome_values(F.col("outcome_codes"))).alias("outcome"))
              .where(F.col("outcome").isNotNull()).distinct())
    totals = reports.groupBy("query_id").agg(F.count(F.lit(1)).alias("mention_reports"))
    counted = (reports.join(listed, "mdr_report_key", "left").groupBy("query_id", "outcome")
               .agg(F.count(F.lit(1)).alias("outcome_reports")))
    return counted.join(totals, "query_id").select("query_id", "outcome", "outcome_reports", "mention_reports")
