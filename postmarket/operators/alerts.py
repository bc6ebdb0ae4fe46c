"""Standing search requests: the narratives that newly match them after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmarket.operators.ranking import computed_once
from postmarket.operators.search import query_terms, terms


def asked_terms_only(narratives: DataFrame, requests: DataFrame) -> DataFrame:
    """``narratives`` with each text cut to the terms that some request asks for.

    The same requests match it, and joins that build the corpus carry no whole texts.
    """
    asked = query_terms(requests).agg(F.collect_set("term").alias("_asked"))
    kept = F.array_join(F.array_intersect(terms(F.col("narrative_text")), F.col("_asked")), " ")
    return narratives.crossJoin(F.broadcast(computed_once(asked))).withColumn("narrative_text", kept).select(*narratives.columns)


def matching_rows(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """(query_id, mdr_text_key, mdr_report_key, citation_title, source_url) of the corpus rows that match a request.

    The row's text holds every term of the request, in any order, and the row has the request's non-null
    ``product_code`` and ``event_type``. Requests without terms match nothing. Texts are reduced to the asked
    terms where they are read.
    """
    asked = computed_once(query_terms(requests))
    needed = asked.groupBy("query_id").agg(F.count(F.lit(1)).alias("_needed"))
    rows = corpus.where(F.col("mdr_text_key").isNotNull()).withColumn("_text", F.xxhash64("narrative_text"))
    held = (rows.select("_text", F.explode(F.array_distinct(terms(F.col("narrative_text")))).alias("term"))
            .join(asked, "term").distinct().groupBy("query_id", "_text").agg(F.count(F.lit(1)).alias("_held")))
    wanted = requests.select("query_id", F.col("product_code").alias("_code"), F.col("event_type").alias("_type"))
    found = held.join(needed, "query_id").where("_held = _needed").join(wanted, "query_id")
    cited = rows.select("_text", "mdr_text_key", "mdr_report_key", "citation_title", "source_url", "product_code", "event_type")
    return (found.join(cited, "_text")
            .where("(_code is null or _code = product_code) and (_type is null or _type = event_type)")
            .select("query_id", "mdr_text_key", "mdr_report_key", "citation_title", "source_url"))


def new_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """One cited row for each request and segment that ``after`` matches and ``before`` doesn't.

    Both are results of ``matching_rows``. A segment on several rows is cited by the smallest title, then report key.
    """
    new = after.join(before.select("query_id", "mdr_text_key").distinct(), ["query_id", "mdr_text_key"], "left_anti")
    first = new.groupBy("query_id", "mdr_text_key").agg(F.min(F.struct("citation_title", "mdr_report_key", "source_url")).alias("c"))
    return first.select("query_id", "mdr_text_key", "c.mdr_report_key", "c.citation_title", "c.source_url")
