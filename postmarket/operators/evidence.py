"""Leading-group evidence: the group that leads a measure, its counts, and cited narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmarket.operators import search
from postmarket.operators.metrics import REPORT_MEASURES
from postmarket.operators.ranking import computed_once, leading_value

GROUPS = ("product_code", "manufacturer_name", "report_year")


def top_group_evidence(star: DataFrame, corpus: DataFrame, index: search.KeywordIndex, by: str = "product_code",
                       measure: str = "death_count", query: str = "", k: int = 5) -> DataFrame:
    """The non-null ``by`` value with the greatest ``measure`` (ties to the smallest value),
    its death and report counts, and the top-k keyword hits for ``query`` among its
    narratives, each with its citation title. ``index`` is the corpus' keyword index; only
    the group's segments are scored."""
    if by not in GROUPS:
        raise ValueError(f"by must be one of {GROUPS}")
    if measure not in ("report_count", "death_count", "injury_count", "malfunction_count"):
        raise ValueError("measure must be a report count")
    weight = {"report_count": F.col("mdr_report_key").isNotNull(),
              "death_count": F.col("event_type") == "Death",
              "injury_count": F.col("event_type") == "Injury",
              "malfunction_count": F.col("event_type") == "Malfunction"}[measure]
    group = computed_once(leading_value(star, by, F.coalesce(weight, F.lit(False)).cast("long")))
    counts = (star.join(F.broadcast(group), by, "left_semi").groupBy(by)
              .agg(REPORT_MEASURES["death_count"](), REPORT_MEASURES["report_count"]()))
    if by == "manufacturer_name":
        # The corpus carries no manufacturer; take the primary device's from the star.
        names = (star.where(F.col("mdr_report_key").isNotNull())
                 .select("mdr_report_key", "manufacturer_name").distinct())
        corpus_by = corpus.join(names, "mdr_report_key")
    else:
        corpus_by = corpus
    in_group = corpus_by.join(F.broadcast(group), by, "left_semi")
    question = group.select(F.lit(1).cast("bigint").alias("query_id"), F.lit(query).alias("query_text"),
                            F.lit(k).alias("k"))
    members = computed_once(in_group.select("mdr_text_key").distinct())
    scores = search.keyword_scores(index, question, among=members)
    hits = computed_once(search.search_narratives(scores, members, question, depth=k))
    cited = in_group.join(F.broadcast(hits.select("mdr_text_key")), "mdr_text_key", "left_semi")  # k rows at most
    titles = search.citation_rows(cited).select("mdr_text_key", "citation_title")
    out = (hits.join(titles, "mdr_text_key", "left").withColumn("_one", F.lit(1))
           .join(F.broadcast(counts.withColumn("_one", F.lit(1))), "_one"))
    return out.select(by, "death_count", "report_count", "rank", "mdr_text_key", "citation_title")
