"""Reconciliation and data-quality checks. Each returns its findings; none raises."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmarket.operators.curate import CORPUS_MIN_LENGTH


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side-by-side join of two one-row aggregates (a broadcast equi-join on a constant)."""
    return (left.withColumn("_one", F.lit(1))
            .join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def load_status(ledger: DataFrame) -> DataFrame:
    """Partitions and summed loaded rows per ledger status as written."""
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("partitions"),
                                        F.sum("loaded_records").alias("loaded_rows"))


def load_reconciliation(raw: DataFrame, facts: DataFrame, ledger: DataFrame, history: DataFrame
                        ) -> DataFrame:
    """One row: raw rows, fact rows, ledger LOADED total and counts, largest manifest total."""
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    fact_rows = facts.agg(F.count(F.lit(1)).alias("fact_rows"))
    led = ledger.agg(
        F.sum(F.when(F.col("status") == "LOADED", F.col("loaded_records"))).alias("control_loaded"),
        F.count_if(F.col("status") == "LOADED").alias("partitions_loaded"),
        F.count_if(F.col("status") == "FAILED").alias("partitions_failed"))
    man = history.agg(F.max("total_records").alias("manifest_total"))
    out = _one_row_join(_one_row_join(_one_row_join(raw_rows, fact_rows), led), man)
    return out.select("raw_rows", "fact_rows", "control_loaded", "partitions_loaded",
                      "partitions_failed", "manifest_total")


def store_counts(raw: DataFrame) -> DataFrame:
    """Rows stored per ``_partition``."""
    return raw.groupBy(F.col("_partition").alias("partition")).agg(F.count(F.lit(1)).alias("actual_rows"))


def partition_mismatches(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """LOADED partitions whose ledger count differs from the stored rows (absent counts 0)."""
    loaded = ledger.where(F.col("status") == "LOADED").select("partition", "loaded_records")
    joined = loaded.join(store_counts(raw), "partition", "left").withColumn(
        "actual_rows", F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint"))
    return (joined.where(~F.col("loaded_records").eqNullSafe(F.col("actual_rows")))
            .select("partition", "loaded_records", "actual_rows"))


def duplicate_keys(facts: DataFrame) -> DataFrame:
    """Report keys (null keys as one group) that occur more than once."""
    per = facts.groupBy("mdr_report_key").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"))


def surplus_rows(raw: DataFrame) -> DataFrame:
    """Rows beyond one per distinct non-null report key; every null-key row is surplus."""
    return raw.agg((F.count(F.lit(1)) - F.count_distinct("mdr_report_key")).alias("surplus_rows"))


def citation_uniqueness(corpus: DataFrame) -> DataFrame:
    """Corpus rows against distinct citation ids; duplicated_rows must be 0 to pass."""
    out = corpus.agg(F.count(F.lit(1)).alias("corpus_rows"),
                     F.count_distinct("mdr_text_key").alias("distinct_ids"))
    return out.withColumn("duplicated_rows", F.col("corpus_rows") - F.col("distinct_ids"))


def enrichment_check(enrichment: DataFrame) -> DataFrame:
    """Rows, distinct segments and distinct reports of the enrichment table."""
    return enrichment.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct("mdr_text_key").alias("distinct_segments"),
                          F.count_distinct("mdr_report_key").alias("distinct_reports"))


def child_row_counts(tables: dict[str, DataFrame], fact_name: str = "fact_adverse_event") -> DataFrame:
    """Row count of each curated table and its ratio to the fact table (reported, not asserted)."""
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    fact = counts.where(F.col("table_name") == fact_name).select(F.col("rows").alias("_fact"))
    out = counts.withColumn("_one", F.lit(1)).join(F.broadcast(fact.withColumn("_one", F.lit(1))), "_one",
                                                   "left")
    return out.select("table_name", "rows",
                      F.try_divide(F.col("rows").cast("double"), F.col("_fact")).alias("ratio_to_fact"))


def quality_metrics(facts: DataFrame, measured_at: dt.datetime) -> DataFrame:
    """Four daily measurements of the fact table in long form, stamped ``measured_at``."""
    key = F.col("mdr_report_key")
    wide = facts.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count(key) - F.count_distinct(key)).alias("duplicate_count"),
        F.count_if(F.col("event_type").isNull()).alias("null_count_event_type"),
        F.count_if(F.col("date_received").isNull()).alias("null_count_date_received"))
    long = wide.unpivot([], ["row_count", "duplicate_count", "null_count_event_type",
                             "null_count_date_received"], "metric_name", "value")
    return long.select("metric_name", F.col("value").cast("bigint").alias("value"),
                       F.lit(measured_at).cast("timestamp").alias("measured_at"))


def labelled_agreement(labels: DataFrame) -> DataFrame:
    """Per reviewer, the share of labels equal to the latest label of the same segment.

    Labels given before a segment's latest are also counted apart: a segment's only label always agrees.
    """
    labels = labels.distinct()
    newest = labels.groupBy("mdr_text_key").agg(
        F.max("labeled_at").alias("_at"),
        F.min_by("failure_mode", F.struct(-F.unix_micros(F.col("labeled_at").cast("timestamp")), "failure_mode")).alias("_mode"),
        F.min_by("severity_bucket", F.struct(-F.unix_micros(F.col("labeled_at").cast("timestamp")), "severity_bucket")).alias("_severity"))
    judged = labels.join(newest, "mdr_text_key")
    same, superseded = F.col("failure_mode") == F.col("_mode"), F.col("labeled_at") < F.col("_at")
    out = judged.groupBy("labeled_by").agg(
        F.count(F.lit(1)).alias("label_count"), F.count_if(same).alias("failure_mode_agreed"),
        F.count_if(F.col("severity_bucket") == F.col("_severity")).alias("severity_agreed"),
        F.count_if(superseded).alias("superseded_count"), F.count_if(superseded & same).alias("superseded_agreed"))
    return out.select("labeled_by", "label_count", "failure_mode_agreed", "severity_agreed",
                      (F.col("failure_mode_agreed") / F.col("label_count")).alias("failure_mode_agreement"),
                      (F.col("severity_agreed") / F.col("label_count")).alias("severity_agreement"),
                      "superseded_count", "superseded_agreed")


def verify_load(raw: DataFrame, narratives: DataFrame, facts: DataFrame, ledger: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """The checks a load must pass before its tables are used: what is there against what should be.

    ``manifest_files`` lists the newest manifest's files with their declared counts. A failed
    check is reported and undoes nothing.
    """
    def total(df: DataFrame, value: Column) -> Column:
        return df.agg(F.coalesce(value, F.lit(0)).cast("bigint")).scalar()

    rows = total(raw, F.count(F.lit(1)))
    searchable = narratives.where(F.col("narrative_length") >= CORPUS_MIN_LENGTH)
    none = F.lit(0).cast("bigint")
    checks = {
        "manifest_total": (rows, total(manifest_files, F.sum("records"))),
        "ledger_total": (rows, total(ledger.where(F.col("status") == "LOADED"), F.sum("loaded_records"))),
        "unloaded_partitions": (total(ledger, F.count_if(~F.col("status").eqNullSafe("LOADED"))), none),
        "mismatched_partitions": (total(partition_mismatches(raw, ledger), F.count(F.lit(1))), none),
        "duplicate_keys": (duplicate_keys(facts).scalar(), none),
        "citation_ids": (total(searchable, F.count_distinct("mdr_text_key")), total(searchable, F.count(F.lit(1)))),
    }
    listed = F.array(*[F.struct(F.lit(name).alias("check_name"), actual.alias("actual"), expected.alias("expected"))
                       for name, (actual, expected) in checks.items()])
    return raw.sparkSession.range(1).select(F.inline(listed)).withColumn("passed", F.col("actual") == F.col("expected"))
