"""Safety signals over distinct reports: problem counts by dimension, hazards, device profiles.

A report is a distinct non-null report key. Repeated rows, repeated problems and further
versions of a report never add to a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmarket.operators.analyses import outcome_values
from postmarket.operators.metrics import DEVICE_DIMENSIONS, PATIENT_DIMENSIONS, REPORT_DIMENSIONS, event_type_counts, report_count

EVENT_COUNTS = {"death_count": "Death", "injury_count": "Injury", "malfunction_count": "Malfunction"}


def cited_problems(problems: DataFrame) -> DataFrame:
    """Distinct (report, device problem) pairs."""
    return (problems.where(F.col("mdr_report_key").isNotNull() & F.col("device_problem").isNotNull())
            .select("mdr_report_key", "device_problem").distinct())


def problem_reports_by_dimension(problems: DataFrame, star: DataFrame) -> DataFrame:
    """Reports citing any device problem, for each value of each report, device, patient and problem dimension.

    A report whose versions differ counts under each of its values, so counts must not be
    summed. Null values have a row of their own.
    """
    cited = cited_problems(problems)
    attributes = star.join(cited.select("mdr_report_key").distinct(), "mdr_report_key", "left_semi")
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in REPORT_DIMENSIONS + DEVICE_DIMENSIONS + PATIENT_DIMENSIONS])
    # The rows are already spread by report key, so making them distinct needs no further shuffle.
    values = attributes.select("mdr_report_key", F.inline(pairs)).distinct()
    named = cited.select("mdr_report_key", F.lit("device_problem").alias("dimension"), F.col("device_problem").alias("value"))
    counts = [v.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("affected_report_count")) for v in (values, named)]
    return counts[0].unionByName(counts[1])


def hazard_signals(problems: DataFrame, star: DataFrame) -> DataFrame:
    """Reports, severity and reporting ratio of every device problem of every product code.

    ``reporting_ratio`` is the problem's share of the code's reports over its share of all
    other codes' reports; null when no other code's report lists the problem. It compares
    reports and says nothing about incidence.
    """
    severity = [F.max(F.coalesce(F.col("event_type") == value, F.lit(False))).alias(name)
                for name, value in EVENT_COUNTS.items()]
    reports = (star.where(F.col("mdr_report_key").isNotNull() & F.col("product_code").isNotNull())
               .groupBy("mdr_report_key", "product_code").agg(*severity))
    cited = cited_problems(problems)
    signals = cited.join(reports, "mdr_report_key").groupBy("product_code", "device_problem").agg(
        F.count(F.lit(1)).alias("affected_report_count"), *[F.count_if(F.col(name)).alias(name) for name in EVENT_COUNTS])
    per_code = (reports.join(cited, "mdr_report_key", "left_semi")
                .groupBy("product_code").agg(F.count(F.lit(1)).alias("_code")))
    total = per_code.agg(F.sum("_code").alias("_all")).withColumn("_one", F.lit(1))
    sized = per_code.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")
    affected = F.col("affected_report_count")
    elsewhere = F.sum(affected).over(Window.partitionBy("device_problem")) - affected
    ratio = F.try_divide(affected / F.col("_code"), F.try_divide(elsewhere, F.col("_all") - F.col("_code")))
    return signals.join(sized, "product_code").select(
        "product_code", "device_problem", "affected_report_count", *EVENT_COUNTS, ratio.alias("reporting_ratio"))


def _leading(pairs: DataFrame, value: str, name: str) -> DataFrame:
    """Per product code the value found on most reports (ties to the smallest) and their number."""
    counts = pairs.groupBy("product_code", value).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("product_code").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col(value).alias("v"))).alias("b"))
    return best.select("product_code", F.col("b.v").alias(name), (-F.col("b.n")).alias(f"{name}_reports"))


def device_safety_profiles(star: DataFrame, problems: DataFrame, patients: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row per product code: report counts, period, leading problem and outcome, and a narrative to cite.

    The narrative is the smallest segment key among the code's reports that list the leading problem.
    """
    coded = star.where(F.col("product_code").isNotNull())
    counts = coded.groupBy("product_code").agg(
        report_count(), *event_type_counts(), F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"))
    reports = coded.where(F.col("mdr_report_key").isNotNull()).select("mdr_report_key", "product_code").distinct()
    cited = cited_problems(problems).join(reports, "mdr_report_key")
    outcomes = (patients.select("mdr_report_key", F.explode(outcome_values(F.col("outcome_codes"))).alias("outcome"))
                .where(F.col("outcome").isNotNull()).distinct().join(reports, "mdr_report_key"))
    top_problem = _leading(cited, "device_problem", "top_problem")
    examples = (cited.join(top_problem.select("product_code", F.col("top_problem").alias("device_problem")),
                           ["product_code", "device_problem"], "left_semi")
                .join(corpus.select("mdr_report_key", "mdr_text_key"), "mdr_report_key")
                .groupBy("product_code").agg(F.min("mdr_text_key").alias("example_text_key")))
    joined = counts
    for part in (top_problem, _leading(outcomes, "outcome", "top_outcome"), examples):
        joined = joined.join(part, "product_code", "left")
    none = F.lit(0).cast("bigint")
    return joined.select(
        *counts.columns, "top_problem", F.coalesce("top_problem_reports", none).alias("top_problem_reports"),
        "top_outcome", F.coalesce("top_outcome_reports", none).alias("top_outcome_reports"), "example_text_key")
