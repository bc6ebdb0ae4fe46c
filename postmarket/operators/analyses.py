"""Surveillance analyses over the event and problem stars: trends, rankings, peers, spikes.

The leading product code of an analysis is computed by Spark as a one-row DataFrame
and joined in, so the parameter never passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmarket.operators.metrics import event_type_counts, report_count
from postmarket.operators.ranking import computed_once, leading_value, top_k

GRAINS = {"year": "year", "quarter": "quarter", "month": "month"}
GRAIN_MONTHS = {"year": 12, "quarter": 3, "month": 1}


def _period(c, grain: str):
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    return F.trunc(c, GRAINS[grain])


def leading_product_code(star: DataFrame) -> DataFrame:
    """The non-null product code with the most event_star rows, ties to the smallest code."""
    return leading_value(star, "product_code")


def _for_code(star: DataFrame, code: DataFrame) -> DataFrame:
    return star.join(F.broadcast(code), "product_code", "left_semi")


def _where(df: DataFrame, where) -> DataFrame:
    return df if where is None else df.where(where)


def event_counts_by_year(star: DataFrame, code: DataFrame | None = None, where=None) -> DataFrame:
    """Report, death, injury and malfunction counts per report year for one product code."""
    star = _where(star, where)
    code = leading_product_code(star) if code is None else code
    return (_for_code(star, code).groupBy("report_year")
            .agg(report_count(), *event_type_counts()))


def recent_report_count(star: DataFrame, as_of: dt.date, years: int = 2,
                        code: DataFrame | None = None, where=None) -> DataFrame:
    """Reports per event type for one product code, received in the trailing ``years``."""
    if years <= 0:
        raise ValueError("years must be positive")
    star = _where(star, where)
    code = leading_product_code(star) if code is None else code
    end = F.lit(as_of)
    start = F.add_months(end, -12 * years)
    return (_for_code(star, code).where(F.col("date_received").between(start, end))
            .groupBy("event_type").agg(report_count()))


def report_trend(star: DataFrame, grain: str = "quarter", code: DataFrame | None = None,
                 where=None) -> DataFrame:
    """Total and event-type report counts per period for one product code."""
    star = _where(star, where)
    code = leading_product_code(star) if code is None else code
    return (_for_code(star, code).where(F.col("date_received").isNotNull())
            .groupBy(_period(F.col("date_received"), grain).alias("period_start"))
            .agg(report_count(), *event_type_counts()))


def top_manufacturers(star: DataFrame, k: int = 10, where=None) -> DataFrame:
    """Primary-device manufacturers ranked by report count (names exactly as written)."""
    agg = (_where(star, where).where(F.col("manufacturer_name").isNotNull())
           .groupBy("manufacturer_name").agg(report_count()))
    ranked = top_k(agg, k, [F.col("report_count").desc(), F.col("manufacturer_name").asc()])
    return ranked.select(F.col("rank").cast("int"), "manufacturer_name", "report_count")


def top_problems(problem_star: DataFrame, k: int = 10, where=None) -> DataFrame:
    """Device problems ranked by the number of distinct reports citing them."""
    agg = (_where(problem_star, where).where(F.col("device_problem").isNotNull()).groupBy("device_problem")
           .agg(F.count_distinct("mdr_report_key").alias("affected_report_count")))
    ranked = top_k(agg, k, [F.col("affected_report_count").desc(), F.col("device_problem").asc()])
    return ranked.select(F.col("rank").cast("int"), "device_problem", "affected_report_count")


def _affected(problems: DataFrame, reports: DataFrame, by: str) -> DataFrame:
    """Distinct reports citing each device problem, for each value of a report attribute.

    Reports and problems are reduced to distinct pairs first, so repeated rows and versions add nothing.
    """
    cited = problems.where(F.col("device_problem").isNotNull()).select("mdr_report_key", "device_problem").distinct()
    return (cited.join(reports.select("mdr_report_key", by).distinct(), "mdr_report_key")
            .groupBy(by, "device_problem").agg(F.count(F.lit(1)).alias("affected_report_count")))


def problem_trend(problems: DataFrame, star: DataFrame, grain: str = "quarter", code: DataFrame | None = None) -> DataFrame:
    """Reports affected by each device problem per period, for one product code."""
    reports = _for_code(star, leading_product_code(star) if code is None else code).where(F.col("date_received").isNotNull())
    reports = reports.select("mdr_report_key", _period(F.col("date_received"), grain).alias("period_start"))
    return _affected(problems, reports, "period_start").select("device_problem", "period_start", "affected_report_count")


def brand_problem_matrix(problems: DataFrame, star: DataFrame, code: DataFrame | None = None) -> DataFrame:
    """Reports affected by each device problem per brand, for one product code."""
    return _affected(problems, _for_code(star, leading_product_code(star) if code is None else code), "brand_name")


def manufacturer_name_variants(facts: DataFrame, devices: DataFrame) -> DataFrame:
    """Spellings of a manufacturer that differ only by case or trailing blanks, with their reports.

    Names on reports and on devices are kept apart.
    """
    names = (facts.select(F.lit("report").alias("source"), "manufacturer_name", "mdr_report_key")
             .union(devices.select(F.lit("device"), "device_manufacturer_name", "mdr_report_key"))
             .where(F.col("manufacturer_name").isNotNull()).distinct()
             .withColumn("firm_name", F.lower(F.regexp_replace("manufacturer_name", " +$", ""))))
    firms = (names.groupBy("source", "firm_name").agg(
        F.count_distinct("mdr_report_key").alias("firm_report_count"), F.count_distinct("manufacturer_name").alias("_spellings"))
        .where(F.col("_spellings") > 1))
    spellings = names.groupBy("source", "firm_name", "manufacturer_name").agg(F.count("mdr_report_key").alias("report_count"))
    return spellings.join(firms, ["source", "firm_name"]).select(
        "source", "firm_name", "manufacturer_name", "report_count", "firm_report_count")


def outcome_values(outcome_codes):
    """String elements of an outcome JSON array; nested arrays contribute their elements."""
    outer = F.from_json(outcome_codes, "array<string>")
    return F.flatten(F.transform(outer, lambda e: F.when(
        e.startswith("[") & e.endswith("]"), F.coalesce(F.from_json(e, "array<string>"), F.array(e))
    ).otherwise(F.array(e))))


def outcome_breakdown(star: DataFrame, patients: DataFrame, code: DataFrame | None = None) -> DataFrame:
    """Distinct cohort reports per patient outcome; the cohort is one product code's reports."""
    code = leading_product_code(star) if code is None else code
    cohort = (_for_code(star, code).where(F.col("mdr_report_key").isNotNull())
              .select("mdr_report_key").distinct())
    rows = patients.join(cohort, "mdr_report_key", "left_semi")
    vals = rows.select("mdr_report_key", F.explode(outcome_values(F.col("outcome_codes"))).alias("outcome"))
    return (vals.where(F.col("outcome").isNotNull()).groupBy("outcome")
            .agg(F.count_distinct("mdr_report_key").alias("report_count")))


def peer_comparison(star: DataFrame, problems: DataFrame, code: DataFrame | None = None) -> DataFrame:
    """Event-type mix, share and problem reports for each brand of one product code.

    ``problems`` has a row for every problem that a report lists.
    """
    reports = _for_code(star, computed_once(leading_product_code(star) if code is None else code))
    with_problem = problems.select(F.col("mdr_report_key").alias("_with_problem")).distinct()
    per_brand = (reports.join(with_problem, F.col("mdr_report_key") == F.col("_with_problem"), "left").groupBy("brand_name")
                 .agg(report_count(), *event_type_counts(), F.count_distinct("_with_problem").alias("problem_report_count")))
    # The total is a single row, so it travels to every task as a broadcast.
    total = reports.agg(report_count().alias("_total")).withColumn("_one", F.lit(1))
    return per_brand.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one", "left").select(
        "brand_name", "report_count", "death_count", "injury_count", "malfunction_count",
        F.try_divide(F.col("report_count").cast("double"), F.col("_total")).alias("report_share"), "problem_report_count")


def report_spikes(star: DataFrame, by: str = "product_code", grain: str = "quarter", lookback: int = 4
                  ) -> DataFrame:
    """Periods ranked per group by the rise of their report count (see ``spikes``)."""
    base = star.where(F.col(by).isNotNull() & F.col("date_received").isNotNull()
                      & F.col("mdr_report_key").isNotNull())
    counts = base.groupBy(by, _period(F.col("date_received"), grain).alias("period_start")).agg(
        F.count(F.lit(1)).alias("report_count"))
    return spikes(counts, by, "report_count", grain, lookback)


def problem_spikes(problems: DataFrame, facts: DataFrame, grain: str = "quarter", lookback: int = 4) -> DataFrame:
    """Periods ranked per device problem by the rise of the reports that cite it (see ``spikes``)."""
    received = facts.where(F.col("date_received").isNotNull()).select(
        "mdr_report_key", _period(F.col("date_received"), grain).alias("period_start"))
    return spikes(_affected(problems, received, "period_start"), "device_problem", "affected_report_count", grain, lookback)


def spikes(counts: DataFrame, by: str, measure: str, grain: str = "quarter", lookback: int = 4) -> DataFrame:
    """Periods ranked per group by their rise over the mean of the ``lookback`` previous periods.

    ``counts`` has one row per group and ``period_start``. Every period from a group's first
    to its last appears (empty ones count 0); periods with fewer than ``lookback``
    predecessors are not returned.
    """
    if lookback <= 0:
        raise ValueError("lookback must be positive")
    step = F.expr(f"INTERVAL {GRAIN_MONTHS[grain]} MONTHS")
    spans = counts.groupBy(by).agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    calendar = spans.select(by, F.explode(F.sequence("lo", "hi", step)).alias("period_start"))
    filled = (calendar.join(counts, [by, "period_start"], "left")
              .withColumn(measure, F.coalesce(measure, F.lit(0)).cast("bigint")))
    w = Window.partitionBy(by).orderBy("period_start")
    trailing = (filled
                .withColumn("trailing_mean", F.avg(measure).over(w.rowsBetween(-lookback, -1)))
                .withColumn("_n", F.row_number().over(w) - 1)
                .where(F.col("_n") >= lookback)
                .withColumn("rise", F.col(measure) - F.col("trailing_mean")))
    r = Window.partitionBy(by).orderBy(F.col("rise").desc(), F.col("period_start").asc())
    return trailing.select(by, "period_start", measure, "trailing_mean", "rise",
                           F.row_number().over(r).alias("rank"))


def co_reported_manufacturers(devices: DataFrame) -> DataFrame:
    """Unordered pairs of different manufacturers named on the same report, with report counts.

    Each (report, manufacturer) pair is made distinct first, so repeated devices and rows
    do not add. The pairing is an equi-join on the report key; adaptive execution splits
    a report key that holds an outsized share of rows.
    """
    names = (devices.where(F.col("mdr_report_key").isNotNull() & F.col("device_manufacturer_name").isNotNull())
             .select("mdr_report_key", F.col("device_manufacturer_name").alias("m")).distinct())
    a = names.select("mdr_report_key", F.col("m").alias("manufacturer_a"))
    b = names.select("mdr_report_key", F.col("m").alias("manufacturer_b"))
    pairs = a.join(b, "mdr_report_key").where(F.col("manufacturer_a") < F.col("manufacturer_b"))
    return pairs.groupBy("manufacturer_a", "manufacturer_b").agg(F.count(F.lit(1)).alias("report_count"))
