"""Profiling: volumes, distributions, completeness, cardinality, text and lag profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmarket.functions.parsing import blank_label, pct
from postmarket.operators.ranking import top_k

PLAUSIBLE_LAG_MAX = 36500
USABLE_TEXT_MIN = 20


def _with_share(counts: DataFrame, n: str = "n", digits: int = 2) -> DataFrame:
    """Adds ``pct``, 100 * n over the sum of n, from a one-row broadcast total."""
    total = counts.agg(F.sum(n).alias("_total")).withColumn("_one", F.lit(1))
    out = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one", "left")
    return out.withColumn("pct", pct(F.col(n), F.col("_total"), digits)).drop("_one", "_total")


def volume_by_year(facts: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Fact rows per report year, the null year included; ``years`` keeps a range and drops null."""
    f = facts if years is None else facts.where(F.col("report_year").between(*years))
    return f.groupBy("report_year").agg(F.count(F.lit(1)).alias("mdr_count"))


def event_type_distribution(facts: DataFrame) -> DataFrame:
    """Rows and percent of all rows per event type; null and '' become ``(blank)``."""
    counts = facts.groupBy(blank_label(F.col("event_type")).alias("event_type")).agg(
        F.count(F.lit(1)).alias("n"))
    return _with_share(counts)


def completeness(facts: DataFrame) -> DataFrame:
    """Total rows and percent missing of event type (null or ''), received date and manufacturer."""
    total = F.count(F.lit(1))
    et = F.col("event_type")
    return facts.agg(
        total.alias("total"),
        pct(F.count_if(et.isNull() | (et == "")), total).alias("pct_null_event_type"),
        pct(F.count_if(F.col("date_received").isNull()), total).alias("pct_null_date_received"),
        pct(F.count_if(F.col("manufacturer_name").isNull()), total).alias("pct_null_manufacturer"),
    )


def device_cardinality(devices: DataFrame) -> DataFrame:
    """Exact distinct non-null product codes, brands, device manufacturers and specialties."""
    return devices.agg(
        F.count_distinct("product_code").alias("distinct_product_codes"),
        F.count_distinct("brand_name").alias("distinct_brands"),
        F.count_distinct("device_manufacturer_name").alias("distinct_device_mfrs"),
        F.count_distinct("medical_specialty").alias("distinct_specialties"),
    )


def top_specialties(devices: DataFrame, k: int = 20, exclude=()) -> DataFrame:
    """Specialties ranked by device rows (not distinct reports), skipping ``exclude``."""
    d = devices.where(F.col("medical_specialty").isNotNull())
    if exclude:
        d = d.where(~F.col("medical_specialty").isin(list(exclude)))
    agg = d.groupBy("medical_specialty").agg(F.count(F.lit(1)).alias("mdr_count"))
    ranked = top_k(agg, k, [F.col("mdr_count").desc(), F.col("medical_specialty").asc()])
    return ranked.select(F.col("rank").cast("int"), "medical_specialty", "mdr_count")


def narrative_profile(narratives: DataFrame) -> DataFrame:
    """Per text type: segments, rounded mean length, exact median length, percent redacted."""
    n = F.count(F.lit(1))
    return narratives.groupBy("text_type_code").agg(
        n.alias("segments"),
        F.round(F.avg("narrative_length"), 0).alias("avg_len"),
        F.median("narrative_length").cast("double").alias("median_len"),
        pct(F.count_if(F.col("redaction_flag")), n).alias("pct_redacted"),
    )


def reporting_lag_profile(facts: DataFrame) -> DataFrame:
    """Received-date range, rounded mean and exact median over lags of 0 to 36,500 days."""
    f = facts.where(F.col("reporting_lag_days").between(0, PLAUSIBLE_LAG_MAX))
    return f.agg(
        F.min("date_received").alias("earliest_report"),
        F.max("date_received").alias("latest_report"),
        F.round(F.avg("reporting_lag_days"), 0).alias("avg_lag_days"),
        F.median("reporting_lag_days").cast("double").alias("median_lag_days"),
    )


def event_mix_by_year(facts: DataFrame, years: tuple[int, int] = (2010, 2026)) -> DataFrame:
    """Rows per report year and event type (blanks grouped) over an inclusive year range."""
    return (facts.where(F.col("report_year").between(*years))
            .groupBy("report_year", blank_label(F.col("event_type")).alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def quarterly_growth(facts: DataFrame) -> DataFrame:
    """Reports per received quarter (gaps filled with 0) and growth over the previous quarter."""
    q = F.trunc(F.col("date_received"), "quarter")
    counts = (facts.where(F.col("date_received").isNotNull())
              .groupBy(q.alias("quarter_start")).agg(F.count(F.lit(1)).alias("report_count")))
    span = counts.agg(F.min("quarter_start").alias("lo"), F.max("quarter_start").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTHS")))
                           .alias("quarter_start"))
    filled = (calendar.join(counts, "quarter_start", "left")
              .withColumn("report_count", F.coalesce("report_count", F.lit(0)).cast("bigint")))
    # One row per calendar quarter: a few hundred rows at most, so one ordered window is cheap.
    w = Window.orderBy("quarter_start")
    prev = F.lag("report_count").over(w)
    out = filled.withColumn("prev_count", prev)
    growth = F.when(F.col("prev_count") != 0,
                    pct(F.col("report_count") - F.col("prev_count"), F.col("prev_count")))
    return out.withColumn("growth_pct", growth)


def field_missing_rates(facts: DataFrame, devices: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows missing each key field (null or exactly ''), per curated table."""
    specs = [
        ("fact_adverse_event", facts, ["event_type", "date_received", "manufacturer_name",
                                       "product_problem_flag"]),
        ("dim_device", devices, ["product_code", "brand_name", "device_class", "medical_specialty"]),
        ("patient_outcome", patients, ["patient_sex", "patient_age", "outcome_codes"]),
    ]
    parts = []
    for table, df, fields in specs:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for f in fields:
            c = F.col(f)
            blank = c.isNull() | (c.cast("string") == "")
            aggs.append(F.count_if(blank).alias(f))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{f}', `{f}`" for f in fields)
        long = wide.selectExpr("rows", f"stack({len(fields)}, {stack}) AS (field, missing)")
        parts.append(long.select(F.lit(table).alias("table_name"), "field", "rows",
                                 F.col("missing").cast("bigint").alias("missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("pct_missing", pct(F.col("missing"), F.col("rows")))


def device_class_distribution(star: DataFrame) -> DataFrame:
    """Reports per primary-device class (null its own group) with percent of all rows."""
    return _with_share(star.groupBy("device_class").agg(F.count(F.lit(1)).alias("n")))


def source_distribution(facts: DataFrame) -> DataFrame:
    """Reports per report source code (null its own group) with percent of all rows."""
    return _with_share(facts.groupBy("report_source_code").agg(F.count(F.lit(1)).alias("n")))


def usable_text_share(narratives: DataFrame) -> DataFrame:
    """Per text type: segments, those of searchable length, and their percent."""
    n = F.count(F.lit(1))
    usable = F.count_if(F.col("narrative_length") >= USABLE_TEXT_MIN)
    return narratives.groupBy("text_type_code").agg(
        n.alias("segments"), usable.alias("usable"), pct(usable, n).alias("pct_usable"))


def primary_device_loss(devices: DataFrame, primary: DataFrame) -> DataFrame:
    """How much device detail the one-primary-device view hides (one row)."""
    d = devices.where(F.col("mdr_report_key").isNotNull())
    per_key = d.groupBy("mdr_report_key").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_distinct("brand_name").alias("brands"),
        F.count_distinct("device_manufacturer_name").alias("mfrs"))
    multi = per_key.agg(
        F.count_if(F.col("devices") > 1).alias("multi_device_reports"),
        F.count_if(F.col("brands") > 1).alias("multi_brand_reports"),
        F.count_if(F.col("mfrs") > 1).alias("multi_mfr_reports"))
    pairs = d.where(F.col("brand_name").isNotNull()).select("mdr_report_key", "brand_name").distinct()
    p = primary.where(F.col("mdr_report_key").isNotNull()).select(
        "mdr_report_key", F.col("brand_name").alias("primary_brand"))
    joined = pairs.join(p, "mdr_report_key", "left")
    hidden = F.col("primary_brand").isNull() | (F.col("primary_brand") != F.col("brand_name"))
    brand = joined.agg(F.count(F.lit(1)).alias("brand_pairs"),
                       F.count_if(hidden).alias("hidden_brand_pairs"))
    out = multi.withColumn("_one", F.lit(1)).join(F.broadcast(brand.withColumn("_one", F.lit(1))), "_one")
    return out.select("multi_device_reports", "multi_brand_reports", "multi_mfr_reports",
                      "brand_pairs", "hidden_brand_pairs",
                      pct(F.col("hidden_brand_pairs"), F.col("brand_pairs"), 4).alias("pct_hidden"))


def approx_device_cardinality(devices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct counts by HyperLogLog++ in one pass; ``rsd`` 0.01 keeps errors well under 5%."""
    return devices.agg(
        F.approx_count_distinct("product_code", rsd).alias("distinct_product_codes"),
        F.approx_count_distinct("brand_name", rsd).alias("distinct_brands"),
        F.approx_count_distinct("device_manufacturer_name", rsd).alias("distinct_device_mfrs"),
        F.approx_count_distinct("medical_specialty", rsd).alias("distinct_specialties"),
    )


QUANTILES = (0.25, 0.5, 0.9, 0.99)


def approx_lag_quantiles(facts: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Lag quantiles over plausible lags by a mergeable sketch (rank error about 1/accuracy)."""
    lag = F.col("reporting_lag_days")
    f = facts.where(lag.between(0, PLAUSIBLE_LAG_MAX))
    qs = list(quantiles)
    sketch = f.agg(F.percentile_approx(lag, qs, accuracy).alias("q"))
    # With no qualifying lag the sketch is null; every quantile then reports null.
    values = F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("int"), len(qs)))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), values.alias("lag"))
    return sketch.select(F.explode(pairs).alias("p")).select(
        F.col("p")["quantile"].cast("double").alias("quantile"),
        F.col("p")["lag"].cast("int").alias("lag_days"))


def approx_affected_reports(problem_star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reports per problem by HyperLogLog++, one partial sketch per task."""
    return (problem_star.where(F.col("device_problem").isNotNull()).groupBy("device_problem")
            .agg(F.approx_count_distinct("mdr_report_key", rsd).alias("affected_report_count")))
