"""Grain-safe safety metrics over the event and problem stars.

Report-grain measures (``report_count``, the event-type counts, ``avg_reporting_lag``)
are computed on ``event_star``, one row per fact row. Problem-grain measures
(``affected_report_count``) are computed on ``problem_star``. Mixing the grains in one
grouping would count a report once per listed problem, so a report-grain measure
grouped by ``device_problem`` is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_DIMENSIONS = ["event_type", "report_year", "report_source_code", "reporter_occupation",
                     "date_received"]
DEVICE_DIMENSIONS = ["brand_name", "generic_name", "product_code", "device_class", "medical_specialty",
                     "manufacturer_name"]
PATIENT_DIMENSIONS = ["patient_sex"]
PROBLEM_DIMENSIONS = ["device_problem"]
DIMENSIONS = REPORT_DIMENSIONS + DEVICE_DIMENSIONS + PROBLEM_DIMENSIONS + PATIENT_DIMENSIONS

LAG_MIN, LAG_MAX = 0, 3650


def report_count() -> Column:
    """Rows with a non-null report key; repeated fact rows count again."""
    return F.count("mdr_report_key").alias("report_count")


def _type_count(value: str, name: str) -> Column:
    return F.count_if(F.col("event_type") == value).alias(name)


def death_count() -> Column:
    return _type_count("Death", "death_count")


def injury_count() -> Column:
    return _type_count("Injury", "injury_count")


def malfunction_count() -> Column:
    return _type_count("Malfunction", "malfunction_count")


def event_type_counts() -> list[Column]:
    """Exact, case-sensitive matches: 'malfunction' counts in none."""
    return [death_count(), injury_count(), malfunction_count()]


def avg_reporting_lag() -> Column:
    """Mean lag over rows with a lag from 0 to 3,650 days; other rows still count in report_count."""
    lag = F.col("reporting_lag_days")
    return F.avg(F.when(lag.between(LAG_MIN, LAG_MAX), lag)).alias("avg_reporting_lag")


def affected_report_count() -> Column:
    """Distinct reports citing a problem; not additive across problems."""
    return F.count_distinct("mdr_report_key").alias("affected_report_count")


REPORT_MEASURES = {
    "report_count": report_count,
    "death_count": death_count,
    "injury_count": injury_count,
    "malfunction_count": malfunction_count,
    "avg_reporting_lag": avg_reporting_lag,
}
PROBLEM_MEASURES = {"affected_report_count": affected_report_count}


def metrics(star: DataFrame, problem_star: DataFrame | None, measures, by=(), where: Column | None = None
            ) -> DataFrame:
    """Any report- or problem-grain measures grouped by any known dimensions.

    Report measures are aggregated on ``star`` and problem measures on ``problem_star``;
    when both are asked, each grain is aggregated on its own and the results are joined
    on the grouping keys with null-safe equality.
    """
    measures = list(measures)
    by = list(by)
    unknown = [m for m in measures if m not in REPORT_MEASURES and m not in PROBLEM_MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    bad_dims = [d for d in by if d not in DIMENSIONS]
    if bad_dims:
        raise ValueError(f"unknown dimensions: {bad_dims}")
    report_m = [m for m in measures if m in REPORT_MEASURES]
    problem_m = [m for m in measures if m in PROBLEM_MEASURES]
    if report_m and any(d in PROBLEM_DIMENSIONS for d in by):
        raise ValueError("report-grain measures cannot be grouped by device_problem: "
                         "a report would count once per listed problem")
    parts = []
    if report_m:
        s = star if where is None else star.where(where)
        parts.append(s.groupBy(*by).agg(*[REPORT_MEASURES[m]() for m in report_m]))
    if problem_m:
        if problem_star is None:
            raise ValueError("problem-grain measures need problem_star")
        missing = [d for d in by if d not in problem_star.columns]
        if missing:
            raise ValueError(f"dimensions not on problem_star: {missing}")
        p = problem_star if where is None else problem_star.where(where)
        parts.append(p.groupBy(*by).agg(*[PROBLEM_MEASURES[m]() for m in problem_m]))
    if len(parts) == 1:
        return parts[0].select(*by, *measures)
    left, right = parts
    if not by:
        # Two one-row results: stack them and keep each measure's single value.
        stacked = left.unionByName(right, allowMissingColumns=True)
        return stacked.agg(*[F.max(m).alias(m) for m in measures])
    # Both sides may come from one star, so the right side's keys are renamed first.
    right = right.select(*[F.col(d).alias(f"_r_{d}") for d in by], *problem_m)
    cond = [F.col(d).eqNullSafe(F.col(f"_r_{d}")) for d in by]
    joined = left.join(right, cond, "full")
    keys = [F.coalesce(F.col(d), F.col(f"_r_{d}")).alias(d) for d in by]
    return joined.select(*keys, *[F.col(m) for m in measures])


def report_metrics(star: DataFrame, by=("device_class", "patient_sex")) -> DataFrame:
    """All report-grain measures by the given dimensions (nulls form their own groups)."""
    return metrics(star, None, list(REPORT_MEASURES), by=by)


def affected_reports_by_problem(problem_star: DataFrame) -> DataFrame:
    """Distinct reports and rows per problem, plus a null-problem row of totals over all rows."""
    per = problem_star.groupBy("device_problem").agg(
        F.count_distinct("mdr_report_key").alias("affected_report_count"),
        F.count(F.lit(1)).alias("problem_rows"))
    total = problem_star.agg(
        F.count_distinct("mdr_report_key").alias("affected_report_count"),
        F.count(F.lit(1)).alias("problem_rows")).select(
        F.lit(None).cast("string").alias("device_problem"), "affected_report_count", "problem_rows")
    return per.unionByName(total)
