"""Entry points over a tables folder: curated tables, metrics, analyses, profiles, checks.

Each function takes a Spark session and the folder holding the input Parquet tables,
and returns a lazy DataFrame. ``peer_comparison`` first writes the one product code it is about,
``current_reports`` the tables it describes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postmarket.jobs.common import curated
from postmarket.operators import analyses, metrics, profile, quality, signals, versions
from postmarket.operators.curate import FACT_COLUMNS
from postmarket.plans.refresh import CuratedStore
from postmarket.session import checkpoint_root, new_workspace
from postmarket.sources.tables import read_table

AS_OF = dt.date(2026, 12, 6)


# Curated tables ---------------------------------------------------------------------------

def fact_adverse_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).facts.select(*FACT_COLUMNS)


def dim_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).devices


def event_narrative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).narratives


def patient_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).patients


def bridge_device_problem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).problems


def device_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).primary_device


def patient_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).primary_patient


def narrative_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).enriched


def search_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).corpus


def event_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).star


def problem_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir).problem_star


# Metrics and analyses ---------------------------------------------------------------------

def event_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death, injury and malfunction report counts by year for the most-reported product code."""
    return analyses.event_counts_by_year(curated(spark, tables_dir).star)


def report_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-grain measures by device class and patient sex."""
    return metrics.report_metrics(curated(spark, tables_dir).star, by=("device_class", "patient_sex"))


def affected_reports_by_problem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.affected_reports_by_problem(curated(spark, tables_dir).problem_star)


def recent_report_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.recent_report_count(curated(spark, tables_dir).star, as_of=AS_OF, years=2)


def report_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.report_trend(curated(spark, tables_dir).star, grain="quarter")


def top_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_manufacturers(curated(spark, tables_dir).star, k=10)


def top_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.top_problems(curated(spark, tables_dir).problem_star, k=10)


def outcome_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return analyses.outcome_breakdown(c.star, c.patients)


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return analyses.peer_comparison(c.star, c.problems)


def report_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.report_spikes(curated(spark, tables_dir).star, by="product_code", grain="quarter",
                                  lookback=4)


def co_reported_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.co_reported_manufacturers(
        curated(spark, tables_dir).devices_with(["device_manufacturer_name"]))


# Profiles ---------------------------------------------------------------------------------

def volume_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.volume_by_year(curated(spark, tables_dir).facts)


def event_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.event_type_distribution(curated(spark, tables_dir).facts)


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.completeness(curated(spark, tables_dir).facts)


CARDINALITY_COLUMNS = ["product_code", "brand_name", "device_manufacturer_name", "medical_specialty"]


def device_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.device_cardinality(curated(spark, tables_dir).devices_with(CARDINALITY_COLUMNS))


def top_specialties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook form: k = 15, leaving out '' and 'Unknown'."""
    devices = curated(spark, tables_dir).devices_with(["medical_specialty"])
    return profile.top_specialties(devices, k=15, exclude=("", "Unknown"))


def narrative_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.narrative_profile(curated(spark, tables_dir).narratives)


def reporting_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.reporting_lag_profile(curated(spark, tables_dir).facts)


def event_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.event_mix_by_year(curated(spark, tables_dir).facts, years=(2010, 2026))


def quarterly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.quarterly_growth(curated(spark, tables_dir).facts)


def field_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    devices = c.devices_with(["product_code", "brand_name", "device_class", "medical_specialty"])
    return profile.field_missing_rates(c.facts, devices, c.patients)


def device_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.device_class_distribution(curated(spark, tables_dir).star)


def source_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.source_distribution(curated(spark, tables_dir).facts)


def usable_text_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.usable_text_share(curated(spark, tables_dir).narratives)


def primary_device_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    devices = c.devices_with(["brand_name", "device_manufacturer_name"])
    return profile.primary_device_loss(devices, c.primary_device)


def approx_device_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_device_cardinality(curated(spark, tables_dir).devices_with(CARDINALITY_COLUMNS))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_lag_quantiles(curated(spark, tables_dir).facts)


def approx_affected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_affected_reports(curated(spark, tables_dir).problem_star)


# Checks -----------------------------------------------------------------------------------

def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_status(read_table(spark, tables_dir, "load_ledger"))


def partition_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.partition_mismatches(read_table(spark, tables_dir, "device_reports"),
                                        read_table(spark, tables_dir, "load_ledger"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(curated(spark, tables_dir).facts)


def surplus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.surplus_rows(read_table(spark, tables_dir, "device_reports"))


def citation_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.citation_uniqueness(curated(spark, tables_dir).corpus)


def child_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return quality.child_row_counts({
        "fact_adverse_event": c.facts, "dim_device": c.devices, "event_narrative": c.narratives,
        "patient_outcome": c.patients, "bridge_device_problem": c.problems})


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postmarket.sources.manifest import manifest_totals
    raw = read_table(spark, tables_dir, "device_reports")
    return quality.load_reconciliation(raw, curated(spark, tables_dir).facts,
                                       read_table(spark, tables_dir, "load_ledger"),
                                       manifest_totals(read_table(spark, tables_dir, "manifest_entries")))


def problem_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return analyses.problem_trend(c.problems, c.star)


def brand_problem_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return analyses.brand_problem_matrix(c.problems, c.star)


def manufacturer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return analyses.manufacturer_name_variants(c.facts, c.devices)


def labelled_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.labelled_agreement(read_table(spark, tables_dir, "narrative_labels"))


def problem_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return analyses.problem_spikes(c.problems, c.facts, grain="quarter", lookback=4)


def problem_reports_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return signals.problem_reports_by_dimension(c.problems, c.star)


def hazard_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return signals.hazard_signals(c.problems, c.star)


def device_safety_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = curated(spark, tables_dir)
    return signals.device_safety_profiles(c.star, c.problems, c.patients, c.corpus)


def current_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current version of every report and its curated tables; returns the reports with their copies."""
    checkpoint_root(spark)
    root = new_workspace(spark, "current-reports")
    versions.current_reports(read_table(spark, tables_dir, "device_reports")).write.parquet(f"{root}/reports")
    current = spark.read.parquet(f"{root}/reports")
    CuratedStore(spark, f"{root}/curated").refresh(current)
    return versions.report_list(current)


def escalated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that a later version made more serious, for follow-up."""
    c = curated(spark, tables_dir)
    return versions.escalated_reports(c.facts, c.primary_device)
