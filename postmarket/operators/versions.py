"""Versions of a report: the current one, those that made it more serious, and what a republished file changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmarket.functions.parsing import ymd_date
from postmarket.schemas import REPORT
from postmarket.sources.manifest import UNDATED_PREFIX

# From most to least serious; every other event type ranks below them.
SERIOUS_EVENTS = ["Death", "Injury", "Malfunction"]


def _age(partition: Column) -> Column:
    """Sorts partitions from oldest to newest; undated ones come before all others."""
    return F.struct((~partition.startswith(UNDATED_PREFIX)).alias("dated"), partition.alias("id"))


def current_reports(raw: DataFrame) -> DataFrame:
    """One whole raw row per non-null report key, from the latest partition that holds the key.

    Within that partition the first row by event type, report number and date received is
    taken, nulls last; rows equal in all three are told apart by a digest of the whole row.
    ``stored_rows`` and ``partition_count`` say how often the report is stored.
    """
    order = []
    for i, value in enumerate([F.col("event_type"), F.col("report_number"), ymd_date("date_received")]):
        order += [value.isNull().alias(f"missing{i}"), value.alias(f"value{i}")]
    keyed = raw.where(F.col("mdr_report_key").isNotNull()).withColumn("_digest", F.xxhash64(*raw.columns))
    # The choice is made on keys and digests; whole rows are shuffled once, to be matched with it.
    per_partition = keyed.groupBy("mdr_report_key", "_partition").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*order, "_digest")).alias("first"))
    chosen = per_partition.groupBy("mdr_report_key").agg(
        F.sum("n").alias("stored_rows"), F.count(F.lit(1)).alias("partition_count"),
        F.max(F.struct(_age(F.col("_partition")).alias("age"), F.col("first._digest").alias("_digest"))).alias("b"))
    row = ["mdr_report_key", "_partition", "_digest"]
    chosen = chosen.select("mdr_report_key", F.col("b.age.id").alias("_partition"), F.col("b._digest").alias("_digest"),
                           "stored_rows", "partition_count")
    return keyed.join(chosen, row).dropDuplicates(row).select(*raw.columns, "stored_rows", "partition_count")


def report_list(current: DataFrame) -> DataFrame:
    """The current reports' own attributes, without devices, narratives, patients and problems."""
    received = ymd_date("date_received")
    return current.select("mdr_report_key", "event_type", "report_number", received.alias("date_received"),
                          F.year(received).alias("report_year"), "_partition", "stored_rows", "partition_count")


def escalated_reports(facts: DataFrame, primary: DataFrame) -> DataFrame:
    """(report, partition) pairs whose event type is more serious than in every earlier partition of the report.

    A partition counts with its most serious row. Event types outside ``SERIOUS_EVENTS`` are shown as null.
    """
    events = F.array(*[F.lit(e) for e in SERIOUS_EVENTS])
    place = F.coalesce(F.nullif(F.array_position(events, F.col("event_type")), F.lit(0)), F.lit(len(SERIOUS_EVENTS) + 1))
    held = (facts.where(F.col("mdr_report_key").isNotNull()).groupBy("mdr_report_key", "_partition")
            .agg(F.min(place).cast("int").alias("_now")))
    earlier = (Window.partitionBy("mdr_report_key").orderBy(_age(F.col("_partition")))
               .rowsBetween(Window.unboundedPreceding, -1))
    raised = held.withColumn("_before", F.min("_now").over(earlier)).where("_now < _before")
    return (raised.join(primary.select("mdr_report_key", "product_code", "brand_name"), "mdr_report_key", "left")
            .select("mdr_report_key", "_partition", F.get(events, F.col("_now") - 1).alias("event_type"),
                    F.get(events, F.col("_before") - 1).alias("earlier_event_type"), "product_code", "brand_name"))


def republication_changes(stored: DataFrame, landed: DataFrame, republished: DataFrame) -> DataFrame:
    """Reports that landed rows would add to, remove from or change in the stored rows of their partition.

    Only partitions (``_partition``) in ``republished`` that hold stored rows are compared. A field differs when its
    distinct values do, so repeated rows don't matter; rows without a report key are left out. Fields are
    compared by 64-bit digests, and only digests are shuffled.
    """
    fields = [f.name for f in REPORT.fields if f.name != "mdr_report_key"]
    both = republished.select("_partition").distinct().join(stored.select("_partition").distinct(), "_partition", "left_semi")

    def digests(rows: DataFrame, side: str) -> DataFrame:
        # As JSON, a value keeps the names of its fields, and absent ones equal null.
        values = F.array(*[F.xxhash64(F.to_json(F.struct(f))) for f in fields])
        return (rows.where(F.col("mdr_report_key").isNotNull()).join(F.broadcast(both), "_partition", "left_semi")
                .select("_partition", "mdr_report_key", values.alias("_values"), F.lit(side == "stored").alias("_stored"),
                        F.lit(side == "landed").alias("_landed")))

    sides = [F.max("_stored").alias("_stored"), F.max("_landed").alias("_landed")]
    report = ["_partition", "mdr_report_key"]
    versions = digests(stored, "stored").union(digests(landed, "landed")).groupBy(*report, "_values").agg(*sides)
    values = versions.select(*report, "_stored", "_landed", F.posexplode("_values").alias("_field", "_value"))
    compared = values.groupBy(*report, "_field", "_value").agg(*sides)
    name = F.get(F.array(*[F.lit(f) for f in fields]), F.col("_field"))
    found = compared.groupBy(*report).agg(*sides, F.sort_array(F.collect_set(F.when(F.col("_stored") != F.col("_landed"), name))).alias("_names"))
    change = F.when(~F.col("_stored"), "added").when(~F.col("_landed"), "removed").when(F.size("_names") > 0, "changed")
    return (found.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*report, "change", F.when(F.col("change") == "changed", F.col("_names"))
                    .otherwise(F.array().cast("array<string>")).alias("changed_fields")))
