"""Entry points for manifests, load planning, archive validation, landing and the ledger.

Jobs that write put their tables in a fresh folder under the session's checkpoint folder
and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmarket.jobs.common import curated
from postmarket.operators import quality, versions
from postmarket.plans import ingest
from postmarket.plans.refresh import CuratedStore
from postmarket.plans.store import AppendTable, VersionedTable, replace_partitions
from postmarket.schemas import LEDGER_VIEW, LOAD_LEDGER, RAW_STORE
from postmarket.session import checkpoint_root, new_workspace
from postmarket.sources import archives, manifest
from postmarket.sources.tables import read_table

LOAD_SCOPE = "2016_on"
LOAD_PATTERN = "%q4-%"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest.manifest_scan(read_table(spark, tables_dir, "manifest_entries"))


def manifest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _files(spark, tables_dir)


def scope_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the 2016-on scope whose id matches ``%q4-%`` (fourth quarters)."""
    return manifest.scope_filter(_files(spark, tables_dir), LOAD_SCOPE, LOAD_PATTERN)


def plan_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.plan_backfill(_files(spark, tables_dir), read_table(spark, tables_dir, "load_ledger"), 0)


def plan_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.plan_sync(_files(spark, tables_dir), read_table(spark, tables_dir, "load_ledger"), "export", 0)


def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives.read_archives(read_table(spark, tables_dir, "staged_records"))


def staged_file_outcomes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, dt.date]:
    """Outcomes of every fetched file, with its declared count from the latest manifest."""
    entries = read_table(spark, tables_dir, "manifest_entries")
    staged = read_table(spark, tables_dir, "staged_records")
    files = manifest.manifest_scan(entries)
    named = staged.select(F.col("src_file").alias("file")).distinct()
    fetched = (named.join(files.select("file", "position", "records"), "file", "left")
               .select(manifest.partition_id(F.col("file")).alias("partition"), "file", "position",
                       F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")))
    lines = archives.parsed_lines(staged)
    newest = entries.agg(F.max("export_date")).first()[0]
    export_date = dt.date.fromisoformat(newest) if newest else None
    return ingest.file_outcomes(fetched, lines, staged.select("src_file")), lines, export_date


def land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every fully valid fetched archive; quarantines every line of the others."""
    checkpoint_root(spark)
    outcomes, lines, export_date = staged_file_outcomes(spark, tables_dir)
    outcomes = outcomes.checkpoint()
    now = dt.datetime.now()
    root = new_workspace(spark, "land-raw")
    landed = ingest.landed_rows(lines, outcomes, export_date, now)
    landed.hint("rebalance", "_partition").write.partitionBy("_partition").parquet(f"{root}/landed")
    ingest.quarantined_lines(lines, outcomes, now).write.parquet(f"{root}/quarantine")
    out = spark.read.schema(RAW_STORE).parquet(f"{root}/landed")
    return out.select("mdr_report_key", "_partition", "_src_file", F.col("_line_no").alias("line_no"),
                      "_export_date")


def republication_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the fetched archives would change in the partitions they replace; nothing is loaded."""
    checkpoint_root(spark)
    outcomes, lines, export_date = staged_file_outcomes(spark, tables_dir)
    landing = outcomes.where(F.col("status") == "LOADED").checkpoint()
    landed = ingest.landed_rows(lines, landing, export_date, dt.datetime.now())
    return versions.republication_changes(read_table(spark, tables_dir, "device_reports"), landed,
                                          landing.select(F.col("partition").alias("_partition")))


def upsert_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after recording the outcome of every fetched file: publishes the landing ones, then writes a ledger version."""
    checkpoint_root(spark)
    outcomes, lines, export_date = staged_file_outcomes(spark, tables_dir)
    outcomes, now = outcomes.checkpoint(), dt.datetime.now()
    paths = ingest.IngestPaths.under(new_workspace(spark, "recorded-load"))
    loaded = [r[0] for r in outcomes.where(F.col("status") == "LOADED").select("partition").collect()]
    replace_partitions(spark, ingest.landed_rows(lines, outcomes, export_date, now), paths.store, loaded)
    table = VersionedTable(spark, paths.ledger, LOAD_LEDGER)
    table.write(ingest.ledger_after(read_table(spark, tables_dir, "load_ledger"), outcomes, export_date, now))
    return table.read().select(*LEDGER_VIEW)


def snapshot_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends one history row per published manifest, oldest first, and returns the history."""
    entries = read_table(spark, tables_dir, "manifest_entries")
    history = AppendTable(spark, new_workspace(spark, "manifest-history"), ingest.HISTORY_SCHEMA)
    exports = [r[0] for r in entries.select("export_date").distinct().orderBy("export_date").collect()]
    for export in exports:
        captured = entries.where(F.col("export_date") == export).agg(F.max("captured_at")).first()[0]
        history.append(ingest.history_row(entries, export, captured))
    return history.read().select("endpoint_export_dt", "total_records", "partition_count")


def orphan_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.orphan_partitions(read_table(spark, tables_dir, "device_reports"),
                                    read_table(spark, tables_dir, "load_ledger"), _files(spark, tables_dir))


def repair_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger with mismatched LOADED partitions set to PENDING (a new version)."""
    raw = read_table(spark, tables_dir, "device_reports")
    ledger = read_table(spark, tables_dir, "load_ledger")
    repaired = ingest.repair_ledger(ledger, quality.partition_mismatches(raw, ledger))
    table = VersionedTable(spark, new_workspace(spark, "load-control"), LOAD_LEDGER)
    table.write(repaired)
    return table.read().select(*LEDGER_VIEW)


def refresh_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the five curated tables from the raw store (a first refresh is a full one)."""
    checkpoint_root(spark)
    store = CuratedStore(spark, new_workspace(spark, "curated"))
    return store.refresh(read_table(spark, tables_dir, "device_reports"))


QUALITY_SCHEMA = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("measured_at", T.TimestampType()),
])


def quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four quality measurements, stamped with the newest manifest's capture time (the
    moment the checked data was published), appended to a quality history."""
    entries = read_table(spark, tables_dir, "manifest_entries")
    measured_at = entries.agg(F.max("captured_at")).first()[0] or dt.datetime.now()
    rows = quality.quality_metrics(curated(spark, tables_dir).facts, measured_at)
    history = AppendTable(spark, new_workspace(spark, "quality-history"), QUALITY_SCHEMA)
    history.append(rows)
    return history.read()
