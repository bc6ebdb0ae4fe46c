"""Incremental, idempotent loading of fetched archives into the raw store.

A run is one Spark job over the manifest, the ledger and the fetched lines:

1. append the manifest to the history (every run, idle ones included);
2. choose files: never loaded (backfill) or new, unloaded or changed (sync), within a scope;
3. validate every fetched line of the chosen files and decide each file's outcome;
4. quarantine every line of a failing file; a failing file lands nothing;
5. publish landed files by replacing their whole partitions in the store;
6. write the next ledger version, only after publishing.

A crash before step 6 leaves the ledger unchanged, so the next run reloads the same files:
no file is ever marked LOADED before its rows are published, and reloading a partition
replaces it whole, so reruns give the same store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmarket.operators.quality import verify_load
from postmarket.plans.refresh import CuratedStore
from postmarket.plans.store import AppendTable, VersionedTable, replace_partitions
from postmarket.schemas import DEVICE_REPORTS, LEDGER_VIEW, LOAD_LEDGER, RAW_STORE, REPORT
from postmarket.session import checkpoint_root
from postmarket.sources.archives import parsed_lines
from postmarket.sources.manifest import SCOPES, manifest_document, manifest_scan, manifest_totals, scope_filter

MODES = ("BACKFILL", "SYNC")
DETECT = ("export", "count")
ERROR_LIMIT = 1000
SUMMARY_ERRORS = 20

HISTORY_SCHEMA = T.StructType([
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("endpoint_export_dt", T.DateType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("partition_count", T.LongType()),
    T.StructField("raw_manifest", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("quarantined_at", T.TimestampNTZType()),
])

SUMMARY_COLUMNS = ["mode", "export_date", "manifest_total", "files_in_scope", "files_loaded", "files_failed",
                   "rows_loaded"]


def validate_run(mode: str, scope: str, max_partitions: int, detect: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {sorted(SCOPES)}, not {scope!r}")
    if not isinstance(max_partitions, int) or isinstance(max_partitions, bool) or max_partitions < 0:
        raise ValueError("max_partitions must be a non-negative integer (0 means no cap)")
    if detect not in DETECT:
        raise ValueError(f"detect must be one of {DETECT}, not {detect!r}")


def _cap(files: DataFrame, max_partitions: int) -> DataFrame:
    return files.orderBy("position", "file").limit(max_partitions) if max_partitions > 0 else files


def plan_backfill(files: DataFrame, ledger: DataFrame, max_partitions: int = 0) -> DataFrame:
    """Files with no LOADED ledger row; a positive cap keeps the smallest positions."""
    loaded = ledger.where(F.col("status") == "LOADED").select("partition")
    chosen = files.join(loaded, "partition", "left_anti")
    return _cap(chosen, max_partitions).select("partition", "file", "position", "records")


def plan_sync(files: DataFrame, ledger: DataFrame, detect: str = "export", max_partitions: int = 0
              ) -> DataFrame:
    """Files a sync must reload, with the first reason that applies.

    ``detect='export'`` reloads every file whose ledger export date differs from the
    manifest's, which for a new export is every file; ``'count'`` only compares counts.
    """
    if detect not in DETECT:
        raise ValueError(f"detect must be one of {DETECT}")
    led = ledger.select("partition", F.col("status").alias("_status"),
                        F.col("export_date").alias("_led_export"),
                        F.col("manifest_records").alias("_led_records"), F.lit(True).alias("_has_row"))
    j = files.join(led, "partition", "left")
    reason = (F.when(F.col("_has_row").isNull(), F.lit("new"))
              .when(~F.col("_status").eqNullSafe(F.lit("LOADED")), F.lit("not_loaded")))
    if detect == "export":
        reason = reason.when(~F.col("_led_export").eqNullSafe(F.col("export_date")), F.lit("export_changed"))
    reason = reason.when(F.coalesce(F.col("_led_records"), F.lit(0)) != F.col("records"), F.lit("count_changed"))
    chosen = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return _cap(chosen, max_partitions).select("partition", "file", "position", "records", "reason")


def file_outcomes(files: DataFrame, lines: DataFrame, fetched_files: DataFrame | None = None) -> DataFrame:
    """The load outcome of each file: LOADED with its non-blank lines, or FAILED with a reason.

    A fetched file lands only if every non-blank line is valid (one holding only blank
    lines lands with 0 rows). A file that was not fetched is LOADED with 0 rows when it
    declares 0 records, else FAILED. ``fetched_files`` (column ``src_file``) names the
    fetched files; by default, those with a non-blank line.
    """
    per_file = lines.groupBy(F.col("src_file").alias("file")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(~F.col("valid")).alias("_bad"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("_first_bad"))
    j = files.join(per_file, "file", "left")
    if fetched_files is not None:
        got = fetched_files.select(F.col("src_file").alias("file")).distinct().withColumn("_fetched", F.lit(True))
        j = j.join(got, "file", "left")
        fetched = F.col("_fetched").isNotNull()
    else:
        fetched = F.col("_lines").isNotNull()
    status = (F.when(~fetched, F.when(F.col("records") == 0, F.lit("LOADED")).otherwise(F.lit("FAILED")))
              .when(F.col("_bad") > 0, F.lit("FAILED")).otherwise(F.lit("LOADED")))
    error = (F.when(~fetched & (F.col("records") != 0),
                    F.concat(F.lit("not fetched: no archive lines for a file declaring "),
                             F.col("records").cast("string"), F.lit(" records")))
             .when(F.col("_bad") > 0,
                   F.concat(F.lit("invalid report JSON at line "), F.col("_first_bad").cast("string"),
                            F.lit(" ("), F.col("_bad").cast("string"), F.lit(" of "),
                            F.col("_lines").cast("string"), F.lit(" lines invalid); file not loaded: "),
                            F.col("file"))))
    return j.select(
        "partition", "file", "position", "records",
        status.alias("status"),
        F.when(status == "LOADED", F.coalesce(F.col("_lines"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("loaded_records"),
        F.substring(error, 1, ERROR_LIMIT).alias("error_message"))


def _with_outcomes(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    o = outcomes.select(F.col("file").alias("src_file"), "status", F.col("partition").alias("_file_partition"))
    return lines.join(o, "src_file")


def landed_rows(lines: DataFrame, outcomes: DataFrame, export_date, loaded_at) -> DataFrame:
    """Raw store rows of the landing files: the typed report, its payload and landing columns."""
    j = _with_outcomes(lines, outcomes).where(F.col("status") == "LOADED")
    r = F.col("report")
    fields = [r[f.name].alias(f.name) for f in REPORT.fields if f.name != "mdr_report_key"]
    return j.select(
        F.col("mdr_report_key"), *fields,
        F.col("_file_partition").alias("_partition"),
        F.lit(export_date).cast("date").alias("_export_date"),
        F.col("src_file").alias("_src_file"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("_loaded_at"),
        F.col("line_no").alias("_line_no"),
        F.col("body").alias("_payload"))


def quarantined_lines(lines: DataFrame, outcomes: DataFrame, quarantined_at) -> DataFrame:
    """Every line of a failing file, with the reason it is held back."""
    j = _with_outcomes(lines, outcomes).where(F.col("status") == "FAILED")
    reason = F.when(F.col("valid"), F.lit("file has an invalid line")).otherwise(F.lit("invalid report JSON"))
    return j.select("src_file", F.col("_file_partition").alias("partition"), "line_no", "valid",
                    reason.alias("reason"), "body",
                    F.lit(quarantined_at).cast("timestamp_ntz").alias("quarantined_at"))


def ledger_after(ledger: DataFrame, outcomes: DataFrame, export_date, load_ts) -> DataFrame:
    """The ledger with every field of each outcome's partition replaced."""
    new = outcomes.select(
        "partition", F.col("file").alias("file_url"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("manifest_records"),
        "loaded_records", F.lit(export_date).cast("date").alias("export_date"), "status",
        F.when(F.col("status") == "FAILED", F.col("error_message")).alias("error_message"),
        F.lit(load_ts).cast("timestamp_ntz").alias("load_ts"))
    kept = ledger.join(new.select("partition"), "partition", "left_anti")
    cols = [f.name for f in LOAD_LEDGER.fields]
    return kept.select(*cols).unionByName(new.select(*cols))


def history_row(entries: DataFrame, export_date: str, captured_at) -> DataFrame:
    """The history row of one published manifest, with the manifest kept as JSON."""
    one = entries.where(F.col("export_date") == export_date)
    totals = manifest_totals(one)
    doc = manifest_document(one)
    return totals.join(doc, "endpoint_export_dt").select(
        F.lit(captured_at).cast("timestamp_ntz").alias("captured_at"), "endpoint_export_dt",
        "total_records", "partition_count", "raw_manifest")


def record_manifest(history: AppendTable, entries: DataFrame, export_date: str, captured_at) -> None:
    """Append the manifest's history row unless an earlier, perhaps stopped, run did."""
    row = history_row(entries, export_date, captured_at)
    history.append(row.join(history.read().select("endpoint_export_dt"), "endpoint_export_dt", "left_anti"))


@dataclass
class IngestPaths:
    """Where a load run reads and writes: the raw store and its control tables."""
    store: str
    ledger: str
    history: str
    quarantine: str
    curated: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        root = root.rstrip("/")
        return cls(f"{root}/raw_device_event", f"{root}/load_control", f"{root}/manifest_history",
                   f"{root}/quarantine", f"{root}/curated")


def read_raw(spark: SparkSession, store: str) -> DataFrame:
    """The reports of a raw store, without landing payloads."""
    return spark.read.schema(RAW_STORE).parquet(store).select(*[f.name for f in DEVICE_REPORTS.fields])


@dataclass
class IngestResult:
    summary: DataFrame
    errors: DataFrame
    outcomes: DataFrame
    ledger: DataFrame
    published: list[str]


def run_ingest(spark: SparkSession, paths: IngestPaths, entries: DataFrame, staged: DataFrame,
               ledger: DataFrame | None = None, mode: str = "BACKFILL", scope: str = "full",
               pattern: str | None = None, max_partitions: int = 0, detect: str = "export",
               now: dt.datetime | None = None, record: bool = True) -> IngestResult:
    """One load run (see the module text). ``ledger`` is the current ledger when the
    ledger folder holds no version yet. Without ``record`` the manifest history is left to
    the caller. A sync also refreshes the curated tables of the partitions it publishes."""
    validate_run(mode, scope, max_partitions, detect)
    checkpoint_root(spark)
    now = now or dt.datetime.now()
    ledger_table = VersionedTable(spark, paths.ledger, LOAD_LEDGER)
    current = ledger_table.read() if ledger_table.current_version() is not None or ledger is None else ledger

    newest = entries.agg(F.max("export_date")).first()[0]
    history = AppendTable(spark, paths.history, HISTORY_SCHEMA)
    if newest is not None and record:
        history.append(history_row(entries, newest, now))

    files = manifest_scan(entries)
    in_scope = scope_filter(files, scope, pattern)
    chosen = (plan_backfill(in_scope, current, max_partitions) if mode == "BACKFILL"
              else plan_sync(in_scope, current, detect, max_partitions))
    # The chosen list is bounded by the manifest; keep it as a small reliable checkpoint.
    chosen = chosen.checkpoint()
    export_date = dt.date.fromisoformat(newest) if newest else None

    names = chosen.select(F.col("file").alias("src_file"))
    # Lines are parsed again rather than stored: the outcome pass needs only validity, and
    # the later passes read only lines of failing and of landing files.
    chosen_staged = staged.join(F.broadcast(names), "src_file", "left_semi")
    outcomes = file_outcomes(chosen, parsed_lines(chosen_staged), chosen_staged.select("src_file")).checkpoint()

    def lines_with(status: str) -> DataFrame:
        files = outcomes.where(F.col("status") == status).select(F.col("file").alias("src_file"))
        return staged.join(F.broadcast(files), "src_file", "left_semi")

    quarantined_lines(parsed_lines(lines_with("FAILED")), outcomes, now).write.mode("append").parquet(paths.quarantine)

    landed = landed_rows(parsed_lines(lines_with("LOADED"), known_valid=True), outcomes, export_date, now)
    loaded = outcomes.where(F.col("status") == "LOADED").select("partition", "loaded_records").collect()
    published = sorted(r[0] for r in loaded)
    with_rows = [r[0] for r in loaded if r[1] > 0]
    if published:
        replace_partitions(spark, landed, paths.store, published, present=with_rows)
    if published and mode == "SYNC":
        # Before the ledger: a run stopped in between is done again from the same ledger.
        CuratedStore(spark, paths.curated).refresh(read_raw(spark, paths.store), arranged=True)

    new_ledger = ledger_after(current, outcomes, export_date, now)
    ledger_table.write(new_ledger)

    manifest_total = files.agg(F.sum("records")).first()[0] or 0
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("files_in_scope"),
        F.count_if(F.col("status") == "LOADED").alias("files_loaded"),
        F.count_if(F.col("status") == "FAILED").alias("files_failed"),
        F.coalesce(F.sum("loaded_records"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    ).select(F.lit(mode).alias("mode"), F.lit(export_date).cast("date").alias("export_date"),
             F.lit(manifest_total).cast("bigint").alias("manifest_total"),
             "files_in_scope", "files_loaded", "files_failed", "rows_loaded")
    errors = (outcomes.where(F.col("error_message").isNotNull()).orderBy("position", "file")
              .select("partition", "error_message").limit(SUMMARY_ERRORS))
    return IngestResult(summary.select(*SUMMARY_COLUMNS), errors, outcomes, ledger_table.read(), published)


def load_and_verify(spark: SparkSession, paths: IngestPaths, entries: DataFrame, staged: DataFrame) -> DataFrame:
    """Backfills the store, refreshes every curated table, then checks the load (see ``quality.verify_load``)."""
    loaded = run_ingest(spark, paths, entries, staged, mode="BACKFILL")
    raw = read_raw(spark, paths.store)
    curated = CuratedStore(spark, paths.curated)
    curated.refresh(raw, arranged=True)
    return verify_load(raw, curated.read("event_narrative"), curated.read("fact_adverse_event"), loaded.ledger, manifest_scan(entries))


def ledger_view(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER_VIEW)


def orphan_partitions(raw: DataFrame, ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Stored or recorded partitions with no file in the latest manifest; nothing is deleted."""
    stored = raw.groupBy(F.col("_partition").alias("partition")).agg(F.count(F.lit(1)).alias("store_rows"))
    recorded = ledger.select("partition", "status")
    known = stored.join(recorded, "partition", "full")
    gone = known.join(files.select("partition"), "partition", "left_anti")
    return gone.select("partition", "status",
                       F.coalesce(F.col("store_rows"), F.lit(0)).cast("bigint").alias("store_rows"))


def repair_ledger(ledger: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Mismatched partitions set to PENDING so the next backfill reloads them."""
    flagged = mismatches.select("partition").distinct().withColumn("_flag", F.lit(True))
    j = ledger.join(flagged, "partition", "left")
    cols = [f.name for f in LOAD_LEDGER.fields]
    return j.select(*[F.when(F.col("_flag"), F.lit("PENDING")).otherwise(F.col("status")).alias("status")
                      if c == "status" else F.col(c) for c in cols])
