"""Streaming sync: each newly published manifest triggers a sync, a curated refresh, an
index refresh and a quality measurement.

Manifests arrive as files in a folder and are read with Structured Streaming, one file per
micro-batch and in arrival order. There is no watermark: a republished file replaces its
partition whole, so late corrections are applied rather than dropped. The stream's
checkpoint records which manifest files were consumed; a small versioned table records
which exports were started and which were finished, so a micro-batch replayed after a
crash finishes what was begun and a restart neither repeats nor skips a manifest.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmarket.jobs.loading import QUALITY_SCHEMA
from postmarket.operators import curate, quality
from postmarket.plans import ingest
from postmarket.plans.index import SearchIndexStore
from postmarket.plans.refresh import CuratedStore, StoredCurated
from postmarket.plans.store import AppendTable, VersionedTable
from postmarket.schemas import LEDGER_VIEW, LOAD_LEDGER, MANIFEST_ENTRIES

PROCESSED_SCHEMA = T.StructType([
    T.StructField("export_date", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])


@dataclass
class SyncTargets:
    """Everything the stream maintains, under one folder."""
    root: str

    @property
    def ingest(self) -> ingest.IngestPaths:
        return ingest.IngestPaths.under(self.root)

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def index(self) -> str:
        return f"{self.root}/search_index"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality_history"

    @property
    def processed(self) -> str:
        return f"{self.root}/_processed_exports"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_stream_checkpoint"


def process_manifest(spark: SparkSession, targets: SyncTargets, entries: DataFrame, export: str,
                     staged: DataFrame, initial_ledger: DataFrame | None, detect: str = "export",
                     now: dt.datetime | None = None, resumed: bool = False) -> str:
    """Handles one published manifest; returns what was done ('synced' or 'recorded').

    Every step may run again: with ``resumed``, a sync that was stopped after its ledger was
    written still brings the curated tables, the index and the quality history up to date.
    """
    now = now or dt.datetime.now()
    ingest.record_manifest(AppendTable(spark, targets.ingest.history, ingest.HISTORY_SCHEMA), entries, export, now)
    if not resumed and not is_new_export(spark, targets, export, initial_ledger):
        return "recorded"
    ledger_table = VersionedTable(spark, targets.ingest.ledger, LOAD_LEDGER)
    result = ingest.run_ingest(spark, targets.ingest, entries, staged,
                               ledger=None if ledger_table.current_version() else initial_ledger,
                               mode="SYNC", detect=detect, now=now, record=False)
    store = CuratedStore(spark, targets.curated)
    store.refresh(ingest.read_raw(spark, targets.ingest.store), arranged=True)
    c = StoredCurated(store)
    loaded = result.ledger.where((F.col("export_date") == F.lit(export).cast("date")) & (F.col("status") == "LOADED"))
    segments = curate.searchable_segments(c.narratives)
    SearchIndexStore(spark, targets.index).refresh(segments, [r[0] for r in loaded.select("partition").collect()])
    measured_at = entries.agg(F.max("captured_at")).first()[0] or now
    history = AppendTable(spark, targets.quality, QUALITY_SCHEMA)
    measured = quality.quality_metrics(c.facts, measured_at)
    history.append(measured.join(history.read().select("measured_at").distinct(), "measured_at", "left_anti"))
    return "synced"


def is_new_export(spark: SparkSession, targets: SyncTargets, export: str, initial_ledger: DataFrame | None) -> bool:
    """Whether the export is newer than all that the ledger has."""
    table = VersionedTable(spark, targets.ingest.ledger, LOAD_LEDGER)
    ledger = table.read() if table.current_version() is not None else initial_ledger
    newest = ledger.agg(F.max("export_date")).first()[0] if ledger is not None else None
    return newest is None or dt.date.fromisoformat(export) > newest


def sync_stream(spark: SparkSession, manifest_dir: str, targets: SyncTargets, staged: DataFrame,
                initial_ledger: DataFrame | None = None, detect: str = "export") -> DataFrame:
    """Runs the stream over every manifest file present, then stops; returns the ledger.

    Uses ``trigger(availableNow=True)``; schedule it (or run it continuously with a
    processing-time trigger) to follow new manifests.
    """
    processed = AppendTable(spark, targets.processed, PROCESSED_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        exports = [r[0] for r in batch.select("export_date").distinct().orderBy("export_date").collect()]
        progress = {(r[0], r[1]) for r in processed.read().select("export_date", "action").collect()}

        def note(export: str, action: str) -> None:
            processed.append(spark.createDataFrame([(export, action, dt.datetime.now())], PROCESSED_SCHEMA))

        for export in exports:
            if {(export, "synced"), (export, "recorded")} & progress:
                continue
            resumed = (export, "started") in progress
            if not resumed and is_new_export(spark, targets, export, initial_ledger):
                note(export, "started")
            entries = batch.where(F.col("export_date") == export)
            note(export, process_manifest(spark, targets, entries, export, staged, initial_ledger, detect, resumed=resumed))

    stream = (spark.readStream.schema(MANIFEST_ENTRIES).option("maxFilesPerTrigger", 1)
              .parquet(manifest_dir))
    query = (stream.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", targets.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    table = VersionedTable(spark, targets.ingest.ledger, LOAD_LEDGER)
    led = table.read() if table.current_version() is not None else initial_ledger
    return led.select(*LEDGER_VIEW)
