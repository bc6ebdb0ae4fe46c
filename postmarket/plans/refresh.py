"""Incremental refresh of the curated tables from the raw store.

Every curated table is a row-local flattening of the raw rows, so recomputing only the
partitions whose raw content changed gives exactly the tables a full rebuild would.
A partition's version is a digest of its row count, load times, export dates and source
files; the versions seen at the last refresh are kept as a versioned state table, so a
stopped refresh simply runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmarket.operators import curate
from postmarket.plans.store import VersionedTable, path_exists, replace_partitions, write_partitioned
from postmarket.schemas import DEVICE_REPORTS

CURATED_TABLES = {
    "fact_adverse_event": curate.fact_adverse_event,
    "dim_device": curate.dim_device,
    "event_narrative": curate.event_narrative,
    "patient_outcome": curate.patient_outcome,
    "bridge_device_problem": curate.bridge_device_problem,
}

STATE_SCHEMA = T.StructType([
    T.StructField("_partition", T.StringType()),
    T.StructField("version", T.StringType()),
])


def partition_versions(raw: DataFrame) -> DataFrame:
    """One digest per raw partition; it changes whenever the partition's rows are replaced."""
    agg = raw.groupBy("_partition").agg(
        F.count(F.lit(1)).alias("n"), F.max("_loaded_at").alias("t1"), F.min("_loaded_at").alias("t0"),
        F.max("_export_date").alias("e"), F.max("_src_file").alias("f"))
    digest = F.sha2(F.concat_ws("|", F.col("n").cast("string"), F.col("t0").cast("string"),
                                F.col("t1").cast("string"), F.col("e").cast("string"), F.col("f")), 256)
    return agg.select("_partition", digest.alias("version"))


class CuratedStore:
    """The five curated tables under one folder, each partitioned by ``_partition``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = VersionedTable(spark, f"{self.root}/_refresh_state", STATE_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        none = self.spark.createDataFrame([], DEVICE_REPORTS)
        return self.spark.read.schema(CURATED_TABLES[name](none).schema).parquet(self.path(name))

    def changed_partitions(self, raw: DataFrame, full: bool = False) -> tuple[list[str], list[str], DataFrame]:
        """(partitions to recompute, partitions to clear, current versions)."""
        current = partition_versions(raw).checkpoint()
        last = self.state.read()
        if full or self.state.current_version() is None:
            recompute = [r[0] for r in current.select("_partition").collect()]
        else:
            diff = current.join(last.withColumnRenamed("version", "_last"), "_partition", "left").where(
                ~F.col("version").eqNullSafe(F.col("_last")))
            recompute = [r[0] for r in diff.select("_partition").collect()]
        gone = [r[0] for r in last.join(current, "_partition", "left_anti").select("_partition").collect()]
        return sorted(recompute), sorted(gone), current

    def refresh(self, raw: DataFrame, full: bool = False, arranged: bool = False) -> DataFrame:
        """Brings the tables in line with ``raw``; returns (table_name, rows).

        A stored ``raw`` is ``arranged``: its files hold one partition each, so its rows are written without a shuffle.
        """
        recompute, gone, current = self.changed_partitions(raw, full)
        part = raw.where(F.col("_partition").isin(recompute)) if recompute else raw.limit(0)
        for name, build in CURATED_TABLES.items():
            out = build(part)
            if not path_exists(self.spark, self.path(name)):
                write_partitioned(build(raw), self.path(name), arranged)
                continue
            stale = set(gone)
            if full:  # also what an earlier state no longer names
                stale |= {r[0] for r in self.read(name).select("_partition").distinct().collect()} - set(recompute)
            replace_partitions(self.spark, out, self.path(name), recompute + sorted(stale), arranged=arranged)
        self.state.write(current)
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        parts = []
        for name in CURATED_TABLES:
            if path_exists(self.spark, self.path(name)):
                c = self.read(name).agg(F.count(F.lit(1)).alias("rows"))
            else:
                c = self.spark.createDataFrame([(0,)], "rows bigint")
            parts.append(c.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class StoredCurated(curate.Curated):
    """The curated view read from tables a ``CuratedStore`` maintains, instead of being
    derived from the raw store on every query. Joined views (primary picks, stars,
    corpus) are still computed from the stored tables."""

    def __init__(self, store: CuratedStore):
        super().__init__(raw=None)
        self.store = store

    @property
    def facts(self) -> DataFrame:
        return self._get("facts", lambda: self.store.read("fact_adverse_event"))

    @property
    def devices(self) -> DataFrame:
        return self._get("devices", lambda: self.store.read("dim_device"))

    def devices_with(self, columns: list[str]) -> DataFrame:
        return self.devices.select("mdr_report_key", *[c for c in curate.DEVICE_FIELDS if c in columns],
                                   "_partition")

    @property
    def narratives(self) -> DataFrame:
        return self._get("narratives", lambda: self.store.read("event_narrative"))

    @property
    def patients(self) -> DataFrame:
        return self._get("patients", lambda: self.store.read("patient_outcome"))

    @property
    def problems(self) -> DataFrame:
        return self._get("problems", lambda: self.store.read("bridge_device_problem"))
