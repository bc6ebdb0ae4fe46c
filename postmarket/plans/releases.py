"""Releases of the raw store together with its curated tables.

A release is one small record of which folder holds each partition. Publishing writes the changed
partitions of all six tables to a folder of their own and then the record, whose commit switches
every table at once. Nothing is overwritten, so readers of the old release keep their tables, and a
stop before the switch leaves the old release current. Unchanged partitions are shared between releases.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmarket.plans.refresh import CURATED_TABLES, partition_versions
from postmarket.plans.store import PARTITION_COLUMN, VersionedTable
from postmarket.schemas import DEVICE_REPORTS

RAW_TABLE = "raw_device_event"
RELEASED_TABLES = {RAW_TABLE: lambda raw: raw.select(*[f.name for f in DEVICE_REPORTS.fields]), **CURATED_TABLES}
RECORD = T.StructType([T.StructField(PARTITION_COLUMN, T.StringType()), T.StructField("version", T.StringType()),
                       T.StructField("folder", T.StringType())])


class ReleaseStore:
    """Numbered releases under one folder; the newest published one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.record = VersionedTable(spark, f"{self.root}/releases", RECORD)

    def publish(self, raw: DataFrame) -> int:
        """Releases ``raw`` with its curated tables and returns the release's number. Only changed partitions are written."""
        versions, last = partition_versions(raw).checkpoint(), self.record.read()
        kept = last.join(versions, [PARTITION_COLUMN, "version"], "left_semi")
        changed = versions.join(last, [PARTITION_COLUMN, "version"], "left_anti")
        names = [r[0] for r in changed.select(PARTITION_COLUMN).collect()]  # at most the manifest's files
        folder = uuid.uuid4().hex
        if names:
            rows = raw.where(F.col(PARTITION_COLUMN).isin(names))
            for table, build in RELEASED_TABLES.items():
                # Written as read: a store's files hold one partition each, so its rows stay together without a shuffle, and
                # a scan skips the row groups of partitions that a later release replaced.
                build(rows).write.parquet(f"{self.root}/data/{folder}/{table}")
        return self.record.write(kept.unionByName(changed.withColumn("folder", F.lit(folder))))

    def read(self, table: str, release: int | None = None) -> DataFrame:
        """A table as it stood in a release, by default the current one."""
        schema = RELEASED_TABLES[table](self.spark.createDataFrame([], DEVICE_REPORTS)).schema
        held: dict[str, list[str]] = {}
        for partition, _, folder in self.record.read(release).collect():
            held.setdefault(folder, []).append(partition)
        out = self.spark.createDataFrame([], schema)
        for folder, partitions in sorted(held.items()):
            part = self.spark.read.schema(schema).parquet(f"{self.root}/data/{folder}/{table}")
            out = out.unionByName(part.where(F.col(PARTITION_COLUMN).isin(partitions)))
        return out

    def overview(self) -> DataFrame:
        """Rows and distinct reports of every table in every release, an empty table with 0."""
        current, parts = self.record.current_version(), []
        for release in self.record.versions():
            for table in RELEASED_TABLES:
                parts.append(self.read(table, release).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("mdr_report_key").alias("report_count"))
                             .select(F.lit(release).alias("release"), F.lit(table).alias("table_name"), "row_count", "report_count",
                                     F.lit(release == current).alias("is_current")))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
