"""Partitioned Parquet tables that are replaced one partition at a time, and versioned tables.

A partition is replaced with Spark's dynamic partition overwrite, which commits through
the output committer: readers never see a partly written file, and partitions absent
from the new data stay as they are. A partition whose new content is empty is cleared
by overwriting its folder alone with an empty result. Small control tables (the load
ledger) are written as numbered versions and never overwritten in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "_partition"


def _partition_folder(spark: SparkSession, value: str) -> str:
    """The folder of a partition, with unusual characters escaped as Spark's writer does."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(
        PARTITION_COLUMN, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Version numbers under ``root`` (folders named ``v<n>``): those with a commit marker, or all."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and re.fullmatch(r"v[0-9]+", name):
            if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def write_partitioned(df: DataFrame, path: str, arranged: bool = False) -> None:
    """Writes rows partitioned by ``_partition``, replacing only the partitions present.

    The rebalance hint groups each partition's rows into few tasks (few files per folder)
    while letting adaptive execution split a partition that is far larger than the rest,
    so one oversized file id never funnels into a single task. Rows that are already
    ``arranged`` like that are written as they lie, in their order.
    """
    out = df if arranged else df.hint("rebalance", PARTITION_COLUMN)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN).parquet(path))


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, replaced: list[str],
                       present: list[str] | None = None, arranged: bool = False) -> None:
    """Makes each partition in ``replaced`` hold exactly its rows of ``df``.

    Partitions with rows are rewritten by one dynamic overwrite; those left without rows
    are cleared by overwriting their folder with an empty result. Other partitions are
    untouched. ``replaced`` is a list of file ids, bounded by the manifest size;
    ``present``, when the caller knows it, names the partitions that have rows and saves
    a pass over ``df``.
    """
    replaced = sorted(set(replaced))
    df = df.where(F.col(PARTITION_COLUMN).isin(replaced)) if replaced else df.limit(0)
    if present is None:
        present = {r[0] for r in df.select(PARTITION_COLUMN).distinct().collect()}
    present = set(present) & set(replaced)
    if present:
        write_partitioned(df, path, arranged)
    empty = df.drop(PARTITION_COLUMN).limit(0)
    for value in sorted(set(replaced) - present):
        folder = f"{path}/{_partition_folder(spark, value)}"
        if path_exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)


class VersionedTable:
    """A table kept as numbered versions ``<root>/v<n>``; the newest committed one is current.

    A ``small`` one, such as a control table, is written as one file.

    A crash mid-write leaves a version without a commit marker, which readers ignore, so
    the previous version stays current.
    """

    def __init__(self, spark: SparkSession, root: str, schema, small: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.small = small

    def versions(self) -> list[int]:
        return list_versions(self.spark, self.root)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version``, by default the current one."""
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v{v}")

    def write(self, df: DataFrame) -> int:
        """Writes ``df`` as the next version.

        Its number is past every version started so far, finished or not.
        """
        v = max(list_versions(self.spark, self.root, committed=False), default=0) + 1
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (rows.coalesce(1) if self.small else rows).write.mode("errorifexists").parquet(f"{self.root}/v{v}")
        return v


class AppendTable:
    """An append-only history table (manifest history, quality history)."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
          .coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)
