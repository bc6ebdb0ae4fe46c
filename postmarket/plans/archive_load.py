"""Loads the publisher's zip archives into the raw store, each one whole or not at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmarket.plans.ingest import landed_rows
from postmarket.plans.store import replace_partitions
from postmarket.session import new_workspace
from postmarket.sources.archive_files import ArchiveSource
from postmarket.sources.archives import parsed_lines
from postmarket.sources.manifest import partition_id


def archive_outcomes(fetched: DataFrame, lines: DataFrame) -> DataFrame:
    """(file, partition, status, loaded_records, report_keys, reason) of every archive.

    ``fetched`` comes from the archive source, ``lines`` are its reports parsed. A failed archive counts 0.
    """
    files = fetched.groupBy(F.col("src_file").alias("file")).agg(F.min("error").alias("_error"))
    checked = lines.groupBy(F.col("src_file").alias("file")).agg(
        F.count(F.lit(1)).alias("_records"), F.count_distinct("mdr_report_key").alias("_keys"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("_bad"))
    reason = F.coalesce("_error", F.when(F.col("_bad").isNotNull(), F.concat(F.lit("invalid report "), F.col("_bad").cast("string"))))

    def counted(name: str) -> Column:
        return F.when(reason.isNull(), F.coalesce(name, F.lit(0))).otherwise(0).cast("bigint")

    return files.join(checked, "file", "left").select(
        "file", partition_id(F.col("file")).alias("partition"), F.when(reason.isNull(), "LOADED").otherwise("FAILED").alias("status"),
        counted("_records").alias("loaded_records"), counted("_keys").alias("report_keys"), reason.alias("reason"))


def load_archives(spark: SparkSession, folder: str, store: str, failures: str, base_url: str = "",
                  export_date: dt.date | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Loads every archive below ``folder`` and returns each one's outcome.

    The reports of sound archives replace their partitions of ``store``. A damaged archive changes nothing there
    and is appended to ``failures`` with its reason. Each archive is unpacked once.
    """
    now = now or dt.datetime.now()
    spark.dataSource.register(ArchiveSource)
    unpacked = new_workspace(spark, "unpacked-archives")
    spark.read.format("report_archives").option("base_url", base_url).load(folder).write.parquet(unpacked)
    fetched = spark.read.parquet(unpacked)
    lines = parsed_lines(fetched)
    outcomes = archive_outcomes(fetched, lines).checkpoint()
    loaded = [tuple(r) for r in outcomes.where("status = 'LOADED'").select("partition", "loaded_records").collect()]
    replace_partitions(spark, landed_rows(lines, outcomes, export_date, now), store, [p for p, _ in loaded], [p for p, n in loaded if n])
    (outcomes.where("status = 'FAILED'").select(F.col("file").alias("src_file"), "partition", "reason", F.lit(now).alias("failed_at"))
     .write.mode("append").parquet(failures))
    return outcomes
