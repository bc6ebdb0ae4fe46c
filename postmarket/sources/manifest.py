"""Published manifests: the file list of an export, partition ids and load scopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCOPES = {"full": None, "2016_on": 2016, "2021_on": 2021}
UNDATED_PREFIX = "all_other"


def partition_id(url: Column) -> Column:
    """File id of an archive URL.

    ``.../2019q3/device-event-0001-of-0100.json.zip`` gives ``2019q3-0001``: the last folder
    name, a dash, then the four digits after ``device-event-``. Any other URL gives its
    base name without ``.json.zip``.
    """
    m = F.regexp_extract(url, r"([^/]+)/device-event-([0-9]{4})[^/]*$", 0)
    folder = F.regexp_extract(url, r"([^/]+)/device-event-([0-9]{4})[^/]*$", 1)
    part = F.regexp_extract(url, r"([^/]+)/device-event-([0-9]{4})[^/]*$", 2)
    base = F.regexp_replace(F.substring_index(url, "/", -1), r"\.json\.zip$", "")
    return F.when(m != "", F.concat(folder, F.lit("-"), part)).otherwise(base)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Entries of the newest export only (ISO dates compare as text)."""
    newest = entries.agg(F.max("export_date").alias("export_date"))
    return entries.join(F.broadcast(newest), "export_date", "left_semi")


def manifest_scan(entries: DataFrame) -> DataFrame:
    """One row per file of the newest manifest: id, URL, position, declared count (null as 0)."""
    latest = latest_entries(entries)
    return latest.select(
        partition_id(F.col("file")).alias("partition"),
        "file", "position",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.to_date("export_date").alias("export_date"))


def like_to_regex(pattern: str) -> str:
    """A load pattern as an anchored regex: ``%`` is any run, ``_`` literal, the rest regex."""
    return "^(" + pattern.replace("%", ".*") + ")$"


def scope_filter(files: DataFrame, scope: str = "full", pattern: str | None = None) -> DataFrame:
    """Files of a named scope (full, 2016_on, 2021_on; undated files always kept) matching a pattern."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {sorted(SCOPES)}")
    out = files
    start = SCOPES[scope]
    if start is not None:
        pid = F.col("partition")
        year = F.substring(pid, 1, 4)
        dated = year.rlike("^[0-9]{4}$") & (year.try_cast("int") >= start)
        out = out.where(dated | pid.startswith(UNDATED_PREFIX))
    if pattern is not None:
        out = out.where(F.col("partition").rlike(like_to_regex(pattern)))
    return out


def manifest_totals(entries: DataFrame) -> DataFrame:
    """One history row per export: date, summed declared records (null as 0), file count."""
    return entries.groupBy(F.to_date("export_date").alias("endpoint_export_dt")).agg(
        F.sum(F.coalesce(F.col("records"), F.lit(0))).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("partition_count"))


def manifest_document(entries: DataFrame) -> DataFrame:
    """Each export's manifest rebuilt as one JSON document, kept with its history row."""
    files = F.sort_array(F.collect_list(F.struct(
        F.col("position"), F.col("file"), F.col("records"))))
    return entries.groupBy(F.to_date("export_date").alias("endpoint_export_dt")).agg(
        F.to_json(F.struct(F.first("export_date").alias("export_date"),
                           F.sum(F.coalesce(F.col("records"), F.lit(0))).alias("total_records"),
                           files.alias("partitions"))).alias("raw_manifest"))


DOCUMENT_SCHEMA = """results struct<device: struct<event: struct<
    export_date: string, total_records: string, partitions: array<struct<file: string, records: string>>>>>"""


def read_manifest_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file listed in the published manifest documents under ``path``, one document a file.

    Counts may be written as numbers or text; a missing one is 0. Raises on a document
    without ``results.device.event``, be it another document or no JSON at all.
    """
    event = F.col("results.device.event")
    checked = F.when(event.isNull(), F.raise_error(F.concat(F.lit("no results.device.event in "), F.input_file_name()))).otherwise(event)
    events = spark.read.schema(DOCUMENT_SCHEMA).json(path, multiLine=True).select(checked.alias("event"))
    return (events.select(F.col("event.export_date").cast("date").alias("export_date"),
                          F.col("event.total_records").cast("bigint").alias("total_records"),
                          F.posexplode("event.partitions").alias("list_position", "listed"))
            .select("export_date", "list_position", partition_id(F.col("listed.file")).alias("partition"), "listed.file",
                    F.coalesce(F.col("listed.records").cast("bigint"), F.lit(0)).cast("bigint").alias("records"), "total_records"))
