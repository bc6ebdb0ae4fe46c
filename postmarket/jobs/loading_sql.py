"""Expected-result SQL (DuckDB dialect) for the manifest, planning, ledger and refresh jobs."""

from postmarket.jobs.curated_sql import over_curated

_FILE_ID = r"'([^/]+)/device-event-([0-9]{4})[^/]*$'"

PARTITION_ID_SQL = (
    f"CASE WHEN regexp_matches(file, {_FILE_ID}) "
    f"THEN regexp_extract(file, {_FILE_ID}, 1) || '-' || regexp_extract(file, {_FILE_ID}, 2) "
    "ELSE regexp_replace(regexp_extract(file, '[^/]*$'), '\\.json\\.zip$', '') END")

_SCAN = f"""
WITH scan AS (
  SELECT {PARTITION_ID_SQL} AS partition, file, position, CAST(coalesce(records, 0) AS BIGINT) AS records,
    CAST(export_date AS DATE) AS export_date
  FROM manifest_entries WHERE export_date = (SELECT max(export_date) FROM manifest_entries))
"""

MANIFEST_SCAN_SQL = _SCAN + "SELECT * FROM scan"

SCOPE_FILTER_SQL = _SCAN + """
SELECT * FROM scan
WHERE ((regexp_full_match(substr(partition, 1, 4), '[0-9]{4}') AND CAST(substr(partition, 1, 4) AS INTEGER) >= 2016)
       OR starts_with(partition, 'all_other'))
  AND regexp_full_match(partition, '(.*q4-.*)')
"""

PLAN_BACKFILL_SQL = _SCAN + """
SELECT partition, file, position, records FROM scan
WHERE partition NOT IN (SELECT partition FROM load_ledger WHERE status = 'LOADED')
"""

PLAN_SYNC_SQL = _SCAN + """
SELECT * FROM (
  SELECT s.partition, s.file, s.position, s.records,
    CASE WHEN l.partition IS NULL THEN 'new'
         WHEN l.status IS DISTINCT FROM 'LOADED' THEN 'not_loaded'
         WHEN l.export_date IS DISTINCT FROM s.export_date THEN 'export_changed'
         WHEN coalesce(l.manifest_records, 0) <> s.records THEN 'count_changed' END AS reason
  FROM scan s LEFT JOIN load_ledger l ON s.partition = l.partition)
WHERE reason IS NOT NULL
"""

SNAPSHOT_MANIFEST_SQL = """
SELECT CAST(export_date AS DATE) AS endpoint_export_dt, CAST(sum(coalesce(records, 0)) AS BIGINT) AS total_records,
  count(*) AS partition_count
FROM manifest_entries GROUP BY export_date
"""

ORPHAN_PARTITIONS_SQL = _SCAN + """
, stored AS (SELECT _partition AS partition, count(*) AS n FROM device_reports GROUP BY 1),
known AS (
  SELECT coalesce(s.partition, l.partition) AS partition, l.status, CAST(coalesce(s.n, 0) AS BIGINT) AS store_rows
  FROM stored s FULL JOIN load_ledger l ON s.partition = l.partition)
SELECT * FROM known WHERE partition NOT IN (SELECT partition FROM scan)
"""

REPAIR_LEDGER_SQL = """
WITH mism AS (
  SELECT l.partition FROM load_ledger l
  LEFT JOIN (SELECT _partition, count(*) AS n FROM device_reports GROUP BY 1) s ON l.partition = s._partition
  WHERE l.status = 'LOADED' AND l.loaded_records IS DISTINCT FROM coalesce(s.n, 0))
SELECT partition, CASE WHEN partition IN (SELECT partition FROM mism) THEN 'PENDING' ELSE status END AS status,
  loaded_records, manifest_records, export_date
FROM load_ledger
"""

REFRESH_CURATED_SQL = over_curated("""
SELECT 'fact_adverse_event' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'dim_device', count(*) FROM dev
UNION ALL SELECT 'event_narrative', count(*) FROM narr
UNION ALL SELECT 'patient_outcome', count(*) FROM pat
UNION ALL SELECT 'bridge_device_problem', count(*) FROM prob
""")

QUALITY_MONITOR_SQL = over_curated("""
, m AS (SELECT CAST(max(captured_at) AS TIMESTAMP) AS measured_at FROM manifest_entries)
SELECT metric_name, value, (SELECT measured_at FROM m) AS measured_at FROM (
  SELECT 'row_count' AS metric_name, count(*) AS value FROM fact
  UNION ALL SELECT 'duplicate_count', count(mdr_report_key) - count(DISTINCT mdr_report_key) FROM fact
  UNION ALL SELECT 'null_count_event_type', count(*) FILTER (WHERE event_type IS NULL) FROM fact
  UNION ALL SELECT 'null_count_date_received', count(*) FILTER (WHERE date_received IS NULL) FROM fact)
""")
