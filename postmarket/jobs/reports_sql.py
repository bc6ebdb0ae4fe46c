"""Expected-result SQL (DuckDB dialect) for the metrics, analyses, profiles and checks in
``postmarket.jobs.reports``, over the input tables registered as views by name."""

from postmarket.jobs.curated_sql import over_curated

EVENT_COUNTS_BY_YEAR_SQL = over_curated("""
SELECT report_year, count(mdr_report_key) AS report_count,
  CAST(count(*) FILTER (WHERE event_type = 'Death') AS BIGINT) AS death_count,
  CAST(count(*) FILTER (WHERE event_type = 'Injury') AS BIGINT) AS injury_count,
  CAST(count(*) FILTER (WHERE event_type = 'Malfunction') AS BIGINT) AS malfunction_count
FROM star WHERE product_code = (SELECT product_code FROM leading_code)
GROUP BY report_year
""")

REPORT_METRICS_SQL = over_curated("""
SELECT device_class, patient_sex, count(mdr_report_key) AS report_count,
  CAST(count(*) FILTER (WHERE event_type = 'Death') AS BIGINT) AS death_count,
  CAST(count(*) FILTER (WHERE event_type = 'Injury') AS BIGINT) AS injury_count,
  CAST(count(*) FILTER (WHERE event_type = 'Malfunction') AS BIGINT) AS malfunction_count,
  avg(CASE WHEN reporting_lag_days BETWEEN 0 AND 3650 THEN reporting_lag_days END) AS avg_reporting_lag
FROM star GROUP BY device_class, patient_sex
""")

AFFECTED_REPORTS_BY_PROBLEM_SQL = over_curated("""
SELECT device_problem, count(DISTINCT mdr_report_key) AS affected_report_count,
  count(*) AS problem_rows
FROM pstar GROUP BY device_problem
UNION ALL
SELECT NULL, count(DISTINCT mdr_report_key), count(*) FROM pstar
""")

RECENT_REPORT_COUNT_SQL = over_curated("""
SELECT event_type, count(mdr_report_key) AS report_count
FROM star
WHERE product_code = (SELECT product_code FROM leading_code)
  AND date_received BETWEEN DATE '2024-12-06' AND DATE '2026-12-06'
GROUP BY event_type
""")

REPORT_TREND_SQL = over_curated("""
SELECT CAST(date_trunc('quarter', date_received) AS DATE) AS period_start,
  count(mdr_report_key) AS report_count,
  CAST(count(*) FILTER (WHERE event_type = 'Death') AS BIGINT) AS death_count,
  CAST(count(*) FILTER (WHERE event_type = 'Injury') AS BIGINT) AS injury_count,
  CAST(count(*) FILTER (WHERE event_type = 'Malfunction') AS BIGINT) AS malfunction_count
FROM star
WHERE product_code = (SELECT product_code FROM leading_code) AND date_received IS NOT NULL
GROUP BY 1
""")

TOP_MANUFACTURERS_SQL = over_curated("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(mdr_report_key) DESC, manufacturer_name) AS INTEGER) AS rank,
    manufacturer_name, count(mdr_report_key) AS report_count
  FROM star WHERE manufacturer_name IS NOT NULL GROUP BY manufacturer_name)
WHERE rank <= 10
""")

TOP_PROBLEMS_SQL = over_curated("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT mdr_report_key) DESC, device_problem) AS INTEGER)
      AS rank,
    device_problem, count(DISTINCT mdr_report_key) AS affected_report_count
  FROM pstar WHERE device_problem IS NOT NULL GROUP BY device_problem)
WHERE rank <= 10
""")

OUTCOME_BREAKDOWN_SQL = over_curated("""
, cohort AS (
  SELECT DISTINCT mdr_report_key FROM star
  WHERE product_code = (SELECT product_code FROM leading_code) AND mdr_report_key IS NOT NULL),
vals AS (
  SELECT p.mdr_report_key, unnest(from_json(p.outcome_codes, '["VARCHAR"]')) AS outcome
  FROM pat p JOIN cohort c ON p.mdr_report_key = c.mdr_report_key)
SELECT outcome, count(DISTINCT mdr_report_key) AS report_count
FROM vals WHERE outcome IS NOT NULL GROUP BY outcome
""")

PEER_COMPARISON_SQL = over_curated("""
SELECT s.brand_name, s.report_count, s.death_count, s.injury_count, s.malfunction_count,
  s.report_count / sum(s.report_count) OVER () AS report_share,
  coalesce(p.problem_report_count, 0) AS problem_report_count
FROM (
  SELECT brand_name, count(mdr_report_key) AS report_count,
    CAST(count(*) FILTER (WHERE event_type = 'Death') AS BIGINT) AS death_count,
    CAST(count(*) FILTER (WHERE event_type = 'Injury') AS BIGINT) AS injury_count,
    CAST(count(*) FILTER (WHERE event_type = 'Malfunction') AS BIGINT) AS malfunction_count
  FROM star WHERE product_code = (SELECT product_code FROM leading_code) GROUP BY brand_name) s
LEFT JOIN (
  SELECT brand_name, count(DISTINCT mdr_report_key) AS problem_report_count
  FROM pstar WHERE product_code = (SELECT product_code FROM leading_code) GROUP BY brand_name) p
ON s.brand_name IS NOT DISTINCT FROM p.brand_name
""")

REPORT_SPIKES_SQL = over_curated("""
SELECT product_code, period_start, report_count, trailing_mean, rise,
  CAST(row_number() OVER (PARTITION BY product_code ORDER BY rise DESC, period_start) AS INTEGER) AS rank
FROM (
  SELECT *, report_count - trailing_mean AS rise FROM (
    SELECT product_code, period_start, report_count,
      avg(report_count) OVER (PARTITION BY product_code ORDER BY period_start
                              ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS trailing_mean,
      row_number() OVER (PARTITION BY product_code ORDER BY period_start) - 1 AS n_before
    FROM (
      SELECT c.product_code, c.period_start, CAST(coalesce(q.n, 0) AS BIGINT) AS report_count
      FROM (
        SELECT product_code, CAST(unnest(generate_series(lo, hi, INTERVAL 3 MONTH)) AS DATE) AS period_start
        FROM (SELECT product_code, min(qs) AS lo, max(qs) AS hi FROM (
                SELECT product_code, date_trunc('quarter', date_received) AS qs FROM star
                WHERE product_code IS NOT NULL AND date_received IS NOT NULL AND mdr_report_key IS NOT NULL)
              GROUP BY product_code)) c
      LEFT JOIN (
        SELECT product_code, CAST(date_trunc('quarter', date_received) AS DATE) AS period_start, count(*) AS n
        FROM star WHERE product_code IS NOT NULL AND date_received IS NOT NULL AND mdr_report_key IS NOT NULL
        GROUP BY 1, 2) q
      ON c.product_code = q.product_code AND c.period_start = q.period_start))
  WHERE n_before >= 4)
""")

CO_REPORTED_MANUFACTURERS_SQL = over_curated("""
, names AS (SELECT DISTINCT mdr_report_key, device_manufacturer_name AS m FROM dev
            WHERE mdr_report_key IS NOT NULL AND device_manufacturer_name IS NOT NULL)
SELECT a.m AS manufacturer_a, b.m AS manufacturer_b, count(*) AS report_count
FROM names a JOIN names b ON a.mdr_report_key = b.mdr_report_key AND a.m < b.m
GROUP BY 1, 2
""")

VOLUME_BY_YEAR_SQL = over_curated("SELECT report_year, count(*) AS mdr_count FROM fact GROUP BY report_year")

EVENT_TYPE_DISTRIBUTION_SQL = over_curated("""
SELECT event_type, n, round(100.0 * n / sum(n) OVER (), 2) AS pct FROM (
  SELECT CASE WHEN event_type IS NULL OR event_type = '' THEN '(blank)' ELSE event_type END AS event_type,
    count(*) AS n
  FROM fact GROUP BY 1)
""")

COMPLETENESS_SQL = over_curated("""
SELECT count(*) AS total,
  CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE event_type IS NULL OR event_type = '')
       / count(*), 2) END AS pct_null_event_type,
  CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE date_received IS NULL) / count(*), 2) END
    AS pct_null_date_received,
  CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE manufacturer_name IS NULL) / count(*), 2)
    END AS pct_null_manufacturer
FROM fact
""")

DEVICE_CARDINALITY_SQL = over_curated("""
SELECT count(DISTINCT product_code) AS distinct_product_codes, count(DISTINCT brand_name) AS distinct_brands,
  count(DISTINCT device_manufacturer_name) AS distinct_device_mfrs,
  count(DISTINCT medical_specialty) AS distinct_specialties
FROM dev
""")

TOP_SPECIALTIES_SQL = over_curated("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, medical_specialty) AS INTEGER) AS rank,
    medical_specialty, count(*) AS mdr_count
  FROM dev WHERE medical_specialty IS NOT NULL AND medical_specialty NOT IN ('', 'Unknown')
  GROUP BY medical_specialty)
WHERE rank <= 15
""")

NARRATIVE_PROFILE_SQL = over_curated("""
SELECT text_type_code, count(*) AS segments, round(avg(narrative_length), 0) AS avg_len,
  CAST(median(narrative_length) AS DOUBLE) AS median_len,
  round(100.0 * count(*) FILTER (WHERE redaction_flag) / count(*), 2) AS pct_redacted
FROM narr GROUP BY text_type_code
""")

REPORTING_LAG_PROFILE_SQL = over_curated("""
SELECT min(date_received) AS earliest_report, max(date_received) AS latest_report,
  round(avg(reporting_lag_days), 0) AS avg_lag_days, CAST(median(reporting_lag_days) AS DOUBLE) AS median_lag_days
FROM fact WHERE reporting_lag_days BETWEEN 0 AND 36500
""")

EVENT_MIX_BY_YEAR_SQL = over_curated("""
SELECT report_year,
  CASE WHEN event_type IS NULL OR event_type = '' THEN '(blank)' ELSE event_type END AS event_type,
  count(*) AS n
FROM fact WHERE report_year BETWEEN 2010 AND 2026 GROUP BY 1, 2
""")

QUARTERLY_GROWTH_SQL = over_curated("""
SELECT quarter_start, report_count, prev_count,
  CASE WHEN prev_count <> 0 THEN round(100.0 * (report_count - prev_count) / prev_count, 2) END AS growth_pct
FROM (
  SELECT quarter_start, report_count, lag(report_count) OVER (ORDER BY quarter_start) AS prev_count
  FROM (
    SELECT c.quarter_start, CAST(coalesce(q.n, 0) AS BIGINT) AS report_count
    FROM (SELECT CAST(unnest(generate_series(min(qs), max(qs), INTERVAL 3 MONTH)) AS DATE) AS quarter_start
          FROM (SELECT date_trunc('quarter', date_received) AS qs FROM fact WHERE date_received IS NOT NULL)) c
    LEFT JOIN (SELECT CAST(date_trunc('quarter', date_received) AS DATE) AS quarter_start, count(*) AS n
               FROM fact WHERE date_received IS NOT NULL GROUP BY 1) q
    ON c.quarter_start = q.quarter_start))
""")


def _missing(table: str, src: str, field: str) -> str:
    blank = f"{field} IS NULL OR CAST({field} AS VARCHAR) = ''"
    return (f"SELECT '{table}' AS table_name, '{field}' AS field, count(*) AS rows, "
            f"count(*) FILTER (WHERE {blank}) AS missing FROM {src}")


FIELD_MISSING_RATES_SQL = over_curated(
    "SELECT table_name, field, rows, missing, "
    "CASE WHEN rows > 0 THEN round(100.0 * missing / rows, 2) END AS pct_missing FROM (\n"
    + "\nUNION ALL\n".join(
        [_missing("fact_adverse_event", "fact", f) for f in
         ["event_type", "date_received", "manufacturer_name", "product_problem_flag"]]
        + [_missing("dim_device", "dev", f) for f in
           ["product_code", "brand_name", "device_class", "medical_specialty"]]
        + [_missing("patient_outcome", "pat", f) for f in ["patient_sex", "patient_age", "outcome_codes"]])
    + ")")

DEVICE_CLASS_DISTRIBUTION_SQL = over_curated("""
SELECT device_class, n, round(100.0 * n / sum(n) OVER (), 2) AS pct
FROM (SELECT device_class, count(*) AS n FROM star GROUP BY device_class)
""")

SOURCE_DISTRIBUTION_SQL = over_curated("""
SELECT report_source_code, n, round(100.0 * n / sum(n) OVER (), 2) AS pct
FROM (SELECT report_source_code, count(*) AS n FROM fact GROUP BY report_source_code)
""")

USABLE_TEXT_SHARE_SQL = over_curated("""
SELECT text_type_code, count(*) AS segments, count(*) FILTER (WHERE narrative_length >= 20) AS usable,
  round(100.0 * count(*) FILTER (WHERE narrative_length >= 20) / count(*), 2) AS pct_usable
FROM narr GROUP BY text_type_code
""")

PRIMARY_DEVICE_LOSS_SQL = over_curated("""
, per_key AS (
  SELECT mdr_report_key, count(*) AS devices, count(DISTINCT brand_name) AS brands,
    count(DISTINCT device_manufacturer_name) AS mfrs
  FROM dev WHERE mdr_report_key IS NOT NULL GROUP BY mdr_report_key),
pairs AS (
  SELECT DISTINCT mdr_report_key, brand_name FROM dev
  WHERE mdr_report_key IS NOT NULL AND brand_name IS NOT NULL),
hidden AS (
  SELECT count(*) AS brand_pairs,
    count(*) FILTER (WHERE d.brand_name IS NULL OR d.brand_name <> p.brand_name) AS hidden_brand_pairs
  FROM pairs p LEFT JOIN dprim d ON p.mdr_report_key = d.mdr_report_key)
SELECT (SELECT count(*) FILTER (WHERE devices > 1) FROM per_key) AS multi_device_reports,
  (SELECT count(*) FILTER (WHERE brands > 1) FROM per_key) AS multi_brand_reports,
  (SELECT count(*) FILTER (WHERE mfrs > 1) FROM per_key) AS multi_mfr_reports,
  brand_pairs, hidden_brand_pairs,
  CASE WHEN brand_pairs > 0 THEN round(100.0 * hidden_brand_pairs / brand_pairs, 4) END AS pct_hidden
FROM hidden
""")

LOAD_STATUS_SQL = """
SELECT status, count(*) AS partitions, CAST(sum(loaded_records) AS BIGINT) AS loaded_rows
FROM load_ledger GROUP BY status
"""

PARTITION_MISMATCHES_SQL = """
SELECT l.partition, l.loaded_records, CAST(coalesce(s.n, 0) AS BIGINT) AS actual_rows
FROM load_ledger l
LEFT JOIN (SELECT _partition, count(*) AS n FROM device_reports GROUP BY _partition) s
  ON l.partition = s._partition
WHERE l.status = 'LOADED' AND l.loaded_records IS DISTINCT FROM coalesce(s.n, 0)
"""

DUPLICATE_KEYS_SQL = over_curated("""
SELECT count(*) AS duplicate_keys FROM (
  SELECT mdr_report_key FROM fact GROUP BY mdr_report_key HAVING count(*) > 1)
""")

SURPLUS_ROWS_SQL = "SELECT count(*) - count(DISTINCT mdr_report_key) AS surplus_rows FROM device_reports"

CITATION_UNIQUENESS_SQL = over_curated("""
SELECT count(*) AS corpus_rows, count(DISTINCT mdr_text_key) AS distinct_ids,
  count(*) - count(DISTINCT mdr_text_key) AS duplicated_rows
FROM corpus
""")

CHILD_ROW_COUNTS_SQL = over_curated("""
, c AS (
  SELECT 'fact_adverse_event' AS table_name, count(*) AS rows FROM fact
  UNION ALL SELECT 'dim_device', count(*) FROM dev
  UNION ALL SELECT 'event_narrative', count(*) FROM narr
  UNION ALL SELECT 'patient_outcome', count(*) FROM pat
  UNION ALL SELECT 'bridge_device_problem', count(*) FROM prob)
SELECT table_name, rows,
  CASE WHEN (SELECT rows FROM c WHERE table_name = 'fact_adverse_event') > 0
       THEN rows / (SELECT rows FROM c WHERE table_name = 'fact_adverse_event') END AS ratio_to_fact
FROM c
""")

LOAD_RECONCILIATION_SQL = """
SELECT (SELECT count(*) FROM device_reports) AS raw_rows,
  (SELECT count(*) FROM device_reports) AS fact_rows,
  (SELECT CAST(sum(loaded_records) AS BIGINT) FROM load_ledger WHERE status = 'LOADED') AS control_loaded,
  (SELECT count(*) FROM load_ledger WHERE status = 'LOADED') AS partitions_loaded,
  (SELECT count(*) FROM load_ledger WHERE status = 'FAILED') AS partitions_failed,
  (SELECT max(t) FROM (SELECT CAST(sum(coalesce(records, 0)) AS BIGINT) AS t FROM manifest_entries
                       GROUP BY export_date)) AS manifest_total
"""

PROBLEM_TREND_SQL = over_curated("""
SELECT p.device_problem, CAST(date_trunc('quarter', s.date_received) AS DATE) AS period_start,
  count(DISTINCT p.mdr_report_key) AS affected_report_count
FROM prob p JOIN star s ON p.mdr_report_key = s.mdr_report_key
WHERE s.product_code = (SELECT product_code FROM leading_code) AND s.date_received IS NOT NULL AND p.device_problem IS NOT NULL
GROUP BY 1, 2
""")

BRAND_PROBLEM_MATRIX_SQL = over_curated("""
SELECT s.brand_name, p.device_problem, count(DISTINCT p.mdr_report_key) AS affected_report_count
FROM prob p JOIN star s ON p.mdr_report_key = s.mdr_report_key
WHERE s.product_code = (SELECT product_code FROM leading_code) AND p.device_problem IS NOT NULL
GROUP BY 1, 2
""")

MANUFACTURER_NAME_VARIANTS_SQL = over_curated("""
, names AS (
  SELECT 'report' AS source, manufacturer_name, mdr_report_key FROM fact
  UNION ALL SELECT 'device', device_manufacturer_name, mdr_report_key FROM dev),
firms AS (SELECT *, lower(rtrim(manufacturer_name, ' ')) AS firm_name FROM names WHERE manufacturer_name IS NOT NULL),
several AS (
  SELECT source, firm_name, count(DISTINCT mdr_report_key) AS firm_report_count FROM firms
  GROUP BY 1, 2 HAVING count(DISTINCT manufacturer_name) > 1)
SELECT f.source, f.firm_name, f.manufacturer_name, count(DISTINCT f.mdr_report_key) AS report_count, s.firm_report_count
FROM firms f JOIN several s ON f.source = s.source AND f.firm_name = s.firm_name GROUP BY 1, 2, 3, 5
""")

LABELLED_AGREEMENT_SQL = """
WITH labels AS (SELECT DISTINCT * FROM narrative_labels),
judged AS (
  SELECT *, max(labeled_at) OVER (PARTITION BY mdr_text_key) AS newest,
    first_value(failure_mode) OVER (PARTITION BY mdr_text_key ORDER BY labeled_at DESC, failure_mode) AS last_mode,
    first_value(severity_bucket) OVER (PARTITION BY mdr_text_key ORDER BY labeled_at DESC, severity_bucket) AS last_severity
  FROM labels)
SELECT labeled_by, count(*) AS label_count,
  count(*) FILTER (failure_mode = last_mode) AS failure_mode_agreed,
  count(*) FILTER (severity_bucket = last_severity) AS severity_agreed,
  count(*) FILTER (failure_mode = last_mode) / count(*) AS failure_mode_agreement,
  count(*) FILTER (severity_bucket = last_severity) / count(*) AS severity_agreement,
  count(*) FILTER (labeled_at < newest) AS superseded_count,
  count(*) FILTER (labeled_at < newest AND failure_mode = last_mode) AS superseded_agreed
FROM judged GROUP BY 1
"""

_CITED = """
, cited AS (SELECT DISTINCT mdr_report_key, device_problem FROM prob WHERE mdr_report_key IS NOT NULL)
"""

PROBLEM_SPIKES_SQL = over_curated(_CITED + """
, counts AS (
  SELECT c.device_problem, CAST(date_trunc('quarter', s.date_received) AS DATE) AS period_start,
    count(DISTINCT c.mdr_report_key) AS n
  FROM cited c JOIN star s ON c.mdr_report_key = s.mdr_report_key WHERE s.date_received IS NOT NULL GROUP BY 1, 2),
quarters AS (
  SELECT device_problem, CAST(unnest(generate_series(min(period_start), max(period_start), INTERVAL 3 MONTH)) AS DATE) AS period_start
  FROM counts GROUP BY 1),
filled AS (SELECT q.*, coalesce(c.n, 0) AS n FROM quarters q LEFT JOIN counts c USING (device_problem, period_start)),
before AS (
  SELECT *, avg(n) OVER (PARTITION BY device_problem ORDER BY period_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS trailing_mean,
    row_number() OVER (PARTITION BY device_problem ORDER BY period_start) AS place
  FROM filled)
SELECT device_problem, period_start, n AS affected_report_count, trailing_mean, n - trailing_mean AS rise,
  row_number() OVER (PARTITION BY device_problem ORDER BY n - trailing_mean DESC, period_start) AS rank
FROM before WHERE place > 4
""")

_DIMENSIONS = ["event_type", "report_year", "report_source_code", "reporter_occupation", "date_received", "brand_name",
               "generic_name", "product_code", "device_class", "medical_specialty", "manufacturer_name", "patient_sex"]

PROBLEM_REPORTS_BY_DIMENSION_SQL = over_curated(_CITED + "\nUNION ALL\n".join(
    [f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(DISTINCT mdr_report_key) AS affected_report_count "
     "FROM star WHERE mdr_report_key IN (SELECT mdr_report_key FROM cited) GROUP BY 2" for d in _DIMENSIONS]
    + ["SELECT 'device_problem', device_problem, count(*) FROM cited GROUP BY 2"]))

HAZARD_SIGNALS_SQL = over_curated(_CITED + """
, coded AS (
  SELECT DISTINCT c.*, s.product_code FROM cited c JOIN star s ON c.mdr_report_key = s.mdr_report_key
  WHERE s.product_code IS NOT NULL),
cells AS (SELECT product_code, device_problem, count(*) AS a FROM coded GROUP BY 1, 2),
codes AS (SELECT product_code, count(DISTINCT mdr_report_key) AS n FROM coded GROUP BY 1),
events AS (
  SELECT c.product_code, c.device_problem, s.event_type, count(DISTINCT c.mdr_report_key) AS n
  FROM coded c JOIN star s ON c.mdr_report_key = s.mdr_report_key GROUP BY 1, 2, 3),
others AS (
  SELECT x.product_code, x.device_problem, sum(y.a) AS a FROM cells x
  JOIN cells y ON x.device_problem = y.device_problem AND x.product_code <> y.product_code GROUP BY 1, 2)
SELECT x.product_code, x.device_problem, x.a AS affected_report_count,
  CAST(coalesce((SELECT sum(n) FROM events e WHERE e.product_code = x.product_code AND e.device_problem = x.device_problem
    AND event_type = 'Death'), 0) AS BIGINT) AS death_count,
  CAST(coalesce((SELECT sum(n) FROM events e WHERE e.product_code = x.product_code AND e.device_problem = x.device_problem
    AND event_type = 'Injury'), 0) AS BIGINT) AS injury_count,
  CAST(coalesce((SELECT sum(n) FROM events e WHERE e.product_code = x.product_code AND e.device_problem = x.device_problem
    AND event_type = 'Malfunction'), 0) AS BIGINT) AS malfunction_count,
  (x.a / c.n) / (o.a / ((SELECT sum(n) FROM codes) - c.n)) AS reporting_ratio
FROM cells x JOIN codes c ON x.product_code = c.product_code
LEFT JOIN others o ON x.product_code = o.product_code AND x.device_problem = o.device_problem
""")

DEVICE_SAFETY_PROFILES_SQL = over_curated(_CITED + """
, reports AS (SELECT DISTINCT product_code, mdr_report_key FROM star WHERE product_code IS NOT NULL AND mdr_report_key IS NOT NULL),
listed AS (SELECT r.product_code, r.mdr_report_key, c.device_problem FROM reports r JOIN cited c ON r.mdr_report_key = c.mdr_report_key),
top_problems AS (
  SELECT product_code, device_problem, count(*) AS n,
    row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, device_problem) AS place FROM listed GROUP BY 1, 2),
outer_values AS (SELECT mdr_report_key, unnest(from_json(outcome_codes, '["VARCHAR"]')) AS outcome FROM pat),
found AS (
  SELECT r.product_code, v.outcome, count(DISTINCT r.mdr_report_key) AS n
  FROM reports r JOIN (
    SELECT mdr_report_key, unnest(CASE WHEN outcome LIKE '[%]' AND json_valid(outcome) THEN from_json(outcome, '["VARCHAR"]')
      ELSE [outcome] END) AS outcome FROM outer_values) v ON r.mdr_report_key = v.mdr_report_key
  WHERE v.outcome IS NOT NULL GROUP BY 1, 2),
top_outcomes AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY n DESC, outcome) AS place FROM found)
SELECT s.product_code, count(s.mdr_report_key) AS report_count, count(*) FILTER (event_type = 'Death') AS death_count,
  count(*) FILTER (event_type = 'Injury') AS injury_count, count(*) FILTER (event_type = 'Malfunction') AS malfunction_count,
  min(date_received) AS first_received, max(date_received) AS last_received,
  any_value(p.device_problem) AS top_problem, coalesce(any_value(p.n), 0) AS top_problem_reports,
  any_value(o.outcome) AS top_outcome, coalesce(any_value(o.n), 0) AS top_outcome_reports,
  (SELECT min(c.mdr_text_key) FROM corpus c JOIN listed l ON c.mdr_report_key = l.mdr_report_key
   JOIN top_problems t ON t.product_code = l.product_code AND t.device_problem = l.device_problem AND t.place = 1
   WHERE l.product_code = s.product_code) AS example_text_key
FROM star s LEFT JOIN top_problems p ON p.product_code = s.product_code AND p.place = 1
LEFT JOIN top_outcomes o ON o.product_code = s.product_code AND o.place = 1
WHERE s.product_code IS NOT NULL GROUP BY s.product_code
""")

CURRENT_REPORTS_SQL = over_curated("""
SELECT mdr_report_key, event_type, report_number, date_received, report_year, _partition, stored_rows, partition_count
FROM (
  SELECT f.*, row_number() OVER (PARTITION BY f.mdr_report_key ORDER BY starts_with(f._partition, 'all_other'), f._partition DESC,
      event_type NULLS LAST, report_number NULLS LAST, date_received NULLS LAST) AS place, n.stored_rows, n.partition_count
  FROM fact f JOIN (SELECT mdr_report_key, count(*) AS stored_rows, count(DISTINCT _partition) AS partition_count
                    FROM fact GROUP BY 1) n ON f.mdr_report_key = n.mdr_report_key)
WHERE place = 1
""")

ESCALATED_REPORTS_SQL = over_curated("""
SELECT r.mdr_report_key, r._partition, (['Death', 'Injury', 'Malfunction'])[r.now] AS event_type,
  (['Death', 'Injury', 'Malfunction'])[r.before] AS earlier_event_type, p.product_code, p.brand_name
FROM (
  SELECT *, min(now) OVER (PARTITION BY mdr_report_key ORDER BY NOT starts_with(_partition, 'all_other'), _partition
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT mdr_report_key, _partition,
          min(CASE event_type WHEN 'Death' THEN 1 WHEN 'Injury' THEN 2 WHEN 'Malfunction' THEN 3 ELSE 4 END) AS now
        FROM fact WHERE mdr_report_key IS NOT NULL GROUP BY ALL)) r
LEFT JOIN dprim p ON p.mdr_report_key = r.mdr_report_key
WHERE r.now < r.before
""")
