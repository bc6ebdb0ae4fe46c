"""Expected-result SQL (DuckDB dialect) for the curated tables, used to test the Spark jobs.

Each statement reads the input tables registered as views under their own names
(``device_reports``, ``load_ledger``, ...) and states independently of Spark what a
job returns. The fragments below are composed into one statement per job.
"""

FACT_ADVERSE_EVENT_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_received, '[0-9]{8}')
         THEN CAST(try_strptime(date_received, '%Y%m%d') AS DATE) END AS d_received,
    CASE WHEN regexp_full_match(date_of_event, '[0-9]{8}')
         THEN CAST(try_strptime(date_of_event, '%Y%m%d') AS DATE) END AS d_event,
    CASE WHEN regexp_full_match(date_report, '[0-9]{8}')
         THEN CAST(try_strptime(date_report, '%Y%m%d') AS DATE) END AS d_report
  FROM device_reports)
SELECT mdr_report_key, event_type, report_source_code,
  CASE WHEN source_type IS NULL THEN NULL
       ELSE array_to_string(list_transform(source_type, lambda x: coalesce(x, '')), '; ') END AS source_type,
  reporter_occupation_code, adverse_event_flag, product_problem_flag,
  CASE WHEN type_of_report IS NULL THEN NULL
       ELSE array_to_string(list_transform(type_of_report, lambda x: coalesce(x, '')), '; ') END AS type_of_report,
  manufacturer_name, report_number,
  CAST(round(TRY_CAST(number_devices_in_event AS DECIMAL(38,10))) AS BIGINT) AS number_devices_in_event,
  CAST(round(TRY_CAST(number_patients_in_event AS DECIMAL(38,10))) AS BIGINT) AS number_patients_in_event,
  d_received AS date_received, d_event AS date_of_event, d_report AS date_report,
  CAST(date_diff('day', d_event, d_received) AS INTEGER) AS reporting_lag_days,
  CAST(year(d_received) AS INTEGER) AS report_year,
  _partition, _export_date
FROM parsed
"""

DIM_DEVICE_SQL = """
SELECT mdr_report_key, d.device_sequence_number AS device_sequence_number, d.brand_name AS brand_name,
  d.generic_name AS generic_name, d.manufacturer_d_name AS device_manufacturer_name,
  d.model_number AS model_number, d.catalog_number AS catalog_number, d.lot_number AS lot_number,
  d.device_report_product_code AS product_code, d.implant_flag AS implant_flag, d.udi_di AS udi_di,
  d.openfda.device_class AS device_class, d.openfda.device_name AS openfda_device_name,
  d.openfda.medical_specialty_description AS medical_specialty,
  d.openfda.regulation_number AS regulation_number, _partition
FROM (SELECT mdr_report_key, _partition, unnest(device) AS d FROM device_reports)
"""

EVENT_NARRATIVE_SQL = """
SELECT mdr_report_key, t.mdr_text_key AS mdr_text_key, t.text_type_code AS text_type_code,
  t.text AS narrative_text, CAST(length(t.text) AS INTEGER) AS narrative_length,
  (contains(lower(t.text), '(b)(4)') OR contains(lower(t.text), '(b)(6)')) AS redaction_flag, _partition
FROM (SELECT mdr_report_key, _partition, unnest(mdr_text) AS t FROM device_reports)
WHERE t.text IS NOT NULL
"""

PATIENT_OUTCOME_SQL = """
SELECT mdr_report_key, p.patient_sequence_number AS patient_sequence_number, p.patient_age AS patient_age,
  p.patient_sex AS patient_sex, p.patient_weight AS patient_weight,
  CAST(to_json(p.patient_problems) AS VARCHAR) AS patient_problems,
  CAST(to_json(p.sequence_number_outcome) AS VARCHAR) AS outcome_codes, _partition
FROM (SELECT mdr_report_key, _partition, unnest(patient) AS p FROM device_reports)
"""

BRIDGE_DEVICE_PROBLEM_SQL = """
SELECT mdr_report_key, device_problem, _partition
FROM (SELECT mdr_report_key, _partition, unnest(product_problems) AS device_problem FROM device_reports)
WHERE device_problem IS NOT NULL
"""

DEVICE_PRIMARY_SQL = f"""
SELECT mdr_report_key, brand_name, generic_name, device_manufacturer_name, product_code, device_class,
  medical_specialty
FROM (
  SELECT *, row_number() OVER (PARTITION BY mdr_report_key ORDER BY
    device_sequence_number ASC NULLS LAST, brand_name ASC NULLS LAST, product_code ASC NULLS LAST,
    generic_name ASC NULLS LAST, device_manufacturer_name ASC NULLS LAST, device_class ASC NULLS LAST,
    medical_specialty ASC NULLS LAST) AS rn
  FROM ({DIM_DEVICE_SQL}))
WHERE rn = 1
"""

PATIENT_PRIMARY_SQL = f"""
SELECT mdr_report_key, coalesce(min(nullif(patient_sex, '')), 'Unknown') AS patient_sex
FROM ({PATIENT_OUTCOME_SQL})
GROUP BY mdr_report_key
"""

# Named building blocks for statements over the curated tables.
CURATED_CTES = f"""
fact AS ({FACT_ADVERSE_EVENT_SQL}),
dev AS ({DIM_DEVICE_SQL}),
narr AS ({EVENT_NARRATIVE_SQL}),
pat AS ({PATIENT_OUTCOME_SQL}),
prob AS ({BRIDGE_DEVICE_PROBLEM_SQL}),
dprim AS ({DEVICE_PRIMARY_SQL}),
pprim AS ({PATIENT_PRIMARY_SQL}),
enriched AS (
  SELECT n.mdr_report_key, n.mdr_text_key, n.text_type_code, n.narrative_text, n.narrative_length,
    n.redaction_flag, f.event_type, f.date_received, f.report_year, f.reporter_occupation_code,
    d.brand_name, d.generic_name, d.device_manufacturer_name, d.product_code, d.device_class,
    d.medical_specialty
  FROM narr n JOIN fact f ON n.mdr_report_key = f.mdr_report_key
  LEFT JOIN dprim d ON n.mdr_report_key = d.mdr_report_key),
corpus AS (
  SELECT n.mdr_text_key, n.mdr_report_key, n.narrative_text, n.text_type_code, n.redaction_flag,
    f.event_type, f.report_year, f.report_number, d.product_code, d.brand_name, d.medical_specialty,
    d.device_class,
    coalesce(d.brand_name, '(unknown device)') || ' - ' || coalesce(f.event_type, '?') || ', '
      || coalesce(CAST(f.report_year AS VARCHAR), '?') AS citation_title,
    'https://api.fda.gov/device/event.json?search=mdr_report_key:' || n.mdr_report_key || '&limit=1'
      AS source_url
  FROM narr n JOIN fact f ON n.mdr_report_key = f.mdr_report_key
  LEFT JOIN dprim d ON n.mdr_report_key = d.mdr_report_key
  WHERE n.narrative_length >= 20),
star AS (
  SELECT f.mdr_report_key, f.event_type, f.report_year, f.report_source_code,
    f.reporter_occupation_code AS reporter_occupation, f.date_received, f.reporting_lag_days,
    d.brand_name, d.generic_name, d.product_code, d.device_class, d.medical_specialty,
    d.device_manufacturer_name AS manufacturer_name, p.patient_sex
  FROM fact f
  LEFT JOIN dprim d ON f.mdr_report_key = d.mdr_report_key
  LEFT JOIN pprim p ON f.mdr_report_key = p.mdr_report_key),
pstar AS (
  SELECT b.mdr_report_key, b.device_problem, s.event_type, s.report_year, s.product_code, s.brand_name,
    s.manufacturer_name, s.patient_sex
  FROM prob b LEFT JOIN star s ON b.mdr_report_key = s.mdr_report_key),
leading_code AS (
  SELECT product_code FROM star WHERE product_code IS NOT NULL
  GROUP BY product_code ORDER BY count(*) DESC, product_code ASC LIMIT 1)
"""


def over_curated(select: str) -> str:
    """A statement that may use the curated building blocks by name."""
    return f"WITH {CURATED_CTES}\n{select}"


NARRATIVE_ENRICHED_SQL = over_curated("SELECT * FROM enriched")
SEARCH_CORPUS_SQL = over_curated("SELECT * FROM corpus")
EVENT_STAR_SQL = over_curated("SELECT * FROM star")
PROBLEM_STAR_SQL = over_curated("SELECT * FROM pstar")
