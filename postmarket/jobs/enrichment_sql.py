"""Expected-result SQL (DuckDB dialect) for the enrichment jobs: the sample, the lexicon
labels and the check of the enrichment table."""

from postmarket.jobs.curated_sql import over_curated
from postmarket.operators.enrich import (FAILURE_MODE_FALLBACK, FAILURE_MODE_PHRASES, SEVERITY_FALLBACK,
                                         SEVERITY_PHRASES)


def _score(phrases) -> str:
    return "(" + " + ".join(f"CAST(contains(lower(narrative_text), '{p}') AS INTEGER)" for p in phrases) + ")"


def _failure_mode_case() -> str:
    labels = list(FAILURE_MODE_PHRASES)
    scores = [_score(FAILURE_MODE_PHRASES[label]) for label in labels]
    whens = []
    for i, label in enumerate(labels):
        conds = [f"{scores[i]} > 0"]
        conds += [f"{scores[i]} > {scores[j]}" for j in range(i)]
        conds += [f"{scores[i]} >= {scores[j]}" for j in range(i + 1, len(labels))]
        whens.append(f"WHEN {' AND '.join(conds)} THEN '{label}'")
    return f"CASE {' '.join(whens)} ELSE '{FAILURE_MODE_FALLBACK}' END"


def _severity_case() -> str:
    whens = " ".join(f"WHEN {_score(p)} > 0 THEN '{label}'" for label, p in SEVERITY_PHRASES.items())
    return f"CASE {whens} ELSE '{SEVERITY_FALLBACK}' END"


_DESCRIPTIONS = """
, descs AS (
  SELECT mdr_text_key, min(narrative_text) AS narrative_text FROM narr
  WHERE text_type_code = 'Description of Event or Problem' AND mdr_text_key IS NOT NULL
  GROUP BY mdr_text_key)
"""

_SAMPLE = """
, sample AS (
  SELECT mdr_text_key, mdr_report_key, narrative_text FROM enriched
  WHERE text_type_code = 'Description of Event or Problem' AND narrative_length BETWEEN 40 AND 4000
    AND mdr_text_key IS NOT NULL
  ORDER BY mdr_text_key, mdr_report_key NULLS LAST, narrative_text NULLS LAST
  LIMIT 200)
"""

ENRICHMENT_SAMPLE_SQL = over_curated(_SAMPLE + "SELECT * FROM sample")

CLASSIFY_FAILURE_MODE_SQL = over_curated(
    _DESCRIPTIONS + f"SELECT mdr_text_key, {_failure_mode_case()} AS failure_mode FROM descs")

CLASSIFY_SEVERITY_SQL = over_curated(
    _DESCRIPTIONS + f"SELECT mdr_text_key, {_severity_case()} AS severity_bucket FROM descs")

ENRICHMENT_CHECK_SQL = over_curated(_SAMPLE + """
SELECT count(*) AS rows, count(DISTINCT mdr_text_key) AS distinct_segments,
  count(DISTINCT mdr_report_key) AS distinct_reports
FROM sample
""")

FAILURE_MODES_BY_PRODUCT_SQL = over_curated(_DESCRIPTIONS + f"""
, judged AS (SELECT mdr_text_key, {_failure_mode_case()} AS failure_mode FROM descs),
reviewed AS (
  SELECT mdr_text_key, failure_mode FROM narrative_labels
  QUALIFY row_number() OVER (PARTITION BY mdr_text_key ORDER BY labeled_at DESC, failure_mode) = 1),
segments AS (
  SELECT DISTINCT e.product_code, j.mdr_text_key, j.failure_mode, r.failure_mode AS reviewed
  FROM enriched e JOIN judged j ON e.mdr_text_key = j.mdr_text_key LEFT JOIN reviewed r ON r.mdr_text_key = j.mdr_text_key
  WHERE e.product_code IS NOT NULL AND e.text_type_code = 'Description of Event or Problem'),
modes AS (SELECT unnest({[*FAILURE_MODE_PHRASES, FAILURE_MODE_FALLBACK]}) AS failure_mode)
SELECT s.product_code, m.failure_mode, count(*) AS code_segments, count(*) FILTER (s.failure_mode = m.failure_mode) AS segment_count,
  count(*) FILTER (s.reviewed = m.failure_mode) AS reviewed_count
FROM segments s, modes m GROUP BY 1, 2
""")
