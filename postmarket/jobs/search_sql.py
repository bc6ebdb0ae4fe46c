"""Expected-result SQL (DuckDB dialect) for the search jobs in ``postmarket.jobs.search``.

The keyword statements state the same ranking (matched terms first, then BM25 with k1 = 1.2
and b = 0.75, scores rounded to 6 decimals, ties by segment key) and the embedding statements the same cosine
ranking, so they check the Spark plans end to end.
"""

from postmarket.jobs.curated_sql import over_curated

TERMS = r"regexp_extract_all(lower({x}), '[\p{{L}}\p{{Nd}}]+')"

_KEYWORD_CTES = f"""
, seg AS (SELECT mdr_text_key, min(narrative_text) AS t FROM corpus WHERE mdr_text_key IS NOT NULL GROUP BY 1),
tok AS (SELECT mdr_text_key, unnest({TERMS.format(x='t')}) AS term FROM seg),
post AS (SELECT term, mdr_text_key, CAST(count(*) AS INTEGER) AS tf FROM tok GROUP BY 1, 2),
lens AS (SELECT mdr_text_key, len({TERMS.format(x='t')}) AS dl FROM seg),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM lens),
dfs AS (SELECT term, count(*) AS df FROM post GROUP BY 1),
qterms AS (SELECT DISTINCT query_id, term FROM (
  SELECT query_id, unnest({TERMS.format(x='query_text')}) AS term FROM search_requests)),
kw_scores AS (
  SELECT query_id, mdr_text_key, round(matched + bm25 / (1 + bm25), 6) AS score FROM (
  SELECT q.query_id, p.mdr_text_key, count(*) AS matched,
    sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
              / (p.tf + 1.2 * (1 - 0.75 + 0.75 * l.dl / s.avgdl))) AS bm25
  FROM qterms q JOIN post p ON q.term = p.term JOIN dfs d ON d.term = p.term
  JOIN lens l ON l.mdr_text_key = p.mdr_text_key CROSS JOIN stats s
  GROUP BY 1, 2)),
attrs AS (SELECT DISTINCT mdr_text_key, product_code, event_type FROM corpus),
kw_ranked AS (
  SELECT sc.query_id, sc.mdr_text_key, sc.score, r.k,
    row_number() OVER (PARTITION BY sc.query_id ORDER BY sc.score DESC, sc.mdr_text_key) AS rank
  FROM kw_scores sc JOIN search_requests r ON r.query_id = sc.query_id
  WHERE EXISTS (SELECT 1 FROM attrs a WHERE a.mdr_text_key = sc.mdr_text_key
                AND (r.product_code IS NULL OR a.product_code = r.product_code)
                AND (r.event_type IS NULL OR a.event_type = r.event_type))),
sem_scores AS (
  SELECT r.query_id, r.k, v.mdr_text_key,
    list_dot_product(CAST(v.embedding AS DOUBLE[]), CAST(r.query_embedding AS DOUBLE[]))
          / (sqrt(list_dot_product(CAST(v.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])))
             * sqrt(list_dot_product(CAST(r.query_embedding AS DOUBLE[]), CAST(r.query_embedding AS DOUBLE[]))))
          AS score
  FROM search_requests r JOIN segment_vectors v ON TRUE
  WHERE EXISTS (SELECT 1 FROM attrs a WHERE a.mdr_text_key = v.mdr_text_key
                AND (r.product_code IS NULL OR a.product_code = r.product_code)
                AND (r.event_type IS NULL OR a.event_type = r.event_type))),
sem_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, mdr_text_key) AS rank
  FROM sem_scores WHERE score IS NOT NULL),
sem_hits AS (SELECT query_id, CAST(rank AS INTEGER) AS rank, mdr_text_key, score FROM sem_ranked WHERE rank <= k),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mdr_text_key ORDER BY citation_title ASC NULLS LAST,
      report_number ASC NULLS LAST, mdr_report_key ASC NULLS FIRST, source_url ASC NULLS FIRST,
      event_type ASC NULLS FIRST, redaction_flag ASC NULLS FIRST, product_code ASC NULLS FIRST,
      brand_name ASC NULLS FIRST) AS rn
    FROM corpus WHERE mdr_text_key IS NOT NULL) WHERE rn = 1),
cited AS (
  SELECT h.query_id, h.rank, h.mdr_text_key, c.mdr_report_key, c.report_number, c.citation_title,
    c.source_url, c.event_type,
    CASE WHEN c.redaction_flag THEN 'Contains redacted content' END AS redaction_note,
    c.product_code, c.brand_name
  FROM sem_hits h LEFT JOIN chosen c ON h.mdr_text_key = c.mdr_text_key)
"""


def _search(select: str) -> str:
    return over_curated(_KEYWORD_CTES + select)


BUILD_SEARCH_INDEX_SQL = _search("SELECT p.term, p.mdr_text_key, p.tf, d.df FROM post p JOIN dfs d ON p.term = d.term")

SEARCH_NARRATIVES_SQL = _search("""
SELECT query_id, CAST(rank AS INTEGER) AS rank, mdr_text_key, score FROM kw_ranked WHERE rank <= k
""")

_ATTRIBUTES = ["mdr_text_key", "mdr_report_key", "report_number", "text_type_code", "event_type", "product_code", "brand_name",
               "medical_specialty", "device_class", "report_year", "redaction_flag", "citation_title", "source_url"]

FACETED_SEARCH_SQL = _search(", matched AS (\n" + "\nUNION\n".join(
    f"""SELECT sc.query_id, '{a}' AS attribute, CAST(c.{a} AS VARCHAR) AS value, sc.mdr_text_key, sc.score, r.k
FROM kw_scores sc JOIN search_requests r ON r.query_id = sc.query_id JOIN corpus c ON c.mdr_text_key = sc.mdr_text_key
WHERE (r.product_code IS NULL OR c.product_code = r.product_code) AND (r.event_type IS NULL OR c.event_type = r.event_type)
  AND c.{a} IS NOT NULL""" for a in _ATTRIBUTES) + """),
top_values AS (
  SELECT query_id, attribute, value, count(*) AS match_count FROM matched GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY query_id, attribute ORDER BY count(*) DESC, value) = 1)
SELECT m.query_id, m.attribute, m.value, l.match_count,
  CAST(row_number() OVER (PARTITION BY m.query_id, m.attribute ORDER BY m.score DESC, m.mdr_text_key) AS INTEGER) AS rank, m.mdr_text_key
FROM matched m JOIN top_values l ON m.query_id = l.query_id AND m.attribute = l.attribute AND m.value = l.value
QUALIFY rank <= m.k
""")

SEMANTIC_SEARCH_SQL = _search("SELECT query_id, rank, mdr_text_key, score FROM sem_hits")

HYBRID_SEARCH_SQL = _search("""
, fused AS (
  SELECT query_id, mdr_text_key, round(sum(1.0 / (60 + rank)), 12) AS fused_score FROM (
    SELECT query_id, mdr_text_key, rank FROM kw_ranked WHERE rank <= 50
    UNION ALL
    SELECT query_id, mdr_text_key, rank FROM sem_ranked WHERE rank <= 50)
  GROUP BY 1, 2)
SELECT query_id, CAST(rank AS INTEGER) AS rank, mdr_text_key, fused_score FROM (
  SELECT f.*, r.k, row_number() OVER (PARTITION BY f.query_id ORDER BY f.fused_score DESC, f.mdr_text_key)
    AS rank
  FROM fused f JOIN search_requests r ON r.query_id = f.query_id)
WHERE rank <= k
""")

CITE_HITS_SQL = _search("""
SELECT query_id, rank, mdr_text_key, mdr_report_key, report_number, citation_title, source_url, event_type,
  redaction_note,
  'Counts of adverse-event reports cannot show rates, incidence or cause; reports may be incomplete, '
  || 'duplicated or unverified. Not for patient-care decisions.' AS notice
FROM cited
""")

SUMMARIZE_HITS_SQL = _search("""
SELECT query_id, product_code, brand_name, event_type, count(*) AS hit_count,
  list_sort(list_distinct(list(mdr_report_key))) AS report_keys
FROM cited GROUP BY 1, 2, 3, 4
""")

MENTION_COUNT_SQL = over_curated("""
SELECT 'leaking gas' AS phrase, count(DISTINCT mdr_report_key) AS report_count
FROM corpus WHERE contains(lower(narrative_text), 'leaking gas')
""")

MENTION_OUTCOMES_SQL = over_curated(f"""
, asked AS (SELECT *, list_distinct({TERMS.format(x='query_text')}) AS wanted FROM search_requests),
words AS (SELECT mdr_report_key, product_code, event_type, {TERMS.format(x='narrative_text')} AS found FROM corpus),
told AS (SELECT DISTINCT a.query_id, w.mdr_report_key FROM asked a JOIN words w
  ON len(a.wanted) > 0 AND list_has_all(w.found, a.wanted)
  AND (a.product_code IS NULL OR w.product_code = a.product_code) AND (a.event_type IS NULL OR w.event_type = a.event_type)),
listed AS (SELECT DISTINCT mdr_report_key, outcome FROM (
  SELECT mdr_report_key, unnest(from_json(outcome_codes, '["VARCHAR"]')) AS outcome FROM pat) WHERE outcome IS NOT NULL)
SELECT t.query_id, l.outcome, count(*) AS outcome_reports, any_value(n.total) AS mention_reports
FROM told t LEFT JOIN listed l ON l.mdr_report_key = t.mdr_report_key
JOIN (SELECT query_id, count(*) AS total FROM told GROUP BY 1) n ON n.query_id = t.query_id GROUP BY 1, 2
""")
