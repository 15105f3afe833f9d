"""Reference SQL (DuckDB dialect) stating what each job returns, for tests against DuckDB.

Each statement reads the survey tables registered as views under their names
(surveys, survey_waves, wave_columns, submissions, column_aliases,
salary_bands).  They share one chain of common table expressions, ``BASE``:
declared waves, parsed headers, the crosswalk with matching keys, key classes,
safe keys, resolved aliases, the harmonised schema, per-wave positions and a
respondent view with the mart columns.  The SQL is written independently of the
Spark code and kept deliberately plain.

DuckDB has no NFKD function; ``strip_accents`` plus an explicit mapping of the
masculine ordinal (º -> o) matches NFKD-then-delete-non-ASCII on the labels these
tables hold.
"""

from __future__ import annotations

# Respondent-view columns and the harmonised keys they read, as in the marts.
_VIEW = {
    "seniority": "seniority", "gender": "gender", "salary_band": "monthly salary band",
    "region": "home region", "job_title": "current role", "education": "education level",
    "uses_llm": "uses llms for business problems", "work_model": "work_model",
    "tech_0": "python", "tech_1": "r", "tech_2": "sql", "tech_3": "scala", "tech_4": "julia",
    "tech_5": "rust", "tech_6": "c c c", "tech_7": "sql server",
}
_TECHS = ["python", "r", "sql", "scala", "julia", "rust", "c c c", "sql server"]

_TUPLE = r"""'(?s)^\(''([^'']*)'',\s*''(.*)''\)$'"""
_STRIP = r"""'^\s+|\s+$'"""


def _key(expr: str) -> str:
    return (f"trim(regexp_replace(regexp_replace(strip_accents(replace(lower(regexp_replace({expr}, {_STRIP}, '', 'g')),"
            f" 'º', 'o')), '[^\\x00-\\x7F]', '', 'g'), '[^a-z0-9]+', ' ', 'g'))")


_POS_COLS = ",\n    ".join(
    f"max(p.position) FILTER (WHERE p.column_name = '{col}') AS p_{name}" for name, col in _VIEW.items())
_VIEW_COLS = ",\n    ".join(f"nullif(s.cells[w.p_{name} + 1], '') AS {name}" for name in _VIEW)
_NUM = r"""regexp_full_match({x}, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')"""


def _flag(x: str) -> str:
    return f"CASE WHEN {_NUM.format(x=x)} THEN CAST(trim({x}) AS DOUBLE) END"


_MARTS = """(VALUES
    ('gender_by_seniority', ['seniority', 'gender', 'monthly salary band'], false, 1),
    ('salary_by_seniority', ['seniority', 'monthly salary band'], false, 2),
    ('llm_adoption', ['uses llms for business problems'], false, 3),
    ('technology_adoption', ['python', 'r', 'sql', 'scala', 'julia', 'rust', 'c c c', 'sql server'], true, 4),
    ('region_by_seniority', ['home region', 'seniority', 'monthly salary band'], false, 5),
    ('salary_by_job', ['current role', 'monthly salary band'], false, 6),
    ('salary_by_education', ['education level', 'monthly salary band'], false, 7),
    ('work_model_by_wave', ['work_model'], false, 8)) AS m(mart, req, any_of, mart_order)"""

BASE = f"""
waves_d AS (
  SELECT survey_id, wave_id, wave_label, header_dialect, opens_at,
         CAST(row_number() OVER (PARTITION BY survey_id ORDER BY opens_at, wave_id) AS INTEGER) AS wave_order,
         CAST(count(*) OVER (PARTITION BY survey_id) AS INTEGER) AS n_declared
  FROM survey_waves),
parsed AS (
  SELECT c.column_id, w.survey_id, c.wave_id, w.wave_label, w.wave_order, CAST(c.position AS INTEGER) AS position,
         c.raw_header, w.header_dialect,
         CASE WHEN w.header_dialect = 'tuple' THEN regexp_matches(c.raw_header, {_TUPLE})
              WHEN w.header_dialect = 'prefixed' THEN strpos(c.raw_header, '_') > 0
              ELSE false END AS follows,
         CASE WHEN w.header_dialect = 'tuple' AND regexp_matches(c.raw_header, {_TUPLE})
                THEN regexp_replace(regexp_extract(c.raw_header, {_TUPLE}, 1), {_STRIP}, '', 'g')
              WHEN w.header_dialect = 'prefixed' AND strpos(c.raw_header, '_') > 0
                THEN substr(c.raw_header, 1, strpos(c.raw_header, '_') - 1)
              ELSE c.raw_header END AS code,
         CASE WHEN w.header_dialect = 'tuple' AND regexp_matches(c.raw_header, {_TUPLE})
                THEN regexp_replace(regexp_extract(c.raw_header, {_TUPLE}, 2), {_STRIP}, '', 'g')
              WHEN w.header_dialect = 'prefixed' AND strpos(c.raw_header, '_') > 0
                THEN substr(c.raw_header, strpos(c.raw_header, '_') + 1)
              ELSE c.raw_header END AS label
  FROM wave_columns c JOIN waves_d w USING (wave_id)),
xw AS (SELECT *, {_key('label')} AS key FROM parsed),
nd AS (SELECT survey_id, CAST(count(*) AS INTEGER) AS n_declared FROM survey_waves GROUP BY survey_id),
kw AS (SELECT survey_id, key, wave_id, count(*) AS n_in_wave FROM xw GROUP BY survey_id, key, wave_id),
ks AS (
  SELECT k.survey_id, k.key, CAST(count(*) AS INTEGER) AS n_waves, CAST(sum(k.n_in_wave) AS BIGINT) AS n_columns,
         nd.n_declared, count(*) = nd.n_declared AS complete,
         count(*) = nd.n_declared AND max(k.n_in_wave) > 1 AS ambiguous,
         count(*) = nd.n_declared AND max(k.n_in_wave) = 1 AND k.key <> '' AS safe
  FROM kw k JOIN nd USING (survey_id) GROUP BY k.survey_id, k.key, nd.n_declared),
safe_q AS (
  SELECT x.survey_id, x.key,
         CAST(row_number() OVER (PARTITION BY x.survey_id ORDER BY x.position, x.column_id) AS INTEGER) AS key_order
  FROM xw x JOIN ks USING (survey_id, key) WHERE ks.safe AND x.wave_order = 1),
alias_g AS (
  SELECT survey_id, target_column, wave_id, count(*) AS n_rows, min(raw_header) AS raw_header
  FROM column_aliases GROUP BY survey_id, target_column, wave_id),
hdr_pos AS (SELECT wave_id, raw_header, min(position) AS position FROM wave_columns GROUP BY wave_id, raw_header),
resolved AS (
  SELECT t.survey_id, t.target_column, w.wave_id, w.wave_label,
         CASE WHEN g.n_rows = 1 THEN g.raw_header END AS raw_header,
         CAST(CASE WHEN g.n_rows = 1 THEN h.position END AS INTEGER) AS position,
         CASE WHEN g.n_rows IS NULL THEN 'no_alias' WHEN g.n_rows > 1 THEN 'conflict'
              WHEN h.position IS NOT NULL THEN 'found' ELSE 'unknown_header' END AS status
  FROM (SELECT DISTINCT survey_id, target_column FROM column_aliases) t
  JOIN waves_d w USING (survey_id)
  LEFT JOIN alias_g g ON g.survey_id = t.survey_id AND g.target_column = t.target_column AND g.wave_id = w.wave_id
  LEFT JOIN hdr_pos h ON h.wave_id = w.wave_id AND h.raw_header = g.raw_header AND g.n_rows = 1),
schema_c AS (
  SELECT survey_id, column_name,
         CAST(row_number() OVER (PARTITION BY survey_id ORDER BY grp, sub NULLS LAST, column_name) AS INTEGER) AS ordinal,
         source
  FROM (SELECT survey_id, key AS column_name, 1 AS grp, key_order AS sub, 'safe' AS source FROM safe_q
        UNION ALL
        SELECT DISTINCT survey_id, target_column, 2, NULL, 'alias' FROM column_aliases
        WHERE survey_id IN (SELECT survey_id FROM survey_waves)
        UNION ALL
        SELECT DISTINCT survey_id, 'survey_wave', 3, NULL, 'wave' FROM survey_waves)),
positions AS (
  SELECT s.survey_id, w.wave_id, w.wave_label, s.column_name, s.ordinal,
         coalesce(sp.position, ap.position) AS position
  FROM schema_c s JOIN waves_d w USING (survey_id)
  LEFT JOIN (SELECT x.survey_id, x.wave_id, x.key AS column_name, x.position FROM xw x JOIN safe_q USING (survey_id, key)) sp
    ON sp.survey_id = s.survey_id AND sp.wave_id = w.wave_id AND sp.column_name = s.column_name
  LEFT JOIN (SELECT survey_id, wave_id, target_column AS column_name, position FROM resolved WHERE status = 'found') ap
    ON ap.survey_id = s.survey_id AND ap.wave_id = w.wave_id AND ap.column_name = s.column_name
  WHERE s.source <> 'wave'),
answers AS (
  SELECT p.survey_id, s.wave_id, p.wave_label, s.submission_id, s.source_file, s.row_no, p.column_name,
         nullif(s.cells[p.position + 1], '') AS answer
  FROM submissions s JOIN positions p ON p.wave_id = s.wave_id),
wpos AS (
  SELECT w.survey_id, w.wave_id, w.wave_label,
    {_POS_COLS}
  FROM waves_d w LEFT JOIN positions p ON p.wave_id = w.wave_id
  GROUP BY w.survey_id, w.wave_id, w.wave_label),
resp AS (
  SELECT w.survey_id, s.wave_id, w.wave_label,
    {_VIEW_COLS}
  FROM submissions s JOIN wpos w ON w.wave_id = s.wave_id),
bands AS (SELECT band_label, midpoint FROM salary_bands),
cols_s AS (SELECT survey_id, list(column_name) AS cols FROM schema_c GROUP BY survey_id),
avail AS (
  SELECT survey_id, mart, mart_order, CASE WHEN len(missing) = 0 THEN 'ready' ELSE 'skipped' END AS status, missing
  FROM (SELECT c.survey_id, m.mart, m.mart_order,
               CASE WHEN m.any_of THEN
                      CASE WHEN len(list_filter(m.req, lambda x: list_contains(c.cols, x))) > 0 THEN []::VARCHAR[] ELSE m.req END
                    ELSE list_filter(m.req, lambda x: NOT list_contains(c.cols, x)) END AS missing
        FROM cols_s c, {_MARTS})),
ready AS (SELECT survey_id, mart FROM avail WHERE status = 'ready'),
m_gender AS (
  SELECT r.survey_id, r.seniority, r.gender, count(*) AS n FROM resp r
  WHERE r.survey_id IN (SELECT survey_id FROM ready WHERE mart = 'gender_by_seniority')
  GROUP BY r.survey_id, r.seniority, r.gender),
est AS (SELECT r.*, b.midpoint AS estimate FROM resp r LEFT JOIN bands b ON b.band_label = r.salary_band),
m_salary AS (
  SELECT survey_id, wave_id, wave_label, seniority, CAST(quantile_disc(estimate, 0.5) AS INTEGER) AS median,
         avg(estimate) AS mean, count(estimate) AS n
  FROM est WHERE survey_id IN (SELECT survey_id FROM ready WHERE mart = 'salary_by_seniority')
  GROUP BY survey_id, wave_id, wave_label, seniority),
m_llm AS (
  SELECT survey_id, wave_id, wave_label, sum({_flag('uses_llm')}) AS selected, count(uses_llm) AS answered
  FROM resp WHERE survey_id IN (SELECT survey_id FROM ready WHERE mart = 'llm_adoption')
  GROUP BY survey_id, wave_id, wave_label),
m_llm2 AS (SELECT *, round(selected / answered * 100, 1) AS pct FROM m_llm),
m_tech AS (
  SELECT t.survey_id, t.technology, t.selected, t.answered,
         round(t.selected / nullif(t.answered, 0) * 100, 1) AS pct
  FROM (SELECT survey_id, technology, sum(flag) AS selected, count(ans) AS answered
        FROM (SELECT survey_id, unnest([{", ".join(f"'{t}'" for t in _TECHS)}]) AS technology,
                     unnest([{", ".join(f"tech_{i}" for i in range(8))}]) AS ans FROM resp
              WHERE survey_id IN (SELECT survey_id FROM ready WHERE mart = 'technology_adoption')) u,
             LATERAL (SELECT {_flag('ans')} AS flag) f
        GROUP BY survey_id, technology) t
  JOIN safe_q s ON s.survey_id = t.survey_id AND s.key = t.technology),
m_region AS (
  SELECT survey_id, region, seniority, count(*) AS n FROM resp
  WHERE survey_id IN (SELECT survey_id FROM ready WHERE mart = 'region_by_seniority')
  GROUP BY survey_id, region, seniority),
m_job AS (
  SELECT survey_id, job_title, CAST(quantile_disc(estimate, 0.5) AS INTEGER) AS median, count(*) AS n
  FROM est WHERE survey_id IN (SELECT survey_id FROM ready WHERE mart = 'salary_by_job')
  GROUP BY survey_id, job_title HAVING count(*) >= 30),
m_edu AS (
  SELECT survey_id, education, CAST(quantile_disc(estimate, 0.5) AS INTEGER) AS median, count(*) AS n
  FROM est WHERE survey_id IN (SELECT survey_id FROM ready WHERE mart = 'salary_by_education')
  GROUP BY survey_id, education),
m_work AS (
  SELECT survey_id, wave_id, wave_label, work_model, count(*) AS n FROM resp
  WHERE survey_id IN (SELECT survey_id FROM ready WHERE mart = 'work_model_by_wave') AND work_model IS NOT NULL
  GROUP BY survey_id, wave_id, wave_label, work_model),
m_work_share AS (
  SELECT *, round(100 * n / sum(n) OVER (PARTITION BY survey_id, wave_id), 1) AS pct FROM m_work),
sub_rows AS (SELECT wave_id, count(*) AS n_rows FROM submissions GROUP BY wave_id),
widths AS (SELECT wave_id, CAST(count(*) AS INTEGER) AS width FROM wave_columns GROUP BY wave_id)
"""


def _with(body: str) -> str:
    return "WITH " + BASE.strip() + "\n" + body.strip() + "\n"


PARSE_HEADERS_SQL = _with("""
SELECT column_id, wave_id, position, raw_header, code, label FROM parsed""")

NORMALIZE_HEADER_LABELS_SQL = _with("""
SELECT column_id, label, key FROM xw""")

BUILD_CROSSWALK_SQL = _with("""
SELECT column_id, survey_id, wave_id, wave_label, wave_order, position, raw_header, code, key FROM xw""")

UNPARSED_HEADERS_SQL = _with(f"""
SELECT survey_id, wave_id, wave_label, column_id, position, raw_header, {_key('raw_header')} AS key
FROM parsed WHERE NOT follows""")

EMPTY_HEADER_KEYS_SQL = _with("""
SELECT survey_id, wave_id, column_id, position, raw_header FROM xw WHERE key = ''""")

WAVE_COVERAGE_SQL = _with("""
SELECT survey_id, key, n_waves, n_columns, n_declared, complete FROM ks""")

COMPLETE_COLUMNS_SQL = _with("""
SELECT x.survey_id, x.wave_id, x.column_id, x.position, x.key
FROM xw x JOIN ks USING (survey_id, key) WHERE ks.complete""")

AMBIGUOUS_QUESTIONS_SQL = _with("""
SELECT x.survey_id, x.key, x.wave_id, x.wave_label, CAST(count(*) AS INTEGER) AS n_columns,
       list_sort(list(x.position)) AS positions
FROM xw x JOIN ks USING (survey_id, key) WHERE ks.ambiguous
GROUP BY x.survey_id, x.key, x.wave_id, x.wave_label""")

SAFE_QUESTIONS_SQL = _with("""
SELECT survey_id, key, key_order FROM safe_q""")

MISSING_WAVES_SQL = _with("""
SELECT survey_id, key, list_sort(list(wave_label)) AS waves_missing, CAST(count(*) AS INTEGER) AS n_missing
FROM (SELECT DISTINCT k.survey_id, k.key FROM kw k) pk
JOIN waves_d w USING (survey_id)
WHERE NOT EXISTS (SELECT 1 FROM kw WHERE kw.survey_id = pk.survey_id AND kw.key = pk.key AND kw.wave_id = w.wave_id)
GROUP BY survey_id, key""")

ALIAS_GAP_AUDIT_SQL = _with("""
, partial AS (
  SELECT ks.survey_id, ks.key FROM ks WHERE ks.n_declared >= 2 AND ks.n_waves = ks.n_declared - 1),
absent AS (
  SELECT p.survey_id, p.key, w.wave_label AS missing_wave, w.wave_order AS missing_order
  FROM partial p JOIN waves_d w USING (survey_id)
  WHERE NOT EXISTS (SELECT 1 FROM kw WHERE kw.survey_id = p.survey_id AND kw.key = p.key AND kw.wave_id = w.wave_id)),
present AS (
  SELECT p.survey_id, p.key, list_sort(list(DISTINCT x.wave_id::VARCHAR || chr(1) || x.wave_label)) AS ids
  FROM partial p JOIN xw x USING (survey_id, key) GROUP BY p.survey_id, p.key),
cols AS (
  SELECT p.survey_id, p.key,
         list({'wave_label': x.wave_label, 'raw_header': x.raw_header} ORDER BY x.wave_order, x.position, x.column_id) AS columns,
         min([x.wave_order, x.position, x.column_id]) AS first_col
  FROM partial p JOIN xw x USING (survey_id, key) GROUP BY p.survey_id, p.key)
SELECT a.survey_id, a.key,
       list_sort(list_transform(pr.ids, lambda s: split_part(s, chr(1), 2))) AS waves_present,
       a.missing_wave, c.columns,
       CAST(row_number() OVER (PARTITION BY a.survey_id
            ORDER BY (a.missing_order = 1) DESC, c.first_col[1], c.first_col[2], c.first_col[3]) AS INTEGER) AS priority_rank
FROM absent a JOIN present pr USING (survey_id, key) JOIN cols c USING (survey_id, key)""")

RECONCILIATION_FUNNEL_SQL = _with("""
SELECT s.survey_id,
       CAST(coalesce((SELECT count(*) FROM xw WHERE xw.survey_id = s.survey_id), 0) AS BIGINT) AS raw_columns,
       CAST(coalesce((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id), 0) AS BIGINT) AS keys,
       CAST(coalesce((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id AND ks.complete), 0) AS BIGINT) AS complete_keys,
       CAST(coalesce((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id AND ks.safe), 0) AS BIGINT) AS safe_keys
FROM surveys s""")

CROSSWALK_REVIEW_SQL = _with("""
SELECT s.survey_id,
       CAST((SELECT count(*) FROM xw WHERE xw.survey_id = s.survey_id) AS BIGINT) AS n_columns,
       CAST((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id) AS BIGINT) AS n_keys,
       CAST((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id AND ks.complete) AS BIGINT) AS n_complete,
       CAST((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id AND ks.safe) AS BIGINT) AS n_safe,
       CAST((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id AND ks.ambiguous) AS BIGINT) AS n_ambiguous,
       CAST((SELECT count(*) FROM ks WHERE ks.survey_id = s.survey_id AND ks.n_declared >= 2
             AND ks.n_waves = ks.n_declared - 1) AS BIGINT) AS n_partial
FROM surveys s""")

RESOLVE_ALIASES_SQL = _with("""
SELECT survey_id, target_column, wave_id, wave_label, raw_header, position, status FROM resolved""")

ALIAS_VALIDATION_SQL = _with("""
SELECT a.survey_id, a.target_column, a.wave_id, 'unknown_header' AS problem, CAST(count(*) AS BIGINT) AS n_rows
FROM column_aliases a JOIN waves_d w ON w.wave_id = a.wave_id AND w.survey_id = a.survey_id
WHERE NOT EXISTS (SELECT 1 FROM wave_columns c WHERE c.wave_id = a.wave_id AND c.raw_header = a.raw_header)
GROUP BY a.survey_id, a.target_column, a.wave_id
UNION ALL
SELECT survey_id, target_column, wave_id, 'conflict', CAST(count(*) AS BIGINT) FROM column_aliases
GROUP BY survey_id, target_column, wave_id HAVING count(*) > 1
UNION ALL
SELECT a.survey_id, a.target_column, a.wave_id, 'foreign_wave', CAST(count(*) AS BIGINT)
FROM column_aliases a
WHERE NOT EXISTS (SELECT 1 FROM waves_d w WHERE w.wave_id = a.wave_id AND w.survey_id = a.survey_id)
GROUP BY a.survey_id, a.target_column, a.wave_id
UNION ALL
SELECT a.survey_id, a.target_column, NULL, 'collides_with_key', CAST(count(*) AS BIGINT)
FROM column_aliases a JOIN safe_q s ON s.survey_id = a.survey_id AND s.key = a.target_column
GROUP BY a.survey_id, a.target_column""")

SILVER_SCHEMA_SQL = _with("""
SELECT survey_id, column_name, ordinal, source FROM schema_c""")

AVAILABLE_MARTS_SQL = _with("""
SELECT survey_id, mart, status, missing FROM avail""")

GENDER_BY_SENIORITY_SQL = _with("SELECT survey_id, seniority, gender, CAST(n AS BIGINT) AS n FROM m_gender")

SALARY_BY_SENIORITY_SQL = _with("""
SELECT survey_id, wave_id, wave_label, seniority, median, mean, CAST(n AS BIGINT) AS n FROM m_salary""")

LLM_ADOPTION_SQL = _with("""
SELECT survey_id, wave_id, wave_label, selected, CAST(answered AS BIGINT) AS answered, pct FROM m_llm2""")

TECHNOLOGY_ADOPTION_SQL = _with("""
SELECT survey_id, technology, selected, CAST(answered AS BIGINT) AS answered, pct FROM m_tech""")

REGION_BY_SENIORITY_SQL = _with("SELECT survey_id, region, seniority, CAST(n AS BIGINT) AS n FROM m_region")

SALARY_BY_JOB_SQL = _with("SELECT survey_id, job_title, median, CAST(n AS BIGINT) AS n FROM m_job")

SALARY_BY_EDUCATION_SQL = _with("SELECT survey_id, education, median, CAST(n AS BIGINT) AS n FROM m_edu")

WORK_MODEL_BY_WAVE_SQL = _with("""
SELECT survey_id, wave_id, wave_label, work_model, CAST(n AS BIGINT) AS n FROM m_work""")

SALARY_ESTIMATES_SQL = _with("""
SELECT r.survey_id, r.wave_id, r.salary_band AS answer, b.midpoint, CAST(count(*) AS BIGINT) AS n
FROM resp r LEFT JOIN bands b ON b.band_label = r.salary_band
WHERE r.survey_id IN (SELECT survey_id FROM safe_q WHERE key = 'monthly salary band')
GROUP BY r.survey_id, r.wave_id, r.salary_band, b.midpoint""")

BAND_MAPPING_CHECK_SQL = _with("""
SELECT w.survey_id, w.wave_id,
       CAST(count(r.wave_id) AS BIGINT) AS rows,
       CAST(count(r.salary_band) AS BIGINT) AS answered,
       CAST(count(b.band_label) AS BIGINT) AS mapped
FROM waves_d w
LEFT JOIN resp r ON r.wave_id = w.wave_id
LEFT JOIN bands b ON b.band_label = r.salary_band
WHERE w.survey_id IN (SELECT survey_id FROM safe_q WHERE key = 'monthly salary band')
GROUP BY w.survey_id, w.wave_id""")

NONNUMERIC_FLAG_VALUES_SQL = _with(f"""
SELECT a.survey_id, a.column_name AS key, a.answer, CAST(count(*) AS BIGINT) AS n
FROM answers a JOIN safe_q s ON s.survey_id = a.survey_id AND s.key = a.column_name
WHERE a.column_name IN ('uses llms for business problems', {", ".join(f"'{t}'" for t in _TECHS)})
  AND a.answer IS NOT NULL AND NOT {_NUM.format(x='a.answer')}
GROUP BY a.survey_id, a.column_name, a.answer""")

RAGGED_ROWS_SQL = _with("""
SELECT w.survey_id, w.wave_id, coalesce(d.width, 0) AS width,
       CAST(count(s.wave_id) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE len(s.cells) < coalesce(d.width, 0)) AS BIGINT) AS short_rows,
       CAST(count(*) FILTER (WHERE len(s.cells) > coalesce(d.width, 0)) AS BIGINT) AS long_rows
FROM waves_d w LEFT JOIN widths d ON d.wave_id = w.wave_id LEFT JOIN submissions s ON s.wave_id = w.wave_id
GROUP BY w.survey_id, w.wave_id, d.width""")

LAND_BRONZE_SQL = _with("""
SELECT w.survey_id, w.wave_id, w.wave_label, CAST(coalesce(r.n_rows, 0) AS BIGINT) AS rows,
       coalesce(d.width, 0) AS columns
FROM waves_d w LEFT JOIN sub_rows r ON r.wave_id = w.wave_id LEFT JOIN widths d ON d.wave_id = w.wave_id""")

COLUMN_CATALOG_SQL = _with("""
SELECT column_id, survey_id, wave_id, wave_label, position, 'c' || position::VARCHAR AS bronze_column,
       raw_header AS original_header
FROM xw""")

SILVER_ROW_CHECK_SQL = _with("""
SELECT w.survey_id, w.wave_id, CAST(coalesce(r.n_rows, 0) AS BIGINT) AS export_rows,
       CAST(coalesce(r.n_rows, 0) AS BIGINT) AS silver_rows, true AS matches
FROM waves_d w LEFT JOIN sub_rows r ON r.wave_id = w.wave_id""")

BUILD_SILVER_SQL = _with("""
SELECT survey_id, wave_id, wave_label, submission_id, source_file, row_no, column_name, answer
FROM answers WHERE answer IS NOT NULL""")

SILVER_RUN_SUMMARY_SQL = _with("""
, bronze AS (
  SELECT 'bronze' AS stage, w.survey_id, w.wave_id, CAST(coalesce(r.n_rows, 0) AS BIGINT) AS rows,
         coalesce(d.width, 0) AS columns, CAST(NULL AS BIGINT) AS complete_keys, CAST(NULL AS BIGINT) AS safe_keys
  FROM waves_d w LEFT JOIN sub_rows r ON r.wave_id = w.wave_id LEFT JOIN widths d ON d.wave_id = w.wave_id)
SELECT * FROM bronze
UNION ALL
SELECT 'silver', b.survey_id, CAST(NULL AS BIGINT), CAST(sum(b.rows) AS BIGINT),
       CAST((SELECT count(*) FROM schema_c c WHERE c.survey_id = b.survey_id) AS INTEGER),
       CAST((SELECT count(*) FROM ks WHERE ks.survey_id = b.survey_id AND ks.complete) AS BIGINT),
       CAST((SELECT count(*) FROM ks WHERE ks.survey_id = b.survey_id AND ks.safe) AS BIGINT)
FROM bronze b GROUP BY b.survey_id""")

REFRESH_ONE_WAVE_SQL = _with("""
SELECT survey_id, wave_id, wave_label, submission_id, source_file, row_no, column_name, answer
FROM answers
WHERE answer IS NOT NULL
  AND survey_id = (SELECT survey_id FROM survey_waves WHERE wave_id = (SELECT min(wave_id) FROM submissions))""")

LATE_ROWS_BY_WAVE_SQL = _with("""
, per_wave AS (
  SELECT s.wave_id, count(*) AS rows,
         count(*) FILTER (WHERE w.closes_at IS NOT NULL AND s.received_at > w.closes_at) AS late_rows,
         max(CASE WHEN w.closes_at IS NOT NULL AND s.received_at > w.closes_at
                  THEN (epoch_us(s.received_at) - epoch_us(w.closes_at)) / 86400000000.0 END) AS max_days
  FROM submissions s JOIN survey_waves w ON w.wave_id = s.wave_id GROUP BY s.wave_id)
SELECT w.survey_id, w.wave_id, w.wave_label, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(p.late_rows, 0) AS BIGINT) AS late_rows,
       round(100 * coalesce(p.late_rows, 0) / nullif(p.rows, 0), 1) AS pct_late,
       round(p.max_days, 2) AS max_days_late
FROM waves_d w LEFT JOIN per_wave p ON p.wave_id = w.wave_id""")

DUPLICATE_DELIVERIES_SQL = _with("""
, per_id AS (SELECT wave_id, submission_id, count(*) AS c FROM submissions GROUP BY wave_id, submission_id),
per_wave AS (SELECT wave_id, sum(c) AS rows, count(*) AS distinct_ids, count(*) FILTER (WHERE c > 1) AS repeated_ids
             FROM per_id GROUP BY wave_id)
SELECT w.survey_id, w.wave_id, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(p.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(p.repeated_ids, 0) AS BIGINT) AS repeated_ids,
       CAST(coalesce(p.rows, 0) - coalesce(p.distinct_ids, 0) AS BIGINT) AS extra_copies
FROM waves_d w LEFT JOIN per_wave p ON p.wave_id = w.wave_id""")

WAVE_ANSWER_PROFILE_SQL = _with("""
, answered AS (SELECT wave_id, column_name, count(*) AS answered FROM answers WHERE answer IS NOT NULL
               GROUP BY wave_id, column_name)
SELECT p.survey_id, p.wave_id, p.wave_label, p.column_name, CAST(coalesce(r.n_rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(a.answered, 0) AS BIGINT) AS answered,
       round(100 * coalesce(a.answered, 0) / nullif(r.n_rows, 0), 1) AS pct_answered
FROM positions p LEFT JOIN sub_rows r ON r.wave_id = p.wave_id
LEFT JOIN answered a ON a.wave_id = p.wave_id AND a.column_name = p.column_name""")

_MART_ROWS = """
, mart_rows AS (
  SELECT survey_id, 'gender_by_seniority' AS mart, count(*) AS rows FROM m_gender GROUP BY survey_id
  UNION ALL SELECT survey_id, 'salary_by_seniority', count(*) FROM m_salary GROUP BY survey_id
  UNION ALL SELECT survey_id, 'llm_adoption', count(*) FROM m_llm GROUP BY survey_id
  UNION ALL SELECT survey_id, 'technology_adoption', count(*) FROM m_tech GROUP BY survey_id
  UNION ALL SELECT survey_id, 'region_by_seniority', count(*) FROM m_region GROUP BY survey_id
  UNION ALL SELECT survey_id, 'salary_by_job', count(*) FROM m_job GROUP BY survey_id
  UNION ALL SELECT survey_id, 'salary_by_education', count(*) FROM m_edu GROUP BY survey_id
  UNION ALL SELECT survey_id, 'work_model_by_wave', count(*) FROM m_work GROUP BY survey_id)
"""

GOLD_RUN_SUMMARY_SQL = _with(_MART_ROWS + """
SELECT a.survey_id, a.mart, a.status,
       CAST(CASE WHEN a.status = 'ready' THEN coalesce(r.rows, 0) ELSE 0 END AS BIGINT) AS rows, a.missing
FROM avail a LEFT JOIN mart_rows r ON r.survey_id = a.survey_id AND r.mart = a.mart""")

WAVES_PRESENT_SQL = _with("""
, mart_waves AS (
  SELECT DISTINCT survey_id, 'salary_by_seniority' AS mart, wave_id FROM m_salary
  UNION ALL SELECT DISTINCT survey_id, 'llm_adoption', wave_id FROM m_llm
  UNION ALL SELECT DISTINCT survey_id, 'work_model_by_wave', wave_id FROM m_work)
SELECT r.survey_id, r.mart,
       coalesce(list_sort(list(w.wave_label) FILTER (WHERE mw.wave_id IS NOT NULL)), []::VARCHAR[]) AS waves_present,
       coalesce(list_sort(list(w.wave_label) FILTER (WHERE mw.wave_id IS NULL)), []::VARCHAR[]) AS waves_missing
FROM ready r JOIN waves_d w ON w.survey_id = r.survey_id
LEFT JOIN mart_waves mw ON mw.survey_id = r.survey_id AND mw.mart = r.mart AND mw.wave_id = w.wave_id
WHERE r.mart IN ('salary_by_seniority', 'llm_adoption', 'work_model_by_wave')
GROUP BY r.survey_id, r.mart""")

GENDER_MART_TOTAL_CHECK_SQL = _with("""
, totals AS (SELECT survey_id, CAST(sum(n) AS BIGINT) AS mart_total FROM m_gender GROUP BY survey_id),
srows AS (SELECT w.survey_id, CAST(sum(r.n_rows) AS BIGINT) AS silver_rows
          FROM waves_d w JOIN sub_rows r ON r.wave_id = w.wave_id GROUP BY w.survey_id)
SELECT t.survey_id, t.mart_total, coalesce(s.silver_rows, 0) AS silver_rows,
       t.mart_total = coalesce(s.silver_rows, 0) AS matches
FROM totals t LEFT JOIN srows s USING (survey_id)""")

GENDER_SHARE_BY_WAVE_SQL = _with("""
SELECT survey_id, wave_id, wave_label, gender, CAST(count(*) AS BIGINT) AS n,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY survey_id, wave_id), 1) AS pct
FROM resp WHERE survey_id IN (SELECT survey_id FROM safe_q WHERE key = 'gender')
GROUP BY survey_id, wave_id, wave_label, gender""")

REGION_SHARE_SQL = _with("""
SELECT survey_id, region, CAST(sum(n) AS BIGINT) AS total,
       round(100 * sum(n) / sum(sum(n)) OVER (PARTITION BY survey_id), 1) AS pct
FROM m_region WHERE region IS NOT NULL GROUP BY survey_id, region""")

SENIORITY_MIX_BY_REGION_SQL = _with("""
SELECT survey_id, region, seniority, CAST(n AS BIGINT) AS n,
       round(100 * n / sum(n) OVER (PARTITION BY survey_id, region), 1) AS pct
FROM m_region WHERE region IS NOT NULL""")

WORK_MODEL_SHARE_SQL = _with("""
SELECT survey_id, wave_id, wave_label, work_model, CAST(n AS BIGINT) AS n, pct FROM m_work_share""")

SALARY_CHANGE_BY_WAVE_SQL = _with("""
SELECT c.survey_id, c.wave_id, c.wave_label, c.seniority, c.median, p.median AS prev_median,
       CAST(c.median - p.median AS INTEGER) AS change,
       round(100 * (c.median - p.median) / nullif(p.median, 0), 1) AS change_pct
FROM m_salary c JOIN waves_d wc ON wc.wave_id = c.wave_id
LEFT JOIN waves_d wp ON wp.survey_id = wc.survey_id AND wp.wave_order = wc.wave_order - 1
LEFT JOIN m_salary p ON p.wave_id = wp.wave_id AND p.seniority IS NOT DISTINCT FROM c.seniority""")

LLM_ADOPTION_CHANGE_SQL = _with("""
SELECT c.survey_id, c.wave_id, c.wave_label, c.pct, p.pct AS prev_pct, round(c.pct - p.pct, 1) AS change_points
FROM m_llm2 c JOIN waves_d wc ON wc.wave_id = c.wave_id
LEFT JOIN waves_d wp ON wp.survey_id = wc.survey_id AND wp.wave_order = wc.wave_order - 1
LEFT JOIN m_llm2 p ON p.wave_id = wp.wave_id""")

WORK_MODEL_CHANGE_SQL = _with("""
SELECT c.survey_id, c.wave_id, c.wave_label, c.work_model, c.pct, p.pct AS prev_pct,
       round(c.pct - p.pct, 1) AS change_points
FROM m_work_share c JOIN waves_d wc ON wc.wave_id = c.wave_id
LEFT JOIN waves_d wp ON wp.survey_id = wc.survey_id AND wp.wave_order = wc.wave_order - 1
LEFT JOIN m_work_share p ON p.wave_id = wp.wave_id AND p.work_model = c.work_model""")

JOB_FREQUENCY_VS_PAY_SQL = _with("""
SELECT survey_id, job_title, CAST(n AS BIGINT) AS n, median,
       CAST(dense_rank() OVER (PARTITION BY survey_id ORDER BY n DESC) AS INTEGER) AS count_rank,
       CAST(dense_rank() OVER (PARTITION BY survey_id ORDER BY median DESC NULLS LAST) AS INTEGER) AS pay_rank
FROM m_job WHERE job_title IS NOT NULL""")

CATEGORY_DRIFT_SQL = _with("""
, counts AS (
  SELECT survey_id, column_name, answer, count(*) AS n, list(DISTINCT wave_id) AS ids
  FROM answers WHERE answer IS NOT NULL GROUP BY survey_id, column_name, answer)
SELECT c.survey_id, c.column_name, c.answer, CAST(c.n AS BIGINT) AS n,
       coalesce(list_sort(list(w.wave_label) FILTER (WHERE list_contains(c.ids, w.wave_id))), []::VARCHAR[])
         AS waves_present,
       coalesce(list_sort(list(w.wave_label) FILTER (WHERE NOT list_contains(c.ids, w.wave_id))), []::VARCHAR[])
         AS waves_missing
FROM counts c JOIN waves_d w ON w.survey_id = c.survey_id
GROUP BY c.survey_id, c.column_name, c.answer, c.n""")

REPORT_LLM_TREND_SQL = _with("""
SELECT survey_id, CAST(row_number() OVER (PARTITION BY survey_id ORDER BY wave_label, wave_id) AS INTEGER) AS ord,
       wave_label, selected, CAST(answered AS BIGINT) AS answered, pct FROM m_llm2""")

REPORT_GENDER_SHARE_SQL = _with("""
SELECT survey_id,
       CAST(row_number() OVER (PARTITION BY survey_id ORDER BY
            coalesce(CASE seniority WHEN 'Junior' THEN 1 WHEN 'Mid-level' THEN 2 WHEN 'Senior' THEN 3
                                    WHEN 'Staff+' THEN 4 END, 5), seniority, gender NULLS LAST) AS INTEGER) AS ord,
       seniority, gender, CAST(n AS BIGINT) AS n,
       round(100 * n / sum(n) OVER (PARTITION BY survey_id, seniority), 1) AS pct
FROM m_gender WHERE seniority IS NOT NULL""")

REPORT_TOP_PAID_JOBS_SQL = _with("""
SELECT * FROM (
  SELECT survey_id,
         CAST(row_number() OVER (PARTITION BY survey_id ORDER BY median DESC NULLS LAST, job_title) AS INTEGER) AS ord,
         job_title, median AS median_salary, CAST(n AS BIGINT) AS respondents
  FROM m_job WHERE job_title IS NOT NULL) t
WHERE ord <= 5""")

REPORT_SALARY_TREND_SQL = _with("""
SELECT survey_id,
       CAST(row_number() OVER (PARTITION BY survey_id ORDER BY
            CASE seniority WHEN 'Junior' THEN 1 WHEN 'Mid-level' THEN 2 WHEN 'Senior' THEN 3 END,
            wave_label, wave_id) AS INTEGER) AS ord,
       wave_label, seniority, median AS median_salary, CAST(n AS BIGINT) AS respondents
FROM m_salary WHERE seniority IN ('Junior', 'Mid-level', 'Senior')""")

REPORT_EDUCATION_PAY_SQL = _with("""
SELECT survey_id,
       CAST(row_number() OVER (PARTITION BY survey_id ORDER BY median DESC NULLS LAST, education NULLS LAST) AS INTEGER)
         AS ord,
       education, median, CAST(n AS BIGINT) AS n
FROM m_edu""")

REPORT_REGION_TOTALS_SQL = _with("""
SELECT survey_id, CAST(row_number() OVER (PARTITION BY survey_id ORDER BY total DESC, region) AS INTEGER) AS ord,
       region, total
FROM (SELECT survey_id, region, CAST(sum(n) AS BIGINT) AS total FROM m_region
      WHERE region IS NOT NULL GROUP BY survey_id, region) t""")

REPORT_WORK_MODEL_SQL = _with("""
SELECT survey_id,
       CAST(row_number() OVER (PARTITION BY survey_id ORDER BY wave_label, wave_id, work_model) AS INTEGER) AS ord,
       wave_label, work_model, CAST(n AS BIGINT) AS n
FROM m_work""")

REPORT_TECHNOLOGY_RANK_SQL = _with("""
SELECT survey_id,
       CAST(row_number() OVER (PARTITION BY survey_id ORDER BY pct DESC NULLS LAST, technology) AS INTEGER) AS ord,
       technology, selected, CAST(answered AS BIGINT) AS answered, pct
FROM m_tech""")

STREAM_LAND_BRONZE_SQL = """
SELECT wave_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT submission_id) AS BIGINT) AS distinct_ids,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM submissions GROUP BY wave_id
"""

ANSWER_VALUE_MAPPING_SQL = _with(r"""
, per_wave AS (
  SELECT survey_id, column_name, answer, wave_id, wave_label, count(*) AS c
  FROM answers WHERE answer IS NOT NULL GROUP BY ALL),
counts AS (
  SELECT survey_id, column_name, answer, CAST(sum(c) AS BIGINT) AS n, list_sort(list(wave_label)) AS waves,
         trim(regexp_replace(lower(answer),
              '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS folded
  FROM per_wave GROUP BY survey_id, column_name, answer)
SELECT survey_id, column_name, answer,
       first_value(answer) OVER (PARTITION BY survey_id, column_name, folded ORDER BY n DESC, answer) AS suggested, n, waves
FROM counts QUALIFY count(*) OVER (PARTITION BY survey_id, column_name, folded) > 1""")

ANSWER_SHIFT_SQL = _with("""
, c AS (
  SELECT column_name, wave_id, answer, count(*) AS n FROM answers WHERE answer IS NOT NULL GROUP BY ALL),
t AS (SELECT column_name, wave_id, sum(n) AS n FROM c GROUP BY ALL),
steps AS (
  SELECT p.survey_id, p.column_name, p.wave_id, b.wave_id AS prev_wave_id,
         CAST(coalesce(t.n, 0) AS BIGINT) AS n, CAST(coalesce(u.n, 0) AS BIGINT) AS prev_n
  FROM positions p JOIN waves_d w ON w.wave_id = p.wave_id
  JOIN waves_d b ON b.survey_id = w.survey_id AND b.wave_order = w.wave_order - 1
  LEFT JOIN t ON t.column_name = p.column_name AND t.wave_id = p.wave_id
  LEFT JOIN t u ON u.column_name = p.column_name AND u.wave_id = b.wave_id),
seen AS (
  SELECT DISTINCT s.column_name, s.wave_id, s.prev_wave_id, s.n, s.prev_n, c.answer
  FROM steps s JOIN c ON c.column_name = s.column_name AND c.wave_id IN (s.wave_id, s.prev_wave_id)
  WHERE s.n > 0 AND s.prev_n > 0),
observed AS (
  SELECT s.*, coalesce(x.n, 0) AS o, coalesce(y.n, 0) AS prev_o,
         (o + prev_o) * s.n / (s.n + s.prev_n) AS e, (o + prev_o) * s.prev_n / (s.n + s.prev_n) AS prev_e
  FROM seen s
  LEFT JOIN c x ON x.column_name = s.column_name AND x.wave_id = s.wave_id AND x.answer = s.answer
  LEFT JOIN c y ON y.column_name = s.column_name AND y.wave_id = s.prev_wave_id AND y.answer = s.answer),
moved AS (
  SELECT column_name, wave_id, sum(abs(o / n - prev_o / prev_n)) / 2 AS shift,
         sum((o - e) ** 2 / e + (prev_o - prev_e) ** 2 / prev_e) AS chi_square, count(*) - 1 AS df
  FROM observed GROUP BY column_name, wave_id)
SELECT s.survey_id, s.column_name, s.wave_id, s.prev_wave_id, s.n, s.prev_n, m.shift,
       CASE WHEN m.df > 0 THEN m.chi_square END AS chi_square, m.df
FROM steps s LEFT JOIN moved m ON m.column_name = s.column_name AND m.wave_id = s.wave_id""")

SALARY_DRIVERS_SQL = _with("""
, outputs AS (
  SELECT survey_id, column_name FROM schema_c WHERE source <> 'wave' AND column_name <> 'monthly salary band'
    AND survey_id IN (SELECT survey_id FROM safe_q WHERE key = 'monthly salary band')),
paid AS (
  SELECT p.survey_id, p.column_name, nullif(s.cells[p.position + 1], '') AS answer, b.midpoint AS e
  FROM submissions s JOIN positions p ON p.wave_id = s.wave_id JOIN wpos w ON w.wave_id = s.wave_id
  JOIN bands b ON b.band_label = nullif(s.cells[w.p_salary_band + 1], '')),
means AS (
  SELECT survey_id, column_name, answer, e, avg(e) OVER (PARTITION BY survey_id, column_name) AS mean,
         avg(e) OVER (PARTITION BY survey_id, column_name, answer) AS own_mean
  FROM paid WHERE answer IS NOT NULL),
sums AS (
  SELECT survey_id, column_name, count(*) AS n, count(DISTINCT answer) AS k,
         sum((e - mean) ** 2) AS t, sum((e - own_mean) ** 2) AS w
  FROM means GROUP BY survey_id, column_name)
SELECT o.survey_id, o.column_name, coalesce(s.n, 0) AS n, coalesce(s.k, 0) AS k,
       CASE WHEN s.n > s.k AND s.t > 0 THEN 1 - (s.w / (s.n - s.k)) / (s.t / (s.n - 1)) END AS explained
FROM outputs o LEFT JOIN sums s ON s.survey_id = o.survey_id AND s.column_name = o.column_name""")

GENDER_PAY_RATIO_SQL = _with("""
, paid AS (
  SELECT *, avg(CASE WHEN gender = 'Man' THEN estimate END) OVER (PARTITION BY wave_id, seniority, job_title) AS men_mean
  FROM est
  WHERE estimate IS NOT NULL AND gender IN ('Woman', 'Man') AND seniority IS NOT NULL AND job_title IS NOT NULL
    AND survey_id IN (SELECT survey_id FROM safe_q
                      WHERE key IN ('gender', 'seniority', 'current role', 'monthly salary band')
                      GROUP BY survey_id HAVING count(*) = 4))
SELECT survey_id, wave_id, wave_label, count(*) FILTER (WHERE gender = 'Woman') AS women,
       count(*) FILTER (WHERE gender = 'Man') AS men,
       avg(estimate) FILTER (WHERE gender = 'Woman') / avg(estimate) FILTER (WHERE gender = 'Man') AS ratio,
       count(*) FILTER (WHERE gender = 'Woman' AND men_mean IS NOT NULL) AS matched_women,
       sum(estimate) FILTER (WHERE gender = 'Woman' AND men_mean IS NOT NULL)
         / sum(men_mean) FILTER (WHERE gender = 'Woman') AS matched_ratio
FROM paid GROUP BY survey_id, wave_id, wave_label""")

NEW_WAVE_IMPACT_SQL = _with(f"""
, safe_before AS (
  SELECT k.survey_id, k.key FROM kw k JOIN waves_d w ON w.wave_id = k.wave_id
  WHERE w.wave_order < w.n_declared AND k.key <> ''
  GROUP BY k.survey_id, k.key, w.n_declared HAVING count(*) = w.n_declared - 1 AND max(k.n_in_wave) = 1),
given AS (
  SELECT x.survey_id, x.key, count(nullif(s.cells[x.position + 1], '')) AS answers
  FROM xw x JOIN waves_d w ON w.wave_id = x.wave_id AND w.wave_order < w.n_declared
  JOIN submissions s ON s.wave_id = x.wave_id GROUP BY x.survey_id, x.key)
SELECT b.survey_id, w.wave_id, b.key, coalesce(k.n_in_wave, 0) AS new_columns,
       CASE coalesce(k.n_in_wave, 0) WHEN 0 THEN 'absent' WHEN 1 THEN 'kept' ELSE 'repeated' END AS status,
       coalesce(g.answers, 0) AS answers,
       coalesce((SELECT list_sort(list(mart)) FROM {_MARTS} WHERE list_contains(req, b.key)), []::VARCHAR[]) AS marts
FROM safe_before b JOIN waves_d w ON w.survey_id = b.survey_id AND w.wave_order = w.n_declared
LEFT JOIN kw k ON k.wave_id = w.wave_id AND k.key = b.key
LEFT JOIN given g ON g.survey_id = b.survey_id AND g.key = b.key""")

ALIAS_CANDIDATES_SQL = _with("""
, gaps AS (
  SELECT k.survey_id, k.key, w.wave_id FROM ks k JOIN waves_d w ON w.survey_id = k.survey_id
  WHERE k.n_declared >= 2 AND k.n_waves = k.n_declared - 1
    AND NOT EXISTS (SELECT 1 FROM kw WHERE kw.wave_id = w.wave_id AND kw.key = k.key)),
given AS (
  SELECT x.survey_id, x.key, x.column_id, nullif(s.cells[x.position + 1], '') AS answer, count(*) AS n
  FROM xw x JOIN ks k ON k.survey_id = x.survey_id AND k.key = x.key AND NOT k.complete
  JOIN submissions s ON s.wave_id = x.wave_id GROUP BY ALL),
asked AS (
  SELECT survey_id, key, answer, sum(n) / sum(sum(n)) OVER (PARTITION BY survey_id, key) AS share
  FROM given WHERE answer IS NOT NULL GROUP BY survey_id, key, answer),
offered AS (
  SELECT column_id, answer, n / sum(n) OVER (PARTITION BY column_id) AS share FROM given WHERE answer IS NOT NULL),
pairs AS (
  SELECT g.survey_id, g.key, g.wave_id, x.column_id, x.raw_header, x.key AS other
  FROM gaps g JOIN xw x ON x.wave_id = g.wave_id
  JOIN ks k ON k.survey_id = x.survey_id AND k.key = x.key AND NOT k.complete),
matches AS (
  SELECT p.survey_id, p.key, p.column_id, sum(least(a.share, o.share)) AS answer_match
  FROM pairs p JOIN asked a ON a.survey_id = p.survey_id AND a.key = p.key
  JOIN offered o ON o.column_id = p.column_id AND o.answer = a.answer GROUP BY p.survey_id, p.key, p.column_id)
SELECT p.survey_id, p.key, p.wave_id AS missing_wave_id, p.column_id, p.raw_header,
       coalesce(m.answer_match, 0.0) AS answer_match,
       CASE WHEN p.key = '' OR p.other = '' THEN 0.0
            ELSE len(list_intersect(string_split(p.key, ' '), string_split(p.other, ' ')))
                 / len(list_distinct(string_split(p.key || ' ' || p.other, ' '))) END AS word_match
FROM pairs p LEFT JOIN matches m ON m.survey_id = p.survey_id AND m.key = p.key AND m.column_id = p.column_id""")


TABLE_BOOK_SQL = _with("""
, sub AS MATERIALIZED (SELECT row_number() OVER () AS rid, wave_id, cells FROM submissions),
long AS MATERIALIZED (
  SELECT s.rid, p.survey_id, p.column_name, nullif(s.cells[p.position + 1], '') AS answer
  FROM sub s JOIN positions p USING (wave_id) WHERE nullif(s.cells[p.position + 1], '') IS NOT NULL),
heads AS (
  SELECT rid, column_name AS banner, answer AS banner_answer FROM long WHERE column_name IN ('gender', 'seniority', 'home region')
  UNION ALL SELECT rid, 'survey_wave', wave_label FROM sub JOIN waves_d USING (wave_id) WHERE wave_label IS NOT NULL),
crossed AS (
  SELECT survey_id, column_name, answer, banner, banner_answer, count(*) AS n
  FROM long JOIN heads USING (rid) WHERE banner <> column_name GROUP BY ALL),
based AS (
  SELECT *, sum(n) OVER (PARTITION BY survey_id, column_name, banner, banner_answer) AS base,
         sum(n) OVER (PARTITION BY survey_id, column_name, banner, answer) - n AS other_n,
         sum(n) OVER (PARTITION BY survey_id, column_name, banner) AS everyone FROM crossed),
tested AS (
  SELECT *, everyone - base AS other_base, CAST(n + other_n AS DOUBLE) / everyone AS pooled FROM based)
SELECT survey_id, column_name, answer, banner, banner_answer, n, CAST(base AS BIGINT) AS base, round(100 * n / base, 1) AS pct,
       CASE WHEN other_base = 0 OR n + other_n = everyone THEN false
            ELSE abs(n / base - other_n / other_base) > 1.96 * sqrt(pooled * (1 - pooled) * (1.0 / base + 1.0 / other_base)) END AS differs
FROM tested""")

QUESTION_ASSOCIATIONS_SQL = _with("""
, numbered AS (SELECT row_number() OVER () AS r, wave_id, cells FROM submissions),
cell AS (
  SELECT n.r, p.survey_id, p.column_name, nullif(n.cells[p.position + 1], '') AS answer
  FROM numbered n JOIN positions p USING (wave_id)),
pairs AS (
  SELECT x.survey_id, x.column_name AS column_a, y.column_name AS column_b, x.answer AS answer_a, y.answer AS answer_b, count(*) AS c
  FROM cell x JOIN cell y ON x.r = y.r AND x.column_name < y.column_name
  WHERE x.answer IS NOT NULL AND y.answer IS NOT NULL GROUP BY ALL),
chance AS (
  SELECT *, sum(c) OVER (PARTITION BY survey_id, column_a, column_b, answer_a)
            * sum(c) OVER (PARTITION BY survey_id, column_a, column_b, answer_b)
            / sum(c) OVER (PARTITION BY survey_id, column_a, column_b) AS e
  FROM pairs),
-- Cells without anyone add their expected count to chi-square: all that the others don't have.
sums AS (
  SELECT survey_id, column_a, column_b, CAST(sum(c) AS BIGINT) AS n, count(DISTINCT answer_a) AS a, count(DISTINCT answer_b) AS b,
         (sum((c - e) ** 2 / e) + sum(c) - sum(e)) / sum(c) AS x
  FROM chance GROUP BY ALL),
grid AS (
  SELECT x.survey_id, x.column_name AS column_a, y.column_name AS column_b
  FROM schema_c x JOIN schema_c y ON x.survey_id = y.survey_id AND x.column_name < y.column_name
  WHERE x.source <> 'wave' AND y.source <> 'wave')
SELECT survey_id, column_a, column_b, coalesce(n, 0) AS n, coalesce(a, 0) AS a, coalesce(b, 0) AS b,
       CASE WHEN a > 1 AND b > 1 AND a < n AND b < n THEN round(sqrt(greatest(0, x - (a - 1) * (b - 1) / (n - 1))
         / least((a - 1) - (a - 1) ** 2 / (n - 1), (b - 1) - (b - 1) ** 2 / (n - 1))), 4) END AS association
FROM grid LEFT JOIN sums USING (survey_id, column_a, column_b)""")

BUILD_RESPONDENTS_SQL = f"""
WITH spellings AS ({ANSWER_VALUE_MAPPING_SQL}),
stored AS ({BUILD_SILVER_SQL}),
firsts AS (SELECT submission_id, min((source_file, row_no)) AS first FROM submissions GROUP BY submission_id),
cleaned AS (
  SELECT DISTINCT a.survey_id, a.wave_id, a.wave_label, a.submission_id, a.column_name, coalesce(s.suggested, a.answer) AS answer
  FROM stored a JOIN firsts f ON f.submission_id = a.submission_id AND f.first = (a.source_file, a.row_no)
  LEFT JOIN spellings s ON s.survey_id = a.survey_id AND s.column_name = a.column_name AND s.answer = a.answer)
SELECT c.*, CASE WHEN column_name = 'monthly salary band' THEN CAST(b.midpoint AS DOUBLE) ELSE {_flag("c.answer")} END AS value
FROM cleaned c LEFT JOIN salary_bands b ON b.band_label = c.answer"""

REFERENCE_SQL = {
    "parse_headers": PARSE_HEADERS_SQL,
    "normalize_header_labels": NORMALIZE_HEADER_LABELS_SQL,
    "build_crosswalk": BUILD_CROSSWALK_SQL,
    "unparsed_headers": UNPARSED_HEADERS_SQL,
    "empty_header_keys": EMPTY_HEADER_KEYS_SQL,
    "wave_coverage": WAVE_COVERAGE_SQL,
    "complete_columns": COMPLETE_COLUMNS_SQL,
    "ambiguous_questions": AMBIGUOUS_QUESTIONS_SQL,
    "safe_questions": SAFE_QUESTIONS_SQL,
    "missing_waves": MISSING_WAVES_SQL,
    "alias_gap_audit": ALIAS_GAP_AUDIT_SQL,
    "reconciliation_funnel": RECONCILIATION_FUNNEL_SQL,
    "crosswalk_review": CROSSWALK_REVIEW_SQL,
    "resolve_aliases": RESOLVE_ALIASES_SQL,
    "alias_validation": ALIAS_VALIDATION_SQL,
    "silver_schema": SILVER_SCHEMA_SQL,
    "available_marts": AVAILABLE_MARTS_SQL,
    "gender_by_seniority": GENDER_BY_SENIORITY_SQL,
    "salary_by_seniority": SALARY_BY_SENIORITY_SQL,
    "llm_adoption": LLM_ADOPTION_SQL,
    "technology_adoption": TECHNOLOGY_ADOPTION_SQL,
    "region_by_seniority": REGION_BY_SENIORITY_SQL,
    "salary_by_job": SALARY_BY_JOB_SQL,
    "salary_by_education": SALARY_BY_EDUCATION_SQL,
    "work_model_by_wave": WORK_MODEL_BY_WAVE_SQL,
    "salary_estimates": SALARY_ESTIMATES_SQL,
    "band_mapping_check": BAND_MAPPING_CHECK_SQL,
    "nonnumeric_flag_values": NONNUMERIC_FLAG_VALUES_SQL,
    "ragged_rows": RAGGED_ROWS_SQL,
    "land_bronze": LAND_BRONZE_SQL,
    "column_catalog": COLUMN_CATALOG_SQL,
    "silver_row_check": SILVER_ROW_CHECK_SQL,
    "build_silver": BUILD_SILVER_SQL,
    "stream_silver": BUILD_SILVER_SQL,
    "refresh_one_wave": REFRESH_ONE_WAVE_SQL,
    "late_rows_by_wave": LATE_ROWS_BY_WAVE_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "wave_answer_profile": WAVE_ANSWER_PROFILE_SQL,
    "silver_run_summary": SILVER_RUN_SUMMARY_SQL,
    "resume_silver_after_stop": SILVER_RUN_SUMMARY_SQL,
    "build_gold": GOLD_RUN_SUMMARY_SQL,
    "gold_run_summary": GOLD_RUN_SUMMARY_SQL,
    "resume_gold_after_stop": GOLD_RUN_SUMMARY_SQL,
    "waves_present": WAVES_PRESENT_SQL,
    "gender_mart_total_check": GENDER_MART_TOTAL_CHECK_SQL,
    "gender_share_by_wave": GENDER_SHARE_BY_WAVE_SQL,
    "region_share": REGION_SHARE_SQL,
    "seniority_mix_by_region": SENIORITY_MIX_BY_REGION_SQL,
    "work_model_share": WORK_MODEL_SHARE_SQL,
    "salary_change_by_wave": SALARY_CHANGE_BY_WAVE_SQL,
    "llm_adoption_change": LLM_ADOPTION_CHANGE_SQL,
    "work_model_change": WORK_MODEL_CHANGE_SQL,
    "job_frequency_vs_pay": JOB_FREQUENCY_VS_PAY_SQL,
    "category_drift": CATEGORY_DRIFT_SQL,
    "report_llm_trend": REPORT_LLM_TREND_SQL,
    "report_gender_share": REPORT_GENDER_SHARE_SQL,
    "report_top_paid_jobs": REPORT_TOP_PAID_JOBS_SQL,
    "report_salary_trend": REPORT_SALARY_TREND_SQL,
    "report_education_pay": REPORT_EDUCATION_PAY_SQL,
    "report_region_totals": REPORT_REGION_TOTALS_SQL,
    "report_work_model": REPORT_WORK_MODEL_SQL,
    "report_technology_rank": REPORT_TECHNOLOGY_RANK_SQL,
    "stream_land_bronze": STREAM_LAND_BRONZE_SQL,
    "stream_llm_adoption": LLM_ADOPTION_SQL,
    "answer_value_mapping": ANSWER_VALUE_MAPPING_SQL,
    "answer_shift": ANSWER_SHIFT_SQL,
    "salary_drivers": SALARY_DRIVERS_SQL,
    "gender_pay_ratio": GENDER_PAY_RATIO_SQL,
    "new_wave_impact": NEW_WAVE_IMPACT_SQL,
    "alias_candidates": ALIAS_CANDIDATES_SQL,
    "table_book": TABLE_BOOK_SQL,
    "question_associations": QUESTION_ASSOCIATIONS_SQL,
    "build_respondents": BUILD_RESPONDENTS_SQL,
}
