"""DuckDB statements of what the offer jobs return, over the raw tables as views.

They restate each job's rules in plain SQL (window functions instead of
struct minima, explicit joins instead of broadcast hints) and serve as an
independent check of the Spark plans.
"""

# White space as Python's str.isspace() sees it, for RE2.
WS = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
TOKEN_SPLIT = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}\-/;,.()\[\]]+"
SALARY_RE = r"(\d+(?:\.\d+)?)" + WS + r"*Euros?" + WS + r"*à" + WS + r"*(\d+(?:\.\d+)?)"
ISO_RE = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?$"

HITS = """
resp AS (SELECT DISTINCT ON (response_id) response_id, run_id, keyword, keyword_rank, range_start, resultats
         FROM offer_responses),
hits AS (SELECT response_id, run_id, keyword, keyword_rank, range_start,
                CAST(generate_subscripts(resultats, 1) - 1 AS INTEGER) AS position,
                unnest(resultats) AS h
         FROM resp)"""

FLAT = HITS + f""",
flat AS (SELECT response_id, position, run_id, keyword_rank, range_start,
                h.id AS external_id, coalesce(h.intitule, '') AS title,
                coalesce(h.description, '') AS description, h.entreprise.nom AS company,
                h.lieuTravail.libelle AS location, h.lieuTravail.commune AS commune,
                h.salaire.libelle AS salary_label, h.typeContrat AS contract_type,
                'france_travail' AS source,
                CASE WHEN regexp_matches(h.dateCreation, '{ISO_RE}')
                     THEN TRY_CAST(regexp_extract(h.dateCreation, '{ISO_RE}', 1) || ' ' ||
                                   regexp_extract(h.dateCreation, '{ISO_RE}', 2) AS TIMESTAMP) END
                  AS published_at,
                h.intitule AS intitule
         FROM hits),
rich AS (SELECT f.*,
                CASE WHEN commune IS NOT NULL AND commune <> '' THEN substr(commune, 1, 2) END AS dept_code,
                CASE WHEN regexp_matches(salary_label, '{SALARY_RE}')
                     THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(salary_label, '{SALARY_RE}', 1) AS DOUBLE)) AS INTEGER)
                     END AS salary_min,
                CASE WHEN regexp_matches(salary_label, '{SALARY_RE}')
                     THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(salary_label, '{SALARY_RE}', 2) AS DOUBLE)) AS INTEGER)
                     END AS salary_max
         FROM flat f),
enriched AS (SELECT r.*, d.population AS dept_population
             FROM rich r LEFT JOIN departments d ON d.dep = r.dept_code)"""

BATCHES = FLAT + """,
batches AS (SELECT * EXCLUDE (rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY run_id, external_id
                                           ORDER BY keyword_rank, range_start, position) AS rn
              FROM enriched WHERE external_id IS NOT NULL AND external_id <> '') WHERE rn = 1)"""

MATCHES = BATCHES + f""",
docs AS (SELECT run_id, external_id, lower(title || ' ' || description) AS text FROM batches),
toks AS (SELECT run_id, external_id,
                unnest(list_distinct(list_filter(regexp_split_to_array(text, '{TOKEN_SPLIT}'), lambda x: x <> ''))) AS tok
         FROM docs),
matches AS (SELECT t.run_id, t.external_id, a.canonical AS skill
            FROM toks t JOIN skill_aliases a ON a.alias = t.tok AND NOT contains(a.alias, ' ')
            UNION
            SELECT d.run_id, d.external_id, a.canonical
            FROM docs d JOIN skill_aliases a ON contains(a.alias, ' ') AND contains(d.text, a.alias)),
links AS (SELECT DISTINCT external_id, skill FROM matches)"""


def _fold(where: str = "TRUE") -> str:
    """job_offers after folding the runs selected by ``where`` in run order."""
    return f"""
fold_in AS (SELECT * FROM batches WHERE {where}),
firstrun AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY run_id) AS r
                            FROM fold_in) WHERE r = 1),
lastrun AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY run_id DESC) AS r
                           FROM fold_in) WHERE r = 1)"""


JOB_OFFER_SELECT = """
SELECT f.external_id, l.title, f.company, f.location, f.dept_code, l.dept_population,
       l.salary_min, l.salary_max, f.contract_type, f.source, f.published_at
FROM firstrun f JOIN lastrun l USING (external_id)"""

JOB_OFFERS = BATCHES + "," + _fold() + ",\njob_offers AS (" + JOB_OFFER_SELECT + ")"

OFFERS_JSON_SCAN_SQL = "WITH " + HITS + """
SELECT response_id, run_id, keyword, keyword_rank, range_start, position,
       h.id AS id, h.intitule AS intitule, h.description AS description, h.typeContrat AS "typeContrat",
       h.dateCreation AS "dateCreation", h.entreprise.nom AS entreprise_nom,
       h.lieuTravail.libelle AS lieu_libelle, h.lieuTravail.commune AS lieu_commune,
       h.salaire.libelle AS salaire_libelle
FROM hits"""

OFFERS_FLATTEN_SQL = "WITH " + FLAT + """
SELECT response_id, position, external_id, title, description, company, location, commune,
       salary_label, contract_type, source, published_at FROM flat"""

OFFERS_DEPT_CODE_SQL = "WITH " + FLAT + """
SELECT response_id, position, commune, dept_code FROM rich"""

SALARY_RANGE_PARSE_SQL = "WITH " + FLAT + """
SELECT response_id, position, salary_label, salary_min, salary_max FROM rich"""

TEXT_TOKENIZE_SQL = "WITH " + FLAT + f"""
SELECT response_id, position, lower(title || ' ' || description) AS text,
       list_sort(list_distinct(list_filter(
         regexp_split_to_array(lower(title || ' ' || description), '{TOKEN_SPLIT}'), lambda x: x <> ''))) AS tokens
FROM flat"""

OFFERS_ENRICH_POPULATION_SQL = "WITH " + FLAT + """
SELECT response_id, position, dept_code, dept_population FROM enriched"""

OFFERS_DEDUP_SQL = "WITH " + BATCHES + """
SELECT run_id, external_id AS id, keyword_rank, range_start, position, intitule FROM batches"""

SKILLS_MATCH_TEXT_SQL = "WITH " + MATCHES + """
SELECT external_id, skill FROM links"""

UNMATCHED_OFFERS_SQL = "WITH " + MATCHES + """
SELECT b.run_id, b.external_id, coalesce(b.intitule, '') AS title
FROM batches b ANTI JOIN matches m ON m.run_id = b.run_id AND m.external_id = b.external_id"""

OFFERS_LOAD_SQL = "WITH " + JOB_OFFERS + "\nSELECT * FROM job_offers"

OFFERS_UPSERT_SQL = "WITH " + BATCHES + "," + _fold("run_id <= 7") + ",\ntarget AS (" + JOB_OFFER_SELECT + """),
batch AS (SELECT * FROM batches WHERE run_id = 8)
SELECT coalesce(t.external_id, b.external_id) AS external_id,
       CASE WHEN b.external_id IS NOT NULL THEN b.title ELSE t.title END AS title,
       CASE WHEN t.external_id IS NOT NULL THEN t.company ELSE b.company END AS company,
       CASE WHEN t.external_id IS NOT NULL THEN t.location ELSE b.location END AS location,
       CASE WHEN t.external_id IS NOT NULL THEN t.dept_code ELSE b.dept_code END AS dept_code,
       CASE WHEN b.external_id IS NOT NULL THEN b.dept_population ELSE t.dept_population END AS dept_population,
       CASE WHEN b.external_id IS NOT NULL THEN b.salary_min ELSE t.salary_min END AS salary_min,
       CASE WHEN b.external_id IS NOT NULL THEN b.salary_max ELSE t.salary_max END AS salary_max,
       CASE WHEN t.external_id IS NOT NULL THEN t.contract_type ELSE b.contract_type END AS contract_type,
       CASE WHEN t.external_id IS NOT NULL THEN t.source ELSE b.source END AS source,
       CASE WHEN t.external_id IS NOT NULL THEN t.published_at ELSE b.published_at END AS published_at
FROM target t FULL OUTER JOIN batch b ON t.external_id = b.external_id"""

LINKS_INSERT_IGNORE_SQL = SKILLS_MATCH_TEXT_SQL

BEST_PAID_OFFERS_SQL = "WITH " + MATCHES + "," + _fold() + ",\njob_offers AS (" + JOB_OFFER_SELECT + """)
SELECT o.external_id, o.title, o.company, o.location, o.salary_min, o.salary_max
FROM job_offers o SEMI JOIN links l ON l.external_id = o.external_id AND l.skill = 'Python'
WHERE o.salary_min IS NOT NULL
ORDER BY o.salary_min DESC, o.external_id LIMIT 10"""

SKILLS_BY_SALARY_SQL = "WITH " + MATCHES + "," + _fold() + ",\njob_offers AS (" + JOB_OFFER_SELECT + """)
SELECT l.skill AS name, count(*) AS nb_offres,
       round(sum(CAST(o.salary_min AS BIGINT) + o.salary_max) / (2.0 * count(*)), 0) AS salaire_moyen_eur
FROM links l JOIN job_offers o USING (external_id)
WHERE o.salary_min IS NOT NULL AND o.salary_max IS NOT NULL
GROUP BY l.skill HAVING count(*) >= 3
ORDER BY salaire_moyen_eur DESC, name LIMIT 10"""

OFFERS_BY_LOCATION_SQL = "WITH " + JOB_OFFERS + """
SELECT dept_code, location, dept_population, count(*) AS nb_offres,
       CASE WHEN dept_population <> 0 THEN round(count(*) * 1000000.0 / dept_population, 1) END
         AS offres_par_million_hab
FROM job_offers WHERE dept_population IS NOT NULL
GROUP BY dept_code, location, dept_population
ORDER BY nb_offres DESC, dept_code, location LIMIT 10"""

MARKET_BY_DEPARTMENT_SQL = "WITH " + JOB_OFFERS + """,
top AS (SELECT dept_code, count(*) AS job_count FROM job_offers WHERE dept_code IS NOT NULL
        GROUP BY dept_code ORDER BY job_count DESC, dept_code LIMIT 20)
SELECT t.dept_code, d.nom AS dept_name, d.population, t.job_count,
       round(t.job_count * 1000000.0 / d.population, 2) AS jobs_per_million_hab
FROM top t JOIN departments d ON d.dep = t.dept_code AND d.population > 0
ORDER BY t.job_count DESC, t.dept_code"""

JOBS_SEARCH_SQL = "WITH " + MATCHES + "," + _fold() + ",\njob_offers AS (" + JOB_OFFER_SELECT + """)
SELECT o.* FROM job_offers o
WHERE o.dept_code = '75'
  AND EXISTS (SELECT 1 FROM links l WHERE l.external_id = o.external_id AND l.skill ILIKE '%sql%')
ORDER BY o.published_at DESC NULLS LAST, o.external_id LIMIT 200"""

CASCADE_DELETE_SQL = "WITH " + MATCHES + "," + _fold() + ",\njob_offers AS (" + JOB_OFFER_SELECT + """)
SELECT l.external_id, l.skill FROM links l
WHERE EXISTS (SELECT 1 FROM job_offers o WHERE o.external_id = l.external_id
              AND (o.published_at IS NULL OR o.published_at >= TIMESTAMP '2025-02-28 00:00:00'))"""

OFFERS_PURGE_SQL = "WITH " + JOB_OFFERS + """
SELECT * FROM job_offers
WHERE published_at IS NULL OR published_at >= TIMESTAMP '2025-08-31 00:00:00' - INTERVAL 6 MONTH"""

SKILL_DEMAND_BY_RUN_SQL = "WITH " + MATCHES + """,
per_run AS (SELECT run_id, count(*) AS run_offers FROM batches GROUP BY run_id)
SELECT m.run_id, m.skill, count(*) AS offers, p.run_offers,
       round(count(*) / p.run_offers, 4) AS share
FROM matches m JOIN per_run p USING (run_id)
GROUP BY m.run_id, m.skill, p.run_offers
ORDER BY m.run_id, offers DESC, m.skill"""

SKILL_SALARY_BY_DEPARTMENT_SQL = "WITH " + MATCHES + "," + _fold() + ",\njob_offers AS (" + JOB_OFFER_SELECT + """)
SELECT l.skill, o.dept_code, count(*) AS nb_offres,
       round(sum(CAST(o.salary_min AS BIGINT) + o.salary_max) / (2.0 * count(*)), 0) AS salaire_moyen_eur
FROM links l JOIN job_offers o USING (external_id)
WHERE o.salary_min IS NOT NULL AND o.salary_max IS NOT NULL AND o.dept_code IS NOT NULL
GROUP BY l.skill, o.dept_code HAVING count(*) >= 3
ORDER BY l.skill, salaire_moyen_eur DESC, o.dept_code"""

STATEMENTS = {
    "skill_demand_by_run": SKILL_DEMAND_BY_RUN_SQL,
    "skill_salary_by_department": SKILL_SALARY_BY_DEPARTMENT_SQL,
    "offers_json_scan": OFFERS_JSON_SCAN_SQL,
    "offers_flatten": OFFERS_FLATTEN_SQL,
    "offers_dept_code": OFFERS_DEPT_CODE_SQL,
    "salary_range_parse": SALARY_RANGE_PARSE_SQL,
    "text_tokenize": TEXT_TOKENIZE_SQL,
    "offers_enrich_population": OFFERS_ENRICH_POPULATION_SQL,
    "offers_dedup": OFFERS_DEDUP_SQL,
    "skills_match_text": SKILLS_MATCH_TEXT_SQL,
    "unmatched_offers": UNMATCHED_OFFERS_SQL,
    "offers_load": OFFERS_LOAD_SQL,
    "offers_stream_ingest": OFFERS_LOAD_SQL,
    "offers_upsert": OFFERS_UPSERT_SQL,
    "links_insert_ignore": LINKS_INSERT_IGNORE_SQL,
    "best_paid_offers": BEST_PAID_OFFERS_SQL,
    "skills_by_salary": SKILLS_BY_SALARY_SQL,
    "offers_by_location": OFFERS_BY_LOCATION_SQL,
    "market_by_department": MARKET_BY_DEPARTMENT_SQL,
    "jobs_search": JOBS_SEARCH_SQL,
    "cascade_delete": CASCADE_DELETE_SQL,
    "offers_purge": OFFERS_PURGE_SQL,
}
