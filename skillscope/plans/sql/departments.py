"""DuckDB statements of what the department jobs return."""

DEPARTMENTS_SCAN_SQL = """
SELECT dep, nom, population FROM departments ORDER BY population DESC NULLS FIRST, dep"""

DEPARTMENTS_STATS_SQL = """
SELECT count(*) AS total, CAST(sum(population) AS BIGINT) AS total_population,
       CASE WHEN avg(population) <> 0 THEN round(avg(population), 0) END AS avg_population,
       max(population) AS max_population, min(population) AS min_population
FROM departments"""

DEPARTMENTS_TOP_SQL = DEPARTMENTS_SCAN_SQL + " LIMIT 10"

DEPARTMENT_LOOKUP_SQL = "SELECT dep, nom, population FROM departments WHERE dep = '75'"

DEPARTMENTS_UPSERT_SQL = """
WITH target AS (SELECT dep, nom, population + 1 AS population FROM departments WHERE dep < '50'),
batch AS (SELECT dep, upper(nom) AS nom, population FROM departments WHERE dep >= '30')
SELECT coalesce(b.dep, t.dep) AS dep,
       CASE WHEN b.dep IS NOT NULL THEN b.nom ELSE t.nom END AS nom,
       CASE WHEN b.dep IS NOT NULL THEN b.population ELSE t.population END AS population
FROM target t FULL OUTER JOIN batch b ON t.dep = b.dep"""

DEPARTMENTS_LOAD_SQL = "SELECT dep, nom, population FROM departments"

ALIAS_DICTIONARY_SCAN_SQL = "SELECT alias, canonical FROM skill_aliases"

STATEMENTS = {
    "departments_scan": DEPARTMENTS_SCAN_SQL,
    "departments_stats": DEPARTMENTS_STATS_SQL,
    "departments_top": DEPARTMENTS_TOP_SQL,
    "department_lookup": DEPARTMENT_LOOKUP_SQL,
    "departments_upsert": DEPARTMENTS_UPSERT_SQL,
    "departments_load": DEPARTMENTS_LOAD_SQL,
    "alias_dictionary_scan": ALIAS_DICTIONARY_SCAN_SQL,
}
