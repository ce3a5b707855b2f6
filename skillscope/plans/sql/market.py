"""DuckDB statements of what the skills and summary jobs return.

Besides the raw tables they read a view ``course_links (url, skill)``: the
course-skill links come from walking HTML pages, which SQL cannot do, so the
caller supplies them from an independent walk of the same pages.
"""

from skillscope.plans.sql.offers import JOB_OFFER_SELECT, MATCHES, _fold
from skillscope.plans.sql.surveys import LINES

WAREHOUSE = "WITH " + MATCHES + "," + _fold() + ",\njob_offers AS (" + JOB_OFFER_SELECT + ")," + LINES + """,
names AS (SELECT skill FROM links UNION SELECT skill FROM latest_matched
          UNION SELECT skill FROM archive_matched UNION SELECT skill FROM course_links),
last_rule AS (SELECT name, arg_max(category, rule_order) AS category FROM category_rules GROUP BY name),
skills AS (SELECT n.skill AS name, coalesce(r.category, 'unknown') AS category
           FROM names n LEFT JOIN last_rule r ON r.name = n.skill),
offer_counts AS (SELECT skill, count(*) AS c FROM links GROUP BY skill),
course_counts AS (SELECT skill, count(*) AS c FROM (SELECT DISTINCT url, skill FROM course_links) GROUP BY skill),
dept_counts AS (SELECT l.skill, o.dept_code, count(*) AS n
                FROM links l JOIN job_offers o USING (external_id)
                WHERE o.dept_code IS NOT NULL GROUP BY l.skill, o.dept_code),
winners AS (SELECT skill, dept_code FROM (
              SELECT *, row_number() OVER (PARTITION BY skill ORDER BY n DESC, dept_code) AS rn
              FROM dept_counts) WHERE rn = 1),
summary AS (
  SELECT s.name AS skill, coalesce(oc.c, 0) AS job_offer_count,
         coalesce(st.usage_count, 0) AS developer_usage_count,
         CASE WHEN st.avg_salary_usd <> 0 THEN round(st.avg_salary_usd * 0.92, 2) END AS avg_salary_eur,
         coalesce(cc.c, 0) AS training_count, d.dep AS top_dept, d.nom AS top_dept_name,
         d.population AS top_dept_population
  FROM skills s
  LEFT JOIN offer_counts oc ON oc.skill = s.name
  LEFT JOIN course_counts cc ON cc.skill = s.name
  LEFT JOIN stats st ON st.skill = s.name AND st.year = 2025
  LEFT JOIN winners w ON w.skill = s.name
  LEFT JOIN departments d ON d.dep = w.dept_code)"""

SKILLS_REGISTER_SQL = WAREHOUSE + "\nSELECT skill AS name, 'unknown' AS category FROM names"
SKILLS_CATEGORIZE_SQL = WAREHOUSE + "\nSELECT name, category FROM skills"
SKILL_LINK_COUNTS_SQL = WAREHOUSE + "\nSELECT skill, job_offer_count, training_count FROM summary"
SKILL_TOP_DEPARTMENT_SQL = WAREHOUSE + \
    "\nSELECT skill, top_dept, top_dept_name, top_dept_population FROM summary"
MARKET_SUMMARY_SQL = WAREHOUSE + "\nSELECT * FROM summary"
SKILLS_LIST_SQL = WAREHOUSE + """
SELECT s.name, s.category, m.job_offer_count, m.developer_usage_count, m.avg_salary_eur, m.training_count
FROM skills s JOIN summary m ON m.skill = s.name
ORDER BY m.job_offer_count DESC, s.name"""
MARKET_TOP_SKILLS_SQL = WAREHOUSE + """
SELECT m.skill, s.category, m.job_offer_count, m.developer_usage_count, m.avg_salary_eur,
       m.training_count, m.top_dept, m.top_dept_name, m.top_dept_population
FROM summary m JOIN skills s ON s.name = m.skill
WHERE m.job_offer_count > 0 ORDER BY m.job_offer_count DESC, m.skill LIMIT 20"""
SKILLS_BY_DEMAND_SQL = WAREHOUSE + """
SELECT l.skill AS name, s.category, count(DISTINCT l.external_id) AS nb_offres
FROM links l LEFT JOIN skills s ON s.name = l.skill
GROUP BY l.skill, s.category ORDER BY nb_offres DESC, name LIMIT 10"""
SURVEY_TOP_SKILLS_SQL = WAREHOUSE + """
SELECT st.skill AS name, s.category, st.year, st.usage_count, round(st.avg_salary_usd, 0) AS avg_salary_usd
FROM stats st LEFT JOIN skills s ON s.name = st.skill
WHERE st.year = 2025 ORDER BY st.usage_count DESC, name LIMIT 50"""
SURVEY_SKILL_HISTORY_SQL = WAREHOUSE + """
SELECT st.skill AS name, s.category, st.year, st.usage_count, round(st.avg_salary_usd, 0) AS avg_salary_usd
FROM stats st LEFT JOIN skills s ON s.name = st.skill
WHERE st.skill ILIKE 'python%' ORDER BY st.year, name"""

STATEMENTS = {
    "skills_register": SKILLS_REGISTER_SQL,
    "skills_categorize": SKILLS_CATEGORIZE_SQL,
    "skill_link_counts": SKILL_LINK_COUNTS_SQL,
    "skill_top_department": SKILL_TOP_DEPARTMENT_SQL,
    "market_summary": MARKET_SUMMARY_SQL,
    "skills_list": SKILLS_LIST_SQL,
    "market_top_skills": MARKET_TOP_SKILLS_SQL,
    "skills_by_demand": SKILLS_BY_DEMAND_SQL,
    "survey_top_skills": SURVEY_TOP_SKILLS_SQL,
    "survey_skill_history": SURVEY_SKILL_HISTORY_SQL,
}
