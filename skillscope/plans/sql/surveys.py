"""DuckDB statements of what the survey jobs return, over the raw tables as views."""

from skillscope.plans.sql.offers import WS

LATEST_FILE = "latest/devsurvey_2025_public.csv"
SKILL_COLS = ["LanguageHaveWorkedWith", "DatabaseHaveWorkedWith", "PlatformHaveWorkedWith",
              "WebframeHaveWorkedWith", "MiscTechHaveWorkedWith"]
ARCHIVE_COLS = SKILL_COLS + ["ToolsTechHaveWorkedWith"]
_q = ", ".join(f'"{c}"' for c in SKILL_COLS)
_qa = ", ".join(f'"{c}"' for c in ARCHIVE_COLS)


def strip(x: str) -> str:
    """Remove leading and trailing white space, as Python's str.strip()."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _salary(col: str) -> str:
    s = strip(col)
    return f"CASE WHEN regexp_matches({s}, '{NUMBER_RE}') THEN TRY_CAST({s} AS DOUBLE) END"


LINES = f"""
latest AS (SELECT 2025 AS year, "ResponseId", {_q}, "ConvertedCompYearly"
           FROM survey_rows WHERE source_file = '{LATEST_FILE}'),
archive AS (SELECT source_file,
                   CAST(regexp_extract(regexp_replace(source_file, '^.*/', ''), '([0-9]{{4}})', 1) AS INTEGER) AS year,
                   "ResponseId", {_qa}, "ConvertedCompYearly"
            FROM survey_rows
            WHERE starts_with(source_file, 'archive/')
              AND regexp_matches(regexp_replace(source_file, '^.*/', ''), '[0-9]{{4}}')),
lines AS (SELECT source_file, year, "ResponseId", {_qa}, "ConvertedCompYearly" FROM archive
          UNION ALL
          SELECT '{LATEST_FILE}', year, "ResponseId", {_q}, NULL, "ConvertedCompYearly" FROM latest),
numbered AS (SELECT *, row_number() OVER () AS line_no, {_salary('"ConvertedCompYearly"')} AS salary_usd FROM lines),
cells AS (SELECT line_no, source_file, year, "ResponseId", salary_usd, "column", raw_skills
          FROM (UNPIVOT numbered ON {_qa} INTO NAME "column" VALUE raw_skills)),
pieces AS (SELECT line_no, source_file, year, "ResponseId", salary_usd, "column", raw_skills,
                  CAST(generate_subscripts(string_split(raw_skills, ';'), 1) - 1 AS INTEGER) AS token_pos,
                  unnest(string_split(raw_skills, ';')) AS piece
           FROM cells),
archive_tokens AS (SELECT line_no, source_file, year, "ResponseId", "column", token_pos,
                          lower(trim(piece, ' ')) AS token, salary_usd
                   FROM pieces WHERE starts_with(source_file, 'archive/')),
latest_norm AS (SELECT line_no, source_file, year, "ResponseId", "column", token_pos,
                       lower({strip('piece')}) AS token, salary_usd
                FROM pieces WHERE NOT starts_with(source_file, 'archive/') AND raw_skills <> 'NA'),
latest_tokens AS (SELECT * EXCLUDE (rn) FROM (
                    SELECT *, row_number() OVER (PARTITION BY line_no, "column", token
                                                 ORDER BY token_pos) AS rn
                    FROM latest_norm WHERE token <> '') WHERE rn = 1),
archive_matched AS (SELECT t.*, a.canonical AS skill FROM archive_tokens t
                    JOIN skill_aliases a ON a.alias = {strip('t.token')}),
latest_matched AS (SELECT t.*, a.canonical AS skill FROM latest_tokens t
                   JOIN skill_aliases a ON a.alias = t.token),
latest_stats AS (SELECT skill, 2025 AS year, count(*) AS usage_count,
                        round(avg(salary_usd), 2) AS avg_salary_usd
                 FROM (SELECT DISTINCT line_no, skill, salary_usd FROM latest_matched)
                 GROUP BY skill),
archive_stats AS (SELECT skill, year, count(*) AS usage_count, avg(salary_usd) AS avg_salary_usd
                  FROM archive_matched GROUP BY skill, year),
stats AS (SELECT * FROM latest_stats l
          WHERE NOT EXISTS (SELECT 1 FROM archive_stats a WHERE a.skill = l.skill AND a.year = l.year)
          UNION ALL SELECT * FROM archive_stats)"""

SURVEY_CSV_SCAN_SQL = "WITH " + LINES + "\nSELECT * FROM latest"
SURVEY_ARCHIVE_SCAN_SQL = "WITH " + LINES + "\nSELECT * FROM archive"
SURVEY_UNION_YEARS_SQL = "WITH " + LINES + "\nSELECT * FROM lines"
SURVEY_SALARY_COERCE_SQL = "WITH " + LINES + """
SELECT source_file, "ResponseId", "ConvertedCompYearly", salary_usd FROM numbered"""
SURVEY_UNPIVOT_SQL = "WITH " + LINES + """
SELECT source_file, year, "ResponseId", "column", raw_skills, salary_usd FROM cells"""
MULTIVALUE_EXPLODE_SQL = "WITH " + LINES + """
SELECT source_file, year, "ResponseId", "column", token_pos, token, salary_usd FROM archive_tokens
UNION ALL
SELECT source_file, year, "ResponseId", "column", token_pos, token, salary_usd FROM latest_tokens"""
SKILLS_MATCH_TOKENS_SQL = "WITH " + LINES + """
SELECT source_file, year, "ResponseId", "column", token_pos, token, skill FROM archive_matched
UNION ALL
SELECT source_file, year, "ResponseId", "column", token_pos, token, skill FROM latest_matched"""
UNMATCHED_SURVEY_LATEST_SQL = "WITH " + LINES + f"""
SELECT ['{"', '".join(SKILL_COLS)}'][min(list_position(['{"', '".join(SKILL_COLS)}'], "column"))] AS "column", token
FROM latest_tokens t ANTI JOIN skill_aliases a ON a.alias = t.token
GROUP BY token"""
UNMATCHED_SURVEY_ARCHIVE_SQL = "WITH " + LINES + f"""
SELECT DISTINCT year, token FROM archive_tokens t
ANTI JOIN skill_aliases a ON a.alias = {strip('t.token')}"""
SURVEY_USAGE_RESPONDENTS_SQL = "WITH " + LINES + "\nSELECT * FROM latest_stats"
SURVEY_USAGE_MENTIONS_SQL = "WITH " + LINES + "\nSELECT * FROM archive_stats"
SURVEY_STATS_SQL = "WITH " + LINES + "\nSELECT * FROM stats"
SKILL_YEARLY_TREND_SQL = "WITH " + LINES + """
SELECT year, usage_count, round(avg_salary_usd, 0) AS salaire_moyen_usd FROM stats
WHERE skill = 'Python' ORDER BY year"""
SALARY_USD_TO_EUR_SQL = "WITH " + LINES + """
SELECT skill, year, avg_salary_usd,
       CASE WHEN avg_salary_usd <> 0 THEN round(avg_salary_usd * 0.92, 2) END AS avg_salary_eur
FROM stats"""
SURVEY_FILE_PROFILE_SQL = "WITH " + LINES + ",\nper_file AS (SELECT source_file, year, count(*) AS rows, " + \
    ", ".join(f'max(CASE WHEN "{c}" IS NOT NULL THEN 1 ELSE 0 END) AS "p_{c}"'
              for c in ARCHIVE_COLS + ["ConvertedCompYearly"]) + """
FROM archive GROUP BY source_file, year)
SELECT source_file, year, rows, CAST(""" + " + ".join(f'"p_{c}"' for c in ARCHIVE_COLS + ["ConvertedCompYearly"]) + """ AS INTEGER) AS usable_columns,
       list_filter([CASE WHEN "p_MiscTechHaveWorkedWith" = 0 THEN 'MiscTechHaveWorkedWith' END,
                    CASE WHEN "p_ToolsTechHaveWorkedWith" = 0 THEN 'ToolsTechHaveWorkedWith' END],
                   lambda x: x IS NOT NULL) AS missing_optional
FROM per_file
UNION ALL
SELECT 'ALL', NULL, coalesce(sum(rows), 0), CAST(count(*) AS INTEGER), CAST([] AS VARCHAR[]) FROM per_file"""

STATEMENTS = {
    "survey_csv_scan": SURVEY_CSV_SCAN_SQL,
    "survey_archive_scan": SURVEY_ARCHIVE_SCAN_SQL,
    "survey_union_years": SURVEY_UNION_YEARS_SQL,
    "survey_salary_coerce": SURVEY_SALARY_COERCE_SQL,
    "survey_unpivot": SURVEY_UNPIVOT_SQL,
    "multivalue_explode": MULTIVALUE_EXPLODE_SQL,
    "skills_match_tokens": SKILLS_MATCH_TOKENS_SQL,
    "unmatched_survey_latest": UNMATCHED_SURVEY_LATEST_SQL,
    "unmatched_survey_archive": UNMATCHED_SURVEY_ARCHIVE_SQL,
    "survey_usage_respondents": SURVEY_USAGE_RESPONDENTS_SQL,
    "survey_usage_mentions": SURVEY_USAGE_MENTIONS_SQL,
    "survey_latest_load": SURVEY_USAGE_RESPONDENTS_SQL,
    "survey_archive_load": SURVEY_USAGE_MENTIONS_SQL,
    "survey_stats_load": SURVEY_STATS_SQL,
    "survey_stats_upsert": SURVEY_STATS_SQL,
    "skill_yearly_trend": SKILL_YEARLY_TREND_SQL,
    "salary_usd_to_eur": SALARY_USD_TO_EUR_SQL,
    "survey_file_profile": SURVEY_FILE_PROFILE_SQL,
}
