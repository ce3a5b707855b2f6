"""Small hand-built inputs with the raw tables' schemas.

All offers, survey answers and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from skillscope.sources import schemas

# A small alias dictionary covering the matching rules.
ALIASES = [("python", "Python"), ("py", "Python"), ("sql", "SQL"), ("sql server", "SQL Server"),
           ("js", "JavaScript"), ("node.js", "Node.js"), ("c++", "C++"), ("langage c", "C"),
           ("cobol", "COBOL"), ("ci/cd", "CI/CD"), ("git", "Git"), ("docker", "Docker")]


def hit(id_, title="", desc="", commune=None, salary=None, date=None, company="ACME",
        contract="CDI", location=None):
    return {"id": id_, "intitule": title, "description": desc, "typeContrat": contract,
            "dateCreation": date, "entreprise": {"nom": company},
            "lieuTravail": {"libelle": location, "commune": commune},
            "salaire": {"libelle": salary}}


def responses(spark, rows):
    """rows: (response_id, run_id, keyword_rank, range_start, [hits])."""
    data = [(rid, run, f"kw{rank}", rank, start, dt.datetime(2025, run, 1), hits)
            for rid, run, rank, start, hits in rows]
    return spark.createDataFrame(data, schemas.OFFER_RESPONSE)


def aliases(spark, pairs=ALIASES):
    return spark.createDataFrame(pairs, schemas.SKILL_ALIAS)


def departments(spark, rows=(("75", "Paris", 2_119_412), ("69", "Rhône", 1_800_000),
                             ("2A", "Corse-du-Sud", None), ("23", "Creuse", 0))):
    return spark.createDataFrame(list(rows), schemas.DEPARTMENT)


def survey(spark, rows):
    """rows: dicts with source_file, ResponseId and any survey columns."""
    full = [tuple(r.get(c) for c in schemas.SURVEY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.SURVEY_ROW)
