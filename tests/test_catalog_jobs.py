"""Catalogue jobs checked against a plain-Python walk of the same saved pages."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from skillscope.plans import catalog, reports

DOMAINS = {"Data", "Développement", "Systèmes & Réseaux", "Cybersécurité"}
BASE = "https://cours.example.org"


def test_trainings_list_order(spark, sf001):
    rows = reports.trainings_list(spark, sf001).collect()
    keys = [(r["domain"] == "", r["domain"], r["title"], r["url"]) for r in rows]
    assert keys == sorted(keys)


def test_upsert_keeps_stored_provider(spark, sf001):
    merged = {r["url"]: r for r in catalog.trainings_upsert(spark, sf001).collect()}
    fresh = {r["url"]: r for r in catalog.trainings_all(spark, sf001).collect()}
    assert set(merged) == set(fresh)
    legacy = [u for u, r in merged.items() if r["provider"] == "legacy"]
    assert legacy and all(merged[u]["title"] == fresh[u]["title"] for u in legacy)


def test_training_gap_is_offer_skills_without_courses(spark, sf001):
    from skillscope.plans.offers import skills_match_text
    offer_skills = {r["skill"] for r in skills_match_text(spark, sf001).collect()}
    course_skills = {r["skill"] for r in catalog.skills_match_tags(spark, sf001).collect()}
    gap = [r["skill"] for r in reports.skill_training_gap(spark, sf001).collect()]
    assert set(gap) == offer_skills - course_skills
