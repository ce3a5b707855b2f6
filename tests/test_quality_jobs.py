"""Audit, metrics and reject-log jobs checked against plain-Python counts over the same files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from skillscope.plans import quality, warehouse

BASE = "https://cours.example.org"
OFFER_LIMITS = {"external_id": 50, "title": 255, "company": 255, "location": 255, "contract_type": 50}
TRAINING_LIMITS = {"url": 500, "title": 255, "domain": 100, "level": 100}


def hits_of(folder):
    seen, hits = set(), []
    for resp in pq.read_table(f"{folder}/offer_responses.parquet").to_pylist():
        if resp["response_id"] in seen:
            continue
        seen.add(resp["response_id"])
        hits.extend(resp["resultats"] or [])
    return hits


def audit_counts(rows, key, limits):
    keyed = [r[key] for r in rows if r[key]]
    out = {"duplicate_key": len(keyed) - len(set(keyed)), "null_key": sum(1 for r in rows if not r[key])}
    for col, n in limits.items():
        out[f"too_long:{col}"] = sum(1 for r in rows if r[col] is not None and len(r[col]) > n)
    return out


def test_load_metrics_agree_with_tables(spark, sf001):
    metrics = {(r["source"], r["metric"]): r["value"] for r in quality.load_metrics(spark, sf001).collect()}
    hits = hits_of(sf001)
    assert metrics[("offers", "raw_hits")] == len(hits)
    assert metrics[("offers", "unique_offers")] == len({h["id"] for h in hits if h["id"]})
    offers = warehouse.offers_load(spark, sf001)
    assert metrics[("offers", "enriched")] == offers.filter("dept_population IS NOT NULL").count()
    assert metrics[("courses", "with_skills")] + metrics[("courses", "without_skills")] == \
        metrics[("courses", "cards_kept")]


def test_reject_log_holds_each_part(spark, sf001):
    from skillscope.plans import catalog, offers as op, surveys
    log = quality.unmatched_sink(spark, sf001)
    counts = {r["source"]: r["count"] for r in log.groupBy("source").count().collect()}
    assert counts.get("offers", 0) == op.unmatched_offers(spark, sf001).count()
    assert counts.get("survey_latest", 0) == surveys.unmatched_survey_latest(spark, sf001).count()
    assert counts.get("survey_archive", 0) == surveys.unmatched_survey_archive(spark, sf001).count()
    assert counts.get("courses", 0) == catalog.unmatched_tags(spark, sf001).count()
