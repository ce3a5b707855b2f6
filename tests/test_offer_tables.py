"""Offer tables in buckets: loads touch only their own, purges last, histories do not depend on the order of loading.

All offers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from pathlib import Path

import builders as b
import pytest
from compare import assert_same_rows, spark_rows

from skillscope.plans.history import VALUES
from skillscope.plans.offers import OfferBuild
from skillscope.plans.warehouse import Warehouse


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def load(wh, rows, pairs=b.ALIASES):
    spark = wh.spark
    return wh.load_offers(b.responses(spark, rows), b.departments(spark), b.aliases(spark, pairs))


def files_of(wh, table):
    return {(bucket, p.name): p.stat().st_mtime_ns for bucket, write in wh.snap.bucket_writes(table).items()
            for p in Path(wh.snap.root, table, f"w={write}", f"bucket={bucket}").glob("part-*")}


def test_a_batch_of_one_offer_rewrites_one_bucket(wh):
    load(wh, [(1, 1, 0, 0, [b.hit(f"offer-{i}", title="python") for i in range(60)])])
    tables = ("first_hits", "job_offers", "job_offer_skills")
    before = {t: files_of(wh, t) for t in tables}
    load(wh, [(2, 2, 0, 0, [b.hit("offer-7", title="docker")])])
    for table in tables:
        after = files_of(wh, table)
        assert len(before[table].keys() - after.keys()) == 1 and len(after) == len(before[table]) > 10
        assert all(after[k] == before[table][k] for k in before[table].keys() & after.keys())
    titles = {r["external_id"]: r["title"] for r in wh.table("job_offers").collect()}
    assert len(titles) == 60 and titles["offer-7"] == "docker" and titles["offer-8"] == "python"
    skills = {r["skill"] for r in wh.table("job_offer_skills").filter("external_id = 'offer-7'").collect()}
    assert skills == {"Python", "Docker"}


def test_a_write_without_its_list_is_ignored(wh):
    load(wh, [(1, 1, 0, 0, [b.hit("a", title="python")])])
    before = spark_rows(wh.table("job_offers"))
    # As left behind by a load that was stopped after writing its data.
    wh.table("job_offers").write.parquet(f"{wh.snap.root}/job_offers/w=2/bucket=0")
    assert spark_rows(wh.table("job_offers")) == before
    load(wh, [(2, 2, 0, 0, [b.hit("b", title="docker")])])
    assert {r["external_id"] for r in wh.table("job_offers").collect()} == {"a", "b"}


def test_purged_offers_stay_away(wh):
    old, new = "2024-01-01T00:00:00Z", "2025-08-01T00:00:00Z"
    first = [(1, 1, 0, 0, [b.hit("old", title="python", date=old), b.hit("new", title="python", date=new), b.hit("undated", title="sql")])]
    load(wh, first)
    deleted, kept = wh.purge_offers(dt.datetime(2025, 8, 31))
    assert deleted == 1 and {r["external_id"] for r in kept.collect()} == {"new", "undated"}
    load(wh, [(2, 2, 0, 0, [b.hit("later", title="docker", date=new)])])
    load(wh, first)  # the old response comes again
    for table in ("job_offers", "job_offer_skills", "first_hits"):
        assert {r["external_id"] for r in wh.snap.read(table).collect()} == {"new", "undated", "later"}


def test_a_growing_dictionary_keeps_all_links(wh):
    load(wh, [(1, 1, 0, 0, [b.hit("a", title="python", desc="sql server")])])
    many = b.ALIASES + [(f"made-up skill {i:03}", f"Skill {i}") for i in range(700)]
    load(wh, [(2, 2, 0, 0, [b.hit("c", title="made-up skill 042")])], many)
    links = {tuple(r) for r in wh.table("job_offer_skills").collect()}
    assert links == {("a", "Python"), ("a", "SQL"), ("a", "SQL Server"), ("c", "Skill 42")}


def made_up_runs(seed):
    """Eight runs of a few offers with changing titles and salaries; run 5 finds nothing."""
    rng = random.Random(seed)
    rows = []
    for run in range(1, 9):
        hits = [b.hit(f"o{i}", title=rng.choice(["Dev", "Dev ", None]), commune=rng.choice(["75001", "75002", "69001"]),
                      salary=rng.choice([None, "Annuel de 1 Euros à 2 Euros"])) for i in range(12) if rng.random() < 0.7]
        rows.append((run, run, 0, 0, hits if run != 5 else None))
    return rows


def plain_versions(rows):
    runs = [r[1] for r in rows]
    out = []
    for offer in {h["id"] for r in rows for h in r[4] or []}:
        states = {}
        for r in rows:
            for h in r[4] or []:
                if h["id"] == offer:
                    label = h["salaire"]["libelle"]
                    states[r[1]] = (h["intitule"] or "", "ACME", None, h["lieuTravail"]["commune"][:2], *((1, 2) if label else (None, None)), "CDI")
        version = 0
        for values, stretch in itertools.groupby(runs, key=states.get):
            stretch = list(stretch)
            if values is not None:
                version += 1
                out.append((offer, version, stretch[0], stretch[-1], stretch[-1] == runs[-1], *values))
    return out


def test_history_is_the_same_for_every_order_of_loading(spark, tmp_path):
    rows = made_up_runs(3)
    expected = plain_versions(rows)
    assert len(expected) > 30
    orders = {"together": [rows], "one by one": [[r] for r in rows], "late run": [rows[:2], rows[3:], rows[2:3], rows[:1]]}
    for name, batches in orders.items():
        wh = Warehouse(spark, str(tmp_path / name.replace(" ", "-")))
        for batch in batches:
            wh.store_offers(OfferBuild(b.responses(spark, batch), b.departments(spark)))
            found = wh.refresh_history()
        assert found.columns == ["external_id", "version", "first_run", "last_run", "is_current", *VALUES]
        assert_same_rows(spark_rows(found), expected)


def test_a_run_of_few_offers_leaves_other_histories_alone(wh):
    spark, rows = wh.spark, made_up_runs(4)
    wh.store_offers(OfferBuild(b.responses(spark, rows[:4]), b.departments(spark)))
    wh.refresh_history()
    before = wh.snap.bucket_writes("offer_history")
    wh.store_offers(OfferBuild(b.responses(spark, [(9, 9, 0, 0, [b.hit("o1", title="Changed")])]), b.departments(spark)))
    wh.refresh_history()
    after = wh.snap.bucket_writes("offer_history")
    assert sum(before[k] != after[k] for k in before) == 1
