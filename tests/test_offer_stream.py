"""The offer stream equals the batch load, with split runs, duplicate deliveries and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from skillscope.plans.offers import OfferBuild
from skillscope.sources.raw import RawTables
from skillscope.streaming.offers_stream import OfferStreamState, offers_stream_ingest, start_offer_stream


def land(responses, folder, run_id, part, condition):
    (responses.filter((F.col("run_id") == run_id) & condition).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/run{run_id:02d}-{part}"))


def test_stream_equals_batch_load_across_restart(spark, sf001):
    raw = RawTables(spark, sf001)
    responses = raw.offer_responses
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    runs = sorted(r["run_id"] for r in responses.select("run_id").distinct().collect())
    # Each run lands in two files in reverse response order; the last run's
    # first file is delivered twice.
    files = []
    for run in runs:
        files.append((run, "b", F.col("response_id") % 2 == 1))
        files.append((run, "a", F.col("response_id") % 2 == 0))
    files.append((runs[-1], "c", F.col("response_id") % 2 == 1))
    half = len(files) // 2

    def run_stream():
        state = OfferStreamState(spark, f"{work}/tables", raw.departments, raw.skill_aliases)
        query = start_offer_stream(spark, f"{landing}/*", state, f"{work}/checkpoint", files_per_trigger=1)
        query.awaitTermination()
        return state

    for run, part, cond in files[:half]:
        land(responses, landing, run, part, cond)
    run_stream()
    for run, part, cond in files[half:]:
        land(responses, landing, run, part, cond)
    state = run_stream()

    batch = OfferBuild(responses, raw.departments, raw.skill_aliases)
    assert_same_rows(spark_rows(state.job_offers()), spark_rows(batch.job_offers()))
    assert_same_rows(spark_rows(state.job_offer_skills()), spark_rows(batch.links()))


def test_a_folder_of_part_files_gives_the_batch_load(spark, sf0001):
    base = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    raw = RawTables(spark, sf0001)
    raw.offer_responses.repartition(3).write.parquet(f"{base}/offer_responses.parquet")
    for name in ("departments", "skill_aliases"):
        raw.read(name).write.parquet(f"{base}/{name}.parquet")
    batch = OfferBuild(raw.offer_responses, raw.departments, raw.skill_aliases)
    assert_same_rows(spark_rows(offers_stream_ingest(spark, base)), spark_rows(batch.job_offers()))


def test_a_response_of_a_closed_run_delivered_again_changes_nothing(spark, sf0001):
    raw = RawTables(spark, sf0001)
    state = OfferStreamState(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"), raw.departments, raw.skill_aliases)
    state.merge_batch(raw.offer_responses)
    before = spark_rows(state.job_offers()), spark_rows(state.job_offer_skills())
    state.merge_batch(raw.offer_responses.filter("run_id = 1 and keyword_rank > 0"))
    assert_same_rows(spark_rows(state.job_offers()), before[0])
    assert_same_rows(spark_rows(state.job_offer_skills()), before[1])
