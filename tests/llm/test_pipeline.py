"""The corpus pipeline's stages on a small made-up corpus with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest
from test_text_operators import ODD, prose

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, rule string, n_lines string, "
          "n_dropped string, copies string, budget string, n_tokens string, id string, base_failed string")
OWN = ["kept", "rule", "n_lines", "n_dropped", "copies", "budget", "n_tokens", "id", "base_failed"]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    rng = random.Random(11)
    shared = "This line of more than forty characters stands in many made-up documents."
    texts = ODD + [prose(rng, 120) + (f"\n{shared}" if i < 8 else "") for i in range(40)]
    texts.append(texts[-1] + " nearly")
    rows = [(i, t, None if i % 9 == 4 else "en", None if i % 5 == 2 else "s", len(t or ""), *(f"{c}{i}" for c in OWN)) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("landing"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(8, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_stages_keep_columns_that_are_not_theirs(spark, landing):
    folder, rows = landing
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, folder)
        assert done.columns == docs.columns
        found = done.collect()
        assert found and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in OWN)
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_packs_what_it_keeps(spark, landing):
    folder, rows = landing
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    clean = set(range(len(ODD), len(rows)))
    assert kept and kept <= clean and not {len(rows) - 2, len(rows) - 1} <= kept
