"""The operators applied to the tables of one landing folder.

Every job takes (spark, folder) and covers all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import (alignment, line_dedup, mixing, near_dedup, packing, quality_classifier, quality_rules,
                            secrets, span_dedup, suffix_tree, toxicity, vector_dedup, whitening)
from skillscope.llm.labelled import fold, labelled_sample

LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}
LENGTH_WEIGHTS = {"short": 1.0, "medium": 3.0, "long": 2.0}
MIXED_SHARE = 0.6


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    sample = labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_ROWS, fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, sample)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is never learned from."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    sample = labelled_sample(docs, labels, "quality", quality_classifier.SAMPLE_ROWS, fold("doc_id", 4) != 2)
    scored = quality_classifier.score_quality(docs, sample)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def length_class(text_col: str = "text") -> Column:
    """The domain level of the mixture: documents by length."""
    size = F.char_length(F.coalesce(F.col(text_col), F.lit("")))
    return F.when(size < 1_000, "short").when(size < 10_000, "medium").otherwise("long")


def mixed(docs: DataFrame, epochs: int) -> DataFrame:
    """The corpus mixture: length class, language and source, to the weights above."""
    levels = {"domain": length_class(), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_documents(docs, levels, {"domain": LENGTH_WEIGHTS, "lang": LANGUAGE_WEIGHTS}, MIXED_SHARE, epochs, seed=11)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document is taken into the mixture, up to two epochs."""
    return mixed(table(spark, folder, "documents"), epochs=2).select(
        "doc_id", length_class().alias("domain"), "lang", "source", "n_tokens", "copies", "budget")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label linked at a cosine of 0.93."""
    return vector_dedup.near_vectors(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces in sequences of 2048 tokens, ids as a checksum."""
    pieces = packing.pack_documents(table(spark, folder, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_dedup.near_duplicate_groups(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with counts of the named kinds and digests of the spans."""
    found = secrets.scan_secrets(table(spark, folder, "documents"))
    kind = F.array(*map(F.lit, secrets.KINDS))
    named = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("opaque"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{secrets.KINDS[k]}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(joined(named), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that five or more share; the text as a digest."""
    found = line_dedup.drop_common_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that stand in an earlier document."""
    return span_dedup.drop_repeated_passages(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    judged = quality_rules.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    counts = [f"_stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    found = whitening.whiten_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Two tokenizers aligned on all documents; the groups as a digest."""
    found = alignment.align_tokenizers(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is never learned from."""
    scored = suffix_tree.score_texts(table(spark, folder, "documents"), fold("doc_id", 5) != 1)
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
