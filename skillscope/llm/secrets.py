"""Secrets in texts, told apart by who holds them.

Patterns find candidates in every text.  A value that many owners hold is a
copied example; one that a single owner holds, in few repositories, looks
live.  Named patterns (assignments, access keys, long hex strings) always
count.  Opaque mixed strings are too common to report alone, so they count
only when their value belongs to one owner.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.materialize import materialize

KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
MOST_OWNERS = 1
MOST_REPOSITORIES = 20


def _looks_random(value: str) -> bool:
    """At least three character classes and 3.5 bits of entropy a character."""
    kinds = any(map(str.isdigit, value)) + any(map(str.isupper, value)) + any(map(str.islower, value))
    return kinds == 3 and -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= 3.5


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of every candidate, by start, then kind.

    Matches of one kind do not overlap; an opaque string is left out where it
    overlaps a named one.  Offsets count code points.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    named = list(found)
    found += [(m.start(), 3, m.end(), m[0]) for m in OPAQUE.finditer(text)
              if _looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, _, e, _ in named)]
    return sorted(found)


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64()), ("check", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, texts = [], []
        for text in batch.column(2):
            spans.append([{"start": s, "kind": k, "end": e,
                           "value": xxhash.xxh3_64_intdigest(v.encode(errors="replace")) - (1 << 63),
                           "check": xxhash.xxh3_64_intdigest(v.encode(errors="replace"), 1) - (1 << 63)}
                          for s, k, e, v in find_candidates(text.as_py() or "")])
            texts.append(xxhash.xxh3_64_intdigest(text.as_py().encode(errors="replace")) - (1 << 63) if spans[-1] else 0)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.int64()), pa.array(spans, pa.list_(SPAN))],
                                         ["id", "owner", "text", "spans"])


def scan_secrets(docs: DataFrame, owner_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                 most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Find secrets: one row (id_col, spans) per document.

    Each document counts as a repository and ``owner_col`` names who holds it;
    a null owner counts as one owner.  Equal texts are one repository of one
    owner, so a copied document keeps its live secrets.  ``spans`` is an array of
    (start, kind, end, owners, repositories, live), by start, then kind:
    every named match, and opaque strings that look live.  ``live`` is true
    for a value with at most ``most_owners`` owners and
    ``most_repositories`` repositories.  Null and empty texts have no
    spans.  Ids must be unique.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                       F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    found = materialize(rows.mapInArrow(_scan, f"id {kind}, owner string, text long, spans array<struct<start:long,kind:int,end:long,value:long,check:long>>"), "candidates")
    spans = found.filter(F.size("spans") > 0).select("id", "owner", "text", F.explode("spans").alias("s")).select("id", "owner", "text", "s.*")
    # Two steps, each pre-aggregated, count owners and repositories without gathering a value's rows.
    held = materialize(
        spans.groupBy("value", "check", "text").agg(F.min("owner").alias("owner"))
        .groupBy("value", "check", "owner").agg(F.count("*").alias("n"))
        .groupBy("value", "check").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")), "held")
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = (spans.join(held, ["value", "check"]).withColumn("live", live)
              .filter((F.col("kind") < KINDS.index("opaque")) | F.col("live"))
              .groupBy("id").agg(F.sort_array(F.collect_list(
                  F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("spans")))
    return (found.select("id").join(judged, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans")))
