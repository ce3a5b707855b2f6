"""Near-duplicate embedding vectors by quantised tile products.

Vectors of one label are dealt over tiles of bounded size, stored as eight-bit
codes beside the originals.  Every pair of tiles is multiplied in code form.
The length of each vector's rounding error bounds how far a product of codes
can be from the true cosine, so only pairs that may reach the threshold are
computed again in double precision; none can be missed.

A pair of tiles returns one row per linked vector (its number of links and
the smallest vector of its group), never the links themselves, so a group of
thousands of near copies costs rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.components import connected_components
from skillscope.operators.materialize import materialize

TILE_ROWS = 512
EXACT_AT_ONCE = 1 << 16


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, step and error length of the directions of ``vectors`` (float64 rows, none zero)."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * step[:, None], axis=1) * (1 + 1e-9) + 1e-12
    return codes, step, error


def possible_pairs(a: tuple, b: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs whose cosine may reach the threshold, judged by codes and error bounds."""
    # Whole-number sums below 2**24 are exact in single precision.
    kind = np.float32 if a[0].shape[1] * 127 ** 2 < 1 << 24 else np.float64
    near = (a[0].astype(kind) @ b[0].astype(kind).T) * a[1][:, None] * b[1][None, :]
    near += a[2][:, None] * (1 + b[2][None, :]) + b[2][None, :]
    return np.nonzero(near >= threshold - 1e-6)


def groups_of(links: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix: the smallest row number of each row's group."""
    group = np.full(len(links), -1)
    for i in np.flatnonzero(links.any(axis=1)):
        if group[i] < 0:
            front = np.zeros(len(links), bool)
            front[i] = True
            while front.any():
                group[front] = i
                front = links[front].any(axis=0) & (group < 0)
    return group


def _tile(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    order = np.argsort(rows["id"].to_numpy())
    codes, step, error = quantise(vectors[order].astype(np.float64))
    packed = [x.tobytes() for x in (rows["id"].to_numpy(np.int64)[order], rows["copies"].to_numpy(np.int64)[order],
                                    vectors[order], codes, step, error)]
    return pd.DataFrame({"bin": [rows["bin"].iloc[0]], "tile": [rows["tile"].iloc[0]],
                         **{k: [v] for k, v in zip(("ids", "copies", "vectors", "codes", "steps", "errors"), packed, strict=True)}})


PACKED = "ids binary, copies binary, vectors binary, codes binary, steps binary, errors binary"


def _multiplier(threshold: float):
    def unpack(row: dict) -> tuple:
        ids = np.frombuffer(row["ids"], np.int64)
        shaped = lambda name, kind: np.frombuffer(row[name], kind).reshape(len(ids), -1)
        return (ids, np.frombuffer(row["copies"], np.int64), shaped("vectors", np.float32).astype(np.float64),
                (shaped("codes", np.int8), np.frombuffer(row["steps"]), np.frombuffer(row["errors"])))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (unpack(batch.column(k)[i].as_py()) for k in (0, 1))
                same = left[0][0] == right[0][0]
                x, y = possible_pairs(left[3], right[3], threshold)
                if same:
                    x, y = x[x < y], y[x < y]
                linked = np.zeros(len(x), bool)
                norms = [np.linalg.norm(v[2], axis=1) for v in (left, right)]
                for k in range(0, len(x), EXACT_AT_ONCE):
                    p, q = x[k:k + EXACT_AT_ONCE], y[k:k + EXACT_AT_ONCE]
                    dots = np.einsum("ij,ij->i", left[2][p], right[2][q])
                    linked[k:k + EXACT_AT_ONCE] = dots / (norms[0][p] * norms[1][q]) >= threshold
                x, y = x[linked], y[linked]
                if not len(x):
                    continue
                ids = left[0] if same else np.concatenate([left[0], right[0]])
                copies = left[1] if same else np.concatenate([left[1], right[1]])
                y = y if same else y + len(left[0])
                used, place = np.unique(np.concatenate([x, y]), return_inverse=True)
                used = used[np.argsort(ids[used])]
                back = np.empty(len(ids), np.int64)
                back[used] = np.arange(len(used))
                x, y = back[x], back[y]
                links = np.zeros((len(used), len(used)), bool)
                links[x, y] = links[y, x] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[used]), pa.array(links @ copies[used]), pa.array(ids[used][groups_of(links)])],
                    ["id", "links", "least"])
    return multiply


def near_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    One row per vector: id_col, n_links (other vectors linked directly),
    component_id (smallest id reachable by links) and kept (whether that is
    its own id).  Vectors that are null, empty, zero or hold null or
    non-finite components, and vectors without a label, link with nothing.
    Only vectors of equal length are compared.  Ids must be unique and not
    null.  The work within a label grows with the square of its distinct
    vectors, divided by the tile size.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))))
    keyed = rows.filter(F.coalesce(usable, F.lit(False))).select(
        "id", "vector", F.xxhash64("label", F.size("vector")).alias("bin"),
        F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b"))
    keyed = materialize(keyed, "vectors")
    classes = materialize(keyed.groupBy("a", "b").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bin").alias("bin")), "classes")
    tiles = materialize(classes.groupBy("bin").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles")), "tiles")
    dealt = (classes.join(keyed.select("id", "vector"), "id").join(tiles, "bin")
             .select("bin", F.pmod(F.xxhash64("id"), "tiles").alias("tile"), "id", "copies", "vector"))
    packed = materialize(dealt.groupBy("bin", "tile").applyInPandas(_tile, f"bin long, tile long, {PACKED}"), "tiles")
    whole = F.struct("ids", "copies", "vectors", "codes", "steps", "errors")
    # Each tile meets about half of the others: the next ones, counted round in a circle.
    pairs = (packed.select("bin", "tile").join(tiles, "bin")
             .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.expr("cast(tiles div 2 as int)"))))
             .filter("not (ahead > 0 and 2 * ahead = tiles and tile >= ahead)")
             .select("bin", "tile", F.expr("(tile + ahead) % tiles").alias("other")))
    found = materialize(
        pairs.join(packed.select("bin", "tile", whole.alias("left")), ["bin", "tile"])
        .join(packed.select("bin", F.col("tile").alias("other"), whole.alias("right")), ["bin", "other"])
        .select("left", "right").mapInArrow(_multiplier(threshold), "id long, links long, least long"), "found")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.join(counts, "id", "left").join(groups, "id", "left")
               .select("a", "b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    linked = keyed.select("id", "a", "b").join(classes, ["a", "b"]).select("id", "n_links", "component_id")
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
