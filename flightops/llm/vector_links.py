"""Near duplicates among embeddings by randomised binary codes.

Vectors are scaled to length one and rotated at random. The signs of the rotated
vector are its code, and the inner product of the vector with its code is stored as
a correction factor. Dividing the inner product of one vector's code and another
rotated vector by that factor estimates the cosine of the two without bias, and the factor also
bounds how far a linked pair's estimate can lie below its cosine. Pairs whose
estimate is under that bound cannot link; all others are computed again exactly.

The vectors of a label are dealt out in blocks, and a task compares two blocks. It
returns counts and one link a vector, so large groups of copies cost no more output than other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightops.llm.components import block_pairs, components, roots
from flightops.session import Scratch

#: Vectors in a block, and pairs whose exact cosines are computed at a time.
BLOCK, PAIRS = 4096, 1 << 16
CODED = "vec_id long, label string, size int, vector binary, code binary, factor float"


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of rotated unit vectors, and their inner products with those signs at length one."""
    turned = x.astype(np.float32) @ rotation(x.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1], dtype=np.float32)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The usable vectors with codes; those that are null, zero or not finite are left out."""
    for batch in batches:
        by_size: dict[int, list] = {}
        for vec_id, label, v in zip(*(c.to_pylist() for c in batch.columns)):
            if v and None not in v:
                by_size.setdefault(len(v), []).append((vec_id, label, v))
        for size, rows in by_size.items():
            x = np.array([v for *_, v in rows], np.float64)
            # Scaling by the largest component first keeps the squares within range.
            with np.errstate(all="ignore"):
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            good = np.isfinite(x).all(axis=1)
            codes, factors = encode(x[good])
            ids, labels = [r[0] for r, g in zip(rows, good) if g], [r[1] for r, g in zip(rows, good) if g]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array([size] * len(ids), pa.int32()),
                 pa.array([v.tobytes() for v in x[good]], pa.binary()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors, pa.float32())],
                ["vec_id", "label", "size", "vector", "code", "factor"])


def linked_pairs(x: np.ndarray, y: np.ndarray, codes: np.ndarray, factors: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of pairs of unit vectors with a cosine of ``least`` or more; ``codes`` and ``factors`` are those of ``y``."""
    size = x.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size, dtype=np.float32)
    turned = x.astype(np.float32) @ rotation(size)
    # With cosine c, the estimate is c plus a part of at most sqrt(1/f^2 - 1) * sqrt(1 - c^2); the sum is least where c is.
    slack = np.sqrt(np.maximum(1 / factors**2 - 1, 0)) * np.sqrt(max(1 - least * least, 0)) + 1e-4
    bound = (least - slack) * factors
    for at in range(0, len(x), 512):
        i, j = np.nonzero(turned[at : at + 512] @ signs.T >= bound)
        for k in range(0, len(i), PAIRS):
            a, b = i[k : k + PAIRS] + at, j[k : k + PAIRS]
            near = np.einsum("ij,ij->i", x[a], y[b]) >= least
            yield a[near], b[near]


def compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within one block, or between the two blocks that ``rows`` holds: for each linked vector their number and the smallest vector it leads to."""
    size = int(rows["size"].iloc[0])
    rows = rows.sort_values("vec_id", kind="stable", ignore_index=True)
    ids = rows["vec_id"].to_numpy()
    x = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(-1, size)
    codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
    factors = rows["factor"].to_numpy(np.float32)
    left = np.flatnonzero(rows["mine"] == rows["first"])
    right = left if rows["first"].iloc[0] == rows["second"].iloc[0] else np.flatnonzero(rows["mine"] == rows["second"])
    links, pairs = np.zeros(len(rows), np.int64), []
    for a, b in linked_pairs(x[left], x[right], codes[right], factors[right], least):
        a, b = left[a], right[b]
        if right is left:
            a, b = a[a < b], b[a < b]
        links += np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
        pairs.append((a.astype(np.int32), b.astype(np.int32)))
    root = roots(len(rows), pairs)
    has = links > 0
    return pd.DataFrame({"vec_id": ids[has], "n": links[has], "root": ids[root[has]]})


def near_vectors(vectors: DataFrame, least: float = 0.93, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine, in double precision, is
    ``least`` or more. Null labels link with nothing, nor do vectors that are null,
    empty, zero or hold null or non-finite components, or vectors of different lengths. component_id is
    the smallest vec_id that links reach. Rows that repeat a vec_id are one vector if they are equal
    and otherwise count as several under one id.
    """
    scratch = Scratch(vectors.sparkSession, "vector_links")
    usable = vectors.filter("vec_id is not null and label is not null and embedding is not null")
    coded = scratch.keep(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
                         .distinct().mapInArrow(_coded, CODED), "coded")
    met = block_pairs(coded, ["label", "size"], "vec_id", block)
    found = scratch.keep(met.groupBy("label", "size", "first", "second").applyInPandas(lambda rows: compare(rows, least), "vec_id long, n long, root long"), "found")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
