"""Quality of documents by supervised subword embeddings.

Words and character n-grams are hashed to rows of an embedding table. A
document is the mean of its rows and a softmax layer turns it into the
probability of good quality. Both are trained together by stochastic gradient
descent. Since the layer is linear in the mean, each table row comes down to
one number once training is over, and scoring adds up one number a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from flightops.llm.words import BASE, EXACT, mix, texts, utf8, word_hashes

#: Table rows as a power of two, lengths of the character n-grams in bytes.
BITS, GRAMS = 18, (3, 4)
SLICE = 1 << 20
#: The row for a word that repeats the one before it.
REPEATED = 0


def _rows(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind)) * np.uint64(BASE)) >> np.uint64(64 - BITS)


def features(data: np.ndarray, words: np.ndarray) -> Iterator[np.ndarray]:
    """Table rows of one text, with repeats, from its bytes and word hashes."""
    if len(words):
        yield _rows(words, 1)
        yield np.full(int((words[1:] == words[:-1]).sum()), REPEATED, np.uint64)
    for at in range(0, len(data), SLICE):
        part = EXACT[data[at : at + SLICE + GRAMS[-1] - 1]]
        gram = part
        for n in range(2, GRAMS[-1] + 1):
            gram = gram[:-1] * np.uint64(BASE) + part[n - 1 :]
            if n in GRAMS and len(gram):
                yield _rows(gram[:SLICE], n)


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what each table row adds to the log odds of good quality; ``bias``: those of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.empty(len(column))
        for a, b in texts(column):
            data, ends = utf8(column.slice(a, b - a))
            words, counts = word_hashes(data, ends, fold=False)
            for i in range(b - a):
                total, n = 0.0, 0
                for rows in features(data[ends[i] : ends[i + 1]], words[counts[i] : counts[i + 1]]):
                    total, n = total + float(self.weights[rows].sum(dtype=np.float64)), n + len(rows)
                out[a + i] = total / max(n, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def fit(pairs: list[tuple[str | None, int]], dims: int = 16, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Train on (text, label) pairs by gradient descent, one text a step.

    Without both labels the model gives every text the smoothed share of label 1.
    """
    labels = np.array([y for _, y in pairs], int)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.array([0.0, np.log(share / (1 - share))])
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), float(bias[1]))
    data, ends = utf8(pa.array([t for t, _ in pairs], pa.large_string()))
    words, counts = word_hashes(data, ends, fold=False)
    docs = []
    for i in range(len(pairs)):
        rows = [*features(data[ends[i] : ends[i + 1]], words[counts[i] : counts[i + 1]])]
        rows, n = np.unique(np.concatenate(rows) if rows else np.zeros(0, np.uint64), return_counts=True)
        docs.append((rows.astype(np.int32), (n / max(n.sum(), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / dims, 1 / dims, (1 << BITS, dims)).astype(np.float32)
    layer = np.zeros((2, dims), np.float32)
    steps, step = epochs * len(docs), 0
    for _ in range(epochs):
        for i in random.permutation(len(docs)):
            rows, share = docs[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ table[rows]
            odds = layer @ mean + bias
            p = np.exp(odds - odds.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            back = (error @ layer).astype(np.float32)
            layer -= (now * np.outer(error, mean)).astype(np.float32)
            bias -= 0.1 * now * error
            # A row that makes up a small share of a text still has to move: steps are scaled to the text's rows.
            table[rows] -= np.outer(share * (now * len(rows) ** 0.5), back)
    return QualityModel(table @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 1 << 16) -> QualityModel:
    """Fit a model to the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    The model is fitted on the driver to a bounded sample: the ``sample`` labelled
    ids that come first by hash, without texts of over ``longest`` characters.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    # At most ``sample`` rows of two numbers are broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .filter(F.coalesce(F.length("text"), F.lit(0)) <= longest)
            .select("doc_id", "text", "label").limit(2 * sample).collect())
    return fit([(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["label"], r["text"] or ""))])


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row, from its whole text. A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["doc_id", "score"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(score, T.StructType([kept.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns as they were."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at)) >= least))

    return docs.mapInArrow(keep, docs.schema)
