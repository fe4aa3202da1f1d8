"""Ranked search for the documents that best match each of many texts.

The score of a document is an inner product: a weight for each term of the query times
how strongly the document holds the term. Documents are vectors over the terms that any
query has. Each task gathers them in balls: a tree splits a run of documents in halves
of different vocabulary, and each node knows the centre, the radius and the greatest value
of each term. They bound what any document in the ball can score, so balls are opened from
the most promising on until none can hold a better document than those found. Documents in
opened leaves are scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from flightops.llm.words import texts, utf8, word_hashes
from flightops.session import Scratch

#: Stands for a null doc_id in arrays, so that it comes last.
NO_ID = (1 << 63) - 1
#: Bytes that part terms: all ASCII characters but letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Terms of queries that are searched for in one reading of the documents.
QUERY_TERMS = 1 << 17
#: Entries of the vectors in a tree, documents in a leaf, and rounds to split a node.
ENTRIES, LEAF, ROUNDS = 1 << 21, 128, 5


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, and the number of terms before each text (and in all)."""
    return word_hashes(*utf8(column), between=BETWEEN)


class Vectors:
    """Sparse vectors of documents: entries (row, column, value) in the order of rows."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.ids, self.starts, self.columns, self.values = ids, starts, columns, values
        self.rows = np.repeat(np.arange(len(ids)), np.diff(starts))

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(self.ids[rows], starts, self.columns[at], self.values[at])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Inner products. Sums of whole numbers below two to the power of 53 are exact."""
        return np.bincount(self.rows, self.values * weights[self.columns], len(self.ids))

    def halves(self, width: int) -> tuple[Vectors, Vectors]:
        """Two halves that hold different terms, from a few rounds of moving vectors to the half they are more like."""
        size = len(self.ids)
        lengths = np.sqrt(np.bincount(self.rows, self.values**2, size))
        alike = Vectors(self.ids, self.starts, self.columns, self.values / lengths[self.rows])
        toward = np.bincount(alike.columns, alike.values, width)
        for _ in range(ROUNDS):
            second = np.zeros(size, bool)
            second[alike.times(toward).argsort(kind="stable")[size // 2 :]] = True
            toward = np.bincount(alike.columns, np.where(second[alike.rows], alike.values, -alike.values), width)
        return self.take(np.flatnonzero(~second)), self.take(np.flatnonzero(second))


class Ball:
    """A node of the tree. All its vectors lie within ``radius`` of ``centre``, and none exceeds ``top`` in any term."""

    def __init__(self, vectors: Vectors, width: int):
        size = len(vectors.ids)
        centre, top = np.bincount(vectors.columns, vectors.values, width) / size, np.zeros(width)
        np.maximum.at(top, vectors.columns, vectors.values)
        squares, length = np.bincount(vectors.rows, vectors.values**2, size), centre @ centre
        apart = squares - 2 * vectors.times(centre) + length
        # Rounding errors are far below this share of what was summed, so the ball is never too small.
        self.radius = float(np.sqrt(np.max(np.maximum(apart, 0) + 1e-9 * (squares + length))))
        self.terms = np.flatnonzero(top)
        self.centre, self.top = centre[self.terms], top[self.terms]
        self.vectors, self.halves = (vectors, ()) if size <= LEAF else (None, tuple(Ball(half, width) for half in vectors.halves(width)))

    def most(self, columns: np.ndarray, weights: np.ndarray) -> float:
        """No vector of the ball has a greater inner product with a query, whatever was rounded."""
        at = np.minimum(np.searchsorted(self.terms, columns), len(self.terms) - 1)
        weights = weights * (self.terms[at] == columns)
        near = self.centre[at] @ weights + np.sqrt(weights @ weights) * self.radius
        return min(near, self.top[at] @ weights) * (1 + 1e-9) + 1


class Best:
    """The ``most`` best documents for one query so far, equal scores by ascending id and null ids last."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good].astype(np.int64)]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.most:
                self.least = int(self.scores[-1])


def search(tree: Ball, columns: np.ndarray, weights: np.ndarray, width: int, best: Best) -> int:
    """Add what a tree holds to the best documents of a query; returns how many leaves were opened."""
    dense, opened, count = np.zeros(width), 0, 0
    dense[columns] = weights
    waiting = [(-tree.most(columns, weights), 0, tree)]
    while waiting and -waiting[0][0] >= best.least:
        ball = heappop(waiting)[2]
        if ball.halves:
            for half in ball.halves:
                count += 1
                heappush(waiting, (-half.most(columns, weights), count, half))
        else:
            best.add(ball.vectors.times(dense), ball.vectors.ids)
            opened += 1
    return opened


def _strengths(counts: np.ndarray, sizes: list[int], texts: int, terms: int) -> np.ndarray:
    """How strongly documents of ``sizes`` terms hold terms that occur in them ``counts`` times.

    ``texts`` documents have ``terms`` terms in all. A term counts less in documents longer than the mean.
    """
    # Plain integers, as these products outgrow 64 bits on very large corpora.
    norm = np.array([50 + 50 * n * texts // terms for n in sizes], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, before = term_hashes(batch.column(1))
        rows = np.repeat(np.arange(len(batch)), np.diff(before))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(hashes.view(np.int64))], ["item_id", "term"])


def _trees(batches: Iterator[pa.RecordBatch], size: int, width: int, texts: int, terms: int) -> Iterator[Ball]:
    """Trees over about ``size`` documents of a task each, in turn."""
    held, rows, entries, step = [], 0, 0, min(size, 1024)

    def tree() -> Ball:
        column = lambda name: pa.chunked_array([b.column(name) for b in held]).combine_chunks()
        columns, counts = column("terms"), column("counts")
        starts = np.concatenate([[0], np.cumsum(columns.value_lengths().to_numpy(zero_copy_only=False))])
        sizes = [n for n, k in zip(column("n").to_pylist(), np.diff(starts)) for _ in range(k)]
        values = _strengths(counts.flatten().to_numpy().astype(np.int64), sizes, texts, terms)
        return Ball(Vectors(column("doc_id").fill_null(NO_ID).to_numpy(), starts, columns.flatten().to_numpy(), values.astype(float)), width)

    for batch in batches:
        for at in range(0, len(batch), step):
            held.append(batch.slice(at, step))
            rows, entries = rows + len(held[-1]), entries + len(held[-1].column("terms").flatten())
            if rows >= size or entries >= ENTRIES:
                yield tree()
                held, rows, entries = [], 0, 0
    if held:
        yield tree()


def _found(docs: DataFrame, terms: pa.Table, most: int, tree_size: int, scratch: Scratch, name: str) -> DataFrame:
    """(item_id, doc_id, score) of candidates for the queries in ``terms`` (item_id, term), at least the ``most`` best of each."""
    context = docs.sparkSession.sparkContext
    known, column = np.unique(terms["term"].to_numpy().view(np.uint64), return_inverse=True)
    vocabulary = context.broadcast(known)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for a, b in texts(batch.column(1)):
                hashes, before = term_hashes(batch.column(1).slice(a, b - a))
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                held = np.flatnonzero(known[at] == hashes)
                row = np.searchsorted(before, held, "right") - 1
                keys, counts = np.unique(row * len(known) + at[held], return_counts=True)
                starts = pa.array(np.searchsorted(keys, np.arange(b - a + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in (keys % len(known), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(before)), *lists], ["doc_id", "n", "terms", "counts"])

    vectors = scratch.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n long, terms array<int>, counts array<int>"), f"vectors-{name}")
    sizes = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(len(known), np.int64)
    # One row at most for each term of the queries.
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    holders[holding["term"].to_numpy()] = holding["n"].to_numpy()
    weights = np.array([floor(1000 * log((2 * sizes[0] + 2) / (2 * n + 1))) for n in holders.tolist()], float)
    of = {}
    for item, c in zip(terms["item_id"].to_pylist(), column.tolist()):
        of.setdefault(item, []).append(c)
    queries = context.broadcast({item: np.array(columns) for item, columns in of.items()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: Best(most) for item in queries.value}
        for tree in _trees(batches, tree_size, len(weights), *sizes):
            for item, columns in queries.value.items():
                search(tree, columns, weights[columns], len(weights), best[item])
        for item, b in best.items():
            ids = pa.array(b.ids, mask=b.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), ids, pa.array(b.scores)], ["item_id", "doc_id", "score"])

    found = scratch.keep(vectors.filter(F.size("terms") > 0).mapInArrow(find, "item_id long, doc_id long, score long"), f"found-{name}")
    scratch.drop(f"vectors-{name}")
    return found


def best_matches(docs: DataFrame, items: DataFrame, most: int = 50, tree_size: int = 1 << 14) -> DataFrame:
    """The ``most`` highest-scoring documents for each item: (item_id, rank, doc_id, score).

    Terms are runs of letters, digits and all characters outside ASCII, with A-Z lower-cased. Only
    scores above 0 count. Equal scores are ranked by ascending doc_id, null last, and rows that repeat
    are ranked one by one. Null and empty texts match nothing. Texts that share an item_id are one item,
    and so are those without one. Other columns aren't read. Items of any number are taken in blocks
    of about ``QUERY_TERMS`` terms, for each of which the documents are read once. ``tree_size`` bounds the
    documents of a tree.
    """
    scratch = Scratch(docs.sparkSession, "ball_search")
    terms = scratch.keep(items.select(F.col("item_id").cast("long"), "text").mapInArrow(_query_terms, "item_id long, term long").distinct(), "terms")
    blocks = -(-terms.count() // QUERY_TERMS)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(blocks):
        part = terms.filter(block == i).toArrow()
        if len(part):
            found = found.union(_found(docs, part, most, tree_size, scratch, str(i)))
    # Each task has found some for each item. They are thinned out in parts first.
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")
