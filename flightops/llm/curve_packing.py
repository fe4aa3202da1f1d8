"""Packing of documents into training sequences along a space-filling curve.

Each document gets a point in a few dimensions: its hashed words, projected at
random. Documents are sorted by where their points lie on a Hilbert curve, so
that neighbours in a sequence are alike. Each task then reads a stretch of the
curve as one stream of tokens and cuts it into full sequences.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cache, cached_property
from math import erf, sqrt

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from flightops.session import Scratch
from flightops.llm.words import texts, utf8, word_hashes

#: Dimensions of the points, bits of each coordinate, and rows of the projection as a power of two.
DIMS, BITS, ROWS = 4, 15, 16
#: Bytes of text handled at a time. Hashing takes about thirty times as much memory.
CHUNK = 1 << 19
#: How texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Names that the vocabulary has besides its ranks.
SPECIAL = {"<|endoftext|>": 50_256}
#: Matching the pattern fails on about a million white-space characters in a row, so runs from half of that on are cut out first.
LONG = 500_000
LONG_RUN = re.compile(rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{LONG},}}")


@cache
def _projection() -> np.ndarray:
    return np.random.default_rng(3).standard_normal((1 << ROWS, DIMS)).astype(np.float32)


@cache
def _quantiles() -> np.ndarray:
    """Where a standard normal value falls among equally likely cells."""
    at = np.linspace(-4, 4, 1 << BITS)
    return np.array([(1 + erf(x / sqrt(2))) / 2 for x in at])


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of whole-numbered points below two to the power of ``bits``.

    Works down from the highest bit of all points at once. At each level it undoes
    the reflection and exchange of axes of the sub-cube that a point lies in. The bits that
    remain, as a Gray code, give the position.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(dims):
            high = (x[axis] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    key = np.zeros(points.shape[0], np.int64)
    parity = np.zeros_like(key)
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            parity ^= (x[axis] >> level) & 1
            key = (key << 1) | parity
    return key


def curve_keys(column: pa.Array) -> np.ndarray:
    """The place of each text on the curve. Texts without words lie at its start."""
    out = np.zeros(len(column), np.int64)
    for a, b in texts(column, CHUNK):
        words, counts = word_hashes(*utf8(column.slice(a, b - a)))
        sums = np.zeros((len(words) + 1, DIMS))
        np.cumsum(_projection()[words >> np.uint64(64 - ROWS)], axis=0, out=sums[1:])
        sizes = np.diff(counts)
        point = (sums[counts[1:]] - sums[counts[:-1]]) / np.sqrt(np.maximum(sizes, 1))[:, None]
        # Common words shift all long texts alike; the scale by size keeps them on one footing.
        cells = np.interp(point / 4, np.linspace(-4, 4, 1 << BITS), _quantiles()) * ((1 << BITS) - 1)
        out[a:b] = np.where(sizes > 0, hilbert_keys(cells.astype(np.int64)), 0)
    return out


class ByteLevel(tiktoken.Encoding):
    """Byte pairs merged by rank, for texts with white space of any length.

    The names in ``special`` are one token each where a text holds them.
    """

    def __init__(self, ranks: dict[bytes, int], special: Mapping[str, int]):
        super().__init__("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))
        self.ranks = ranks

    @cached_property
    def spaces(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("white-space", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_RUN.finditer(text) if len(text) >= LONG else ():
            # As in the pattern, the last character of a run goes with the word that follows.
            stop = run.end() - (run.end() < len(text))
            parts += [self._plain(text[at : run.start()]), self.spaces.encode_to_numpy(text[run.start() : stop])]
            at = stop
        return np.concatenate([*parts, self._plain(text[at:])])

    def _plain(self, text: str) -> np.ndarray:
        return self.encode_to_numpy(text, allowed_special="all", disallowed_special=())


def tokenizer(path: str, special: Mapping[str, int] = {}) -> ByteLevel:
    """The byte-level vocabulary in a file of ranks. Names of special tokens in a text are ordinary text unless they are given."""
    return _tokenizer(path, tuple(sorted(special.items())))


@cache
def _tokenizer(path: str, special: tuple[tuple[str, int], ...]) -> ByteLevel:
    """One tokenizer for all tasks of a process."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ByteLevel(ranks, dict(special))


PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


class Sequences:
    """Cuts a stream of documents into pieces that fill sequences of ``size`` tokens."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id, self.open = size, first_id, []
        self.used = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            take = min(len(ids) - at, self.size - self.used)
            self.open.append((doc_id, at, ids[at : at + take], len(ids)))
            self.used, at = self.used + take, at + take
            if self.used == self.size:
                yield from self._close(self.size)

    def end(self) -> Iterator[tuple]:
        """The rest of the stream as sequences of powers of two, largest first, which need no padding."""
        while self.used:
            yield from self._close(1 << (self.used.bit_length() - 1))

    def _close(self, size: int) -> Iterator[tuple]:
        offset, left = 0, []
        for doc_id, start, ids, total in self.open:
            take = min(len(ids), size - offset)
            if take:
                yield doc_id, start, take, ids[:take].astype("<u4").tobytes(), total, self.next_id, offset
            if take < len(ids):
                left.append((doc_id, start + take, ids[take:], total))
            offset += take
        self.open, self.used, self.next_id = left, self.used - size, self.next_id + 1


def packed(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0, special: Mapping[str, int] = SPECIAL) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``size`` tokens.

    Returns a row for each piece of a document: doc_id, start (tokens of the document
    before it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset (its place there). Every token lies in one piece. The last tokens of
    each task form shorter sequences of powers of two. A null text is empty and gives
    ``end_id`` alone. Rows that repeat a doc_id are packed one by one. ``vocabulary``
    is a file of byte-level ranks, which every executor must be able to read, and ``special``
    gives the ids of names that are one token wherever a text holds them.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_keys(batch.column(1)))], ["doc_id", "text", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, out = tokenizer(vocabulary, special), []
        sequences = Sequences(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for a, b in texts(batch.column(1), CHUNK):
                part = batch.slice(a, b - a)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encoding.ids(text.as_py() or "")
                    out += sequences.add(doc_id, np.append(ids, np.uint32(end_id)))
                yield _batch(out)
                out = []
        out += sequences.end()
        if out:
            yield _batch(out)

    # Sorting reads its input twice, to find the ranges and to deal out the rows, so the places are written once.
    placed = Scratch(docs.sparkSession, "curve_packing").keep(
        rows.mapInArrow(place, T.StructType([*rows.schema, T.StructField("place", T.LongType())])), "placed")
    # doc_id breaks ties, so that copies and texts without words spread over tasks.
    return (placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "text")
            .select("doc_id", "text").mapInArrow(pack, PIECES))


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*pieces)) if pieces else [()] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if f.name == "ids" else pa.int64()) for c, f in zip(columns, PIECES)], PIECES.names)
