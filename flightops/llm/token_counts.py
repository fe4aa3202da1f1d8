"""How many tokens texts have in a byte-pair vocabulary, without encoding them.

A text is split into words, and a word begins as one symbol for each byte. The
adjacent pair of lowest rank is merged again and again until no pair has a rank.
A heap gives the next pair and a linked list its neighbours, so that a word of
any length takes little more than linear time. Each merge leaves one symbol less.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import methodcaller

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

#: How byte-level vocabularies split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose counts a task remembers at a time, and the longest of them.
REMEMBERED, LONGEST = 1 << 19, 64


def _characters() -> list[str]:
    """The character that stands for each byte in a vocabulary: printable ones for themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokens(dict):
    """The tokens of each word. Common words are counted once and remembered.

    ``pairs`` are the mergeable pairs by rank. Inside, symbols are numbers: bytes, and then what merges make.
    """

    def __init__(self, pairs: list[list[str]]):
        super().__init__()
        number = {c: b for b, c in enumerate(_characters())}
        self.made = [number.setdefault(a + b, len(number)) for a, b in pairs]
        self.width = len(number)
        self.ranks = {number[a] * self.width + number[b]: rank for rank, (a, b) in enumerate(pairs)}

    def merges(self, symbols: list[int]) -> int:
        """How many pairs of ``symbols`` are merged, always the one of lowest rank and of equal ones the first."""
        rank_of, width, end, done = self.ranks.get, self.width, len(symbols), 0
        before, after = [*range(-1, end - 1)], [*range(1, end + 1)]
        # An entry is the rank of a pair and, in the low bits, its place.
        waiting = [(rank << 40) + i for i, (a, b) in enumerate(pairwise(symbols)) if (rank := rank_of(a * width + b)) is not None]
        heapify(waiting)
        while waiting:
            entry = heappop(waiting)
            rank, i = entry >> 40, entry & (1 << 40) - 1
            j = after[i]
            # Earlier merges may have changed or swallowed the pair that was put here.
            if j == end or rank_of(symbols[i] * width + symbols[j]) != rank:
                continue
            made = symbols[i] = self.made[rank]
            symbols[j] = -1
            done += 1
            h, k = before[i], after[j]
            after[i] = k
            if k < end:
                before[k] = i
                if (rank := rank_of(made * width + symbols[k])) is not None:
                    heappush(waiting, (rank << 40) + i)
            if h >= 0 and (rank := rank_of(symbols[h] * width + made)) is not None:
                heappush(waiting, (rank << 40) + h)
        return done

    def __missing__(self, word: str) -> int:
        symbols = [*word.encode()]
        size = len(symbols)
        size -= self.merges(symbols)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = size
        return size


class Counter:
    """Counts the tokens of texts in the byte-level vocabulary of a tokenizer file.

    Names of added tokens in a text are one token each, as the file declares them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        split = stored["pre_tokenizer"]
        if stored["model"]["type"] != "BPE" or stored["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} holds no plain byte-level vocabulary")
        self.words = WordTokens(stored["model"]["merges"])
        names = sorted((t["content"] for t in stored["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names)) or r"(?!)")

    def __call__(self, text: str) -> int:
        total, at = 0, 0
        for name in self.added.finditer(text):
            total += 1 + self._plain(text[at : name.start()])
            at = name.end()
        return total + self._plain(text[at:] if at else text)

    def _plain(self, text: str) -> int:
        return sum(map(self.words.__getitem__, map(methodcaller("group"), WORD.finditer(text))))


@cache
def counter(path: str) -> Counter:
    """One counter for all tasks of a process, so that common words stay known."""
    return Counter(path)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    A null text counts as empty, with no bytes and no tokens. Rows that repeat are counted
    one by one, and other columns are not read. ``vocabulary`` is a tokenizer file in JSON
    that every executor must be able to read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(vocabulary)
        for batch in batches:
            sizes = [tokens(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
