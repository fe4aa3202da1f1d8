"""Near duplicates by a similarity join on word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of 0.8 or more. Sets are put in one order, rare shingles before frequent ones.
Two sets that link then share a shingle near their beginning:

* among the rare ones in the first fifth, each of which is indexed on its own, or
* if a fifth is more than the rare ones of both, the prefix is extended into the
  frequent shingles, where two that follow each other in both sets are indexed as
  one key. At most a fifth of the union differs, so some such pair lies in about
  the first half of a set.

Sets that share a key are candidates. Most of those that don't link differ in more parity
bits than sets that link can. The others are verified on whole texts.
Keys of a few sets give pairs to verify. Keys of many sets come from large families
of near copies, whose members share many keys. There, all sets that share keys with
one set are compared in blocks instead, and a block returns one link a set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightops.llm.components import block_pairs, components, roots
from flightops.llm.exact_index import without_marked
from flightops.llm.words import BASE, mix, texts, utf8, word_hashes
from flightops.session import Scratch

WORDS = 5
#: Shingles that a task counts at a time, frequent shingles sent to all tasks, and the fewest sets that make one frequent.
WINDOW, MOST_FREQUENT, FREQUENT = 1 << 21, 1 << 20, 8
#: The most sets of a key that are verified pair by pair, and the sets in a block of a family.
FEW, BLOCK = 8, 1024


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    out = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for i in range(size):
        out *= np.uint64(BASE)
        out += words[i : i + len(out)]
    return mix(out)


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in ascending order of their hashes."""
    for a, b in texts(column):
        words, counts = word_hashes(*utf8(column.slice(a, b - a)))
        # Runs across the end of a text are hashed too, but belong to none.
        runs = shingle_hashes(words, WORDS)
        for first, last in zip(counts[:-1].tolist(), counts[1:].tolist()):
            if last - first >= WORDS:
                yield distinct(runs[first : last - WORDS + 1])
            else:
                yield shingle_hashes(words[first:last], last - first) if last > first else np.zeros(0, np.uint64)


def set_id(x: np.ndarray) -> int:
    """A 64-bit hash of a set; at a billion distinct sets two of them collide with a chance of about 3 %."""
    return int(np.bitwise_xor.reduce(mix(np.append(x + np.uint64(BASE), np.uint64(len(x)))))) - (1 << 63)


def parity(x: np.ndarray) -> bytes:
    """A bit for each of as many parts of a set's hashes as it has shingles, or more: whether their number is odd.

    There are 64 or a greater power of two of them, so that those of a larger set can be folded onto those of a smaller one.
    """
    bits = max(64, 1 << (len(x) - 1).bit_length())
    odd = np.bincount((x & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Rows of parity bits, in 64-bit words, as they would be with only so many ``words``."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, words), axis=1)


def may_link(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with these parity bits can link; ``sizes`` are the sums of their sizes.

    Each shingle that only one of two sets has flips one bit at most. Sets that link differ in at most a
    ninth of their summed sizes, so none of them is ruled out.
    """
    return 9 * np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64) <= sizes


def linked(x: np.ndarray, y: np.ndarray) -> bool:
    n = len(x) + len(y)
    if min(len(x), len(y)) * 100 < max(len(x), len(y)) * 80:
        return False
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 80 * (n - shared)


def index_keys(x: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys under which a set is indexed; sets that link, and are not equal, share at least one."""
    first = len(x) // 5 + 1
    # Most sets have enough rare shingles near their beginning.
    for part in (x[: 2 * first], x):
        often = np.zeros(len(part), bool)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, part), len(frequent) - 1)
            often = frequent[at] == part
        rare = part[~often]
        if len(rare) >= first:
            return rare[:first]
    # The sets differ in at most n/4 shingles, of which the rare ones of this set are some.
    pairs = 2 * (len(x) // 4 - len(rare)) + 1
    often = x[often][: pairs + 1]
    return np.concatenate([rare, mix(often[:-1] * np.uint64(BASE) + mix(often[1:]))])


def with_partners(rows: pd.DataFrame) -> pd.DataFrame:
    """Those sets of a block of a family that may link with another one there, by their parity bits."""
    words, size = rows["bits"].str.len().to_numpy() // 8, rows["size"].to_numpy()
    found = np.zeros(len(rows), bool)
    of = {n: np.flatnonzero(words == n) for n in np.unique(words).tolist()}
    bits = {n: np.frombuffer(b"".join(rows["bits"].iloc[at]), np.uint64).reshape(-1, n) for n, at in of.items()}
    for n, left in of.items():
        # Sets that link differ by a fourth in size at most, so one has at most twice the bits of the other.
        for m in {n, 2 * n} & of.keys():
            right, others = of[m], folded(bits[m], n)
            step = max(1, (1 << 18) // (len(right) * n))
            for at in range(0, len(left), step):
                some = left[at : at + step]
                near = may_link(bits[n][at : at + step, None], others, size[some][:, None] + size[right])
                near &= some[:, None] != right
                found[some[near.any(axis=1)]] = found[right[near.any(axis=0)]] = True
    return rows.loc[found, ["lead", "owner"]]


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one block of a family, or between two: for each linked set the smallest one it leads to."""
    rows = rows.sort_values("owner", ignore_index=True)
    members = [*sets(pa.array(rows["text"], pa.string()))]
    size = np.array([len(x) for x in members])
    row = np.repeat(np.arange(len(members)), size)
    held = np.concatenate(members)
    order = np.argsort(held)
    row, held = row[order], held[order]
    # Shingles of one set alone can't be shared. The others are numbered in order.
    same = held[1:] == held[:-1]
    shared = np.append(same, False) | np.append(False, same)
    column = np.cumsum(shared & ~np.append(False, same))[shared] - 1
    row = row[shared]
    left = np.flatnonzero(rows["mine"] == rows["first"])
    right = np.flatnonzero(rows["mine"] == rows["second"])
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK):
        a, b = np.searchsorted(column, [at, at + BLOCK])
        has = np.zeros((len(members), BLOCK), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        shared += has[left] @ has[right].T
    both = size[left][:, None] + size[right]
    i, j = np.nonzero(100 * shared >= 80 * (both - shared))
    root = roots(len(rows), [(left[i], right[j])])
    moved = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": rows["owner"].to_numpy()[moved], "b": rows["owner"].to_numpy()[root[moved]]})


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


DESCRIBED = ["doc_id", "code", "set_id", "shingle", "n", "bits"]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its set and parity bits, and for shingles that repeat within a window how often they do."""
    held, size = [], 0

    def repeats() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        found, n = found[n > 1], n[n > 1]
        none = pa.nulls(len(found), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, _signed(found), pa.array(n), pa.nulls(len(found), pa.binary())], DESCRIBED)

    for batch in batches:
        ids, sizes, bits = [], [], []
        for x in sets(batch.column(1)):
            ids.append(set_id(x))
            sizes.append(len(x))
            bits.append(parity(x) if len(x) else None)
            held.append(x)
            size += len(x)
            if size >= WINDOW:
                yield repeats()
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(ids, pa.int64()), pa.nulls(len(ids), pa.int64()),
                                          pa.array(sizes, pa.int64()), pa.array(bits, pa.binary())], DESCRIBED)
    if held:
        yield repeats()


def frequent_shingles(counts: DataFrame) -> np.ndarray:
    """The most frequent shingles, sorted: those of ``FREQUENT`` repeats or, if these are too many, of a higher level.

    Which shingles count as frequent steers only the cost of the join. The level is chosen so that
    at most ``MOST_FREQUENT`` of them (8 MB) are sent to the tasks.
    """
    level = F.floor(F.log2("n") * 4).cast("int")
    levels = sorted(counts.filter(F.col("n") >= FREQUENT).groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True)
    least, total = None, 0
    for r in levels:  # at most 4 a doubling
        total += r["n"]
        if total > MOST_FREQUENT:
            break
        least = r["level"]
    if least is None:
        return np.zeros(0, np.uint64)
    found = counts.filter((F.col("n") >= FREQUENT) & (level >= least)).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def grouped(docs: DataFrame) -> DataFrame:
    """(doc, n_shingles, least) for every row of ``docs``.

    ``doc`` is what a row is known by: its doc_id and a hash of its text, which tells apart texts that
    share a doc_id or have none. ``least`` is the smallest ``doc`` that links reach, with those without
    a doc_id last, and null for texts without words.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shingle_join")
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("code"))
    first = scratch.keep(rows.mapInArrow(_describe, "doc_id long, code long, set_id long, shingle long, n long, bits binary"), "sets")
    doc = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "code")
    each = first.filter("shingle is null").select(doc.alias("doc"), "set_id", F.col("n").alias("n_shingles"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(
        first.filter("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))))
    classes = each.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc").alias("doc"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for x in sets(batch.column(1)):
                if len(x):
                    keys.append(index_keys(x, frequent.value))
                    owners.append(np.full(len(keys[-1]), set_id(x)))
                    sizes.append(np.full(len(keys[-1]), len(x), np.int32))
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), pa.array(np.concatenate(owners)), pa.array(np.concatenate(sizes))], ["key", "owner", "size"])

    entries = scratch.keep(rows.mapInArrow(index, "key long, owner long, size int"), "entries")
    # Keys of one set only are most of them. Copies and hot keys are merged in each task before the shuffle.
    leads = scratch.keep(entries.groupBy("key").agg(F.min("owner").alias("lead"), F.max("owner").alias("other"))
                         .filter("lead != other").select("key", "lead"), "leads")
    shared = scratch.keep(entries.join(leads, "key").select("key", "owner", "size", "lead").distinct(), "shared")
    scratch.drop("entries")
    scratch.drop("leads")
    held = scratch.keep(shared.join(shared.groupBy("key").agg(F.count("*").alias("holders")), "key"), "held")
    scratch.drop("shared")
    marks = first.filter("shingle is null and n > 0").select(F.col("set_id").alias("owner"), F.col("n").alias("size"), "bits").dropDuplicates(["owner"])

    few = held.filter(F.col("holders") <= FEW).select("key", "owner", "size")
    left, right = few.alias("l"), few.alias("r")
    pairs = (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.owner") < F.col("r.owner"))
                       & (F.col("l.size") * 100 >= F.col("r.size") * 80) & (F.col("r.size") * 100 >= F.col("l.size") * 80))
             .select(F.col("l.owner").alias("a"), F.col("r.owner").alias("b")).distinct())

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for size, *both in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                x, y = sorted((np.frombuffer(b, np.uint64)[None] for b in both), key=np.size)
                keep.append(may_link(x, folded(y, x.size), size)[0])
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    a, b = (marks.select(F.col("owner").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    pairs = scratch.keep(pairs.join(a, "a").join(b, "b").select("a", "b", F.col("size_a") + F.col("size_b"), "bits_a", "bits_b").mapInArrow(sift, "a long, b long"), "pairs")

    # Two sets that share a key are both with the key's lead. A set of a family has few different leads.
    many = held.filter(F.col("holders") > FEW).select("owner", "lead").distinct().join(marks, "owner")
    families = scratch.keep(block_pairs(many, ["lead"], "owner", BLOCK).groupBy("lead", "first", "second")
                            .applyInPandas(with_partners, "lead long, owner long").distinct(), "families")
    scratch.drop("held")

    # Only texts of documents that stand for one of these sets are needed from here on.
    asked = (pairs.select(F.explode(F.array("a", "b")).alias("owner")).union(families.select("owner")).distinct()
             .join(classes, F.col("owner") == F.col("set_id")).select(F.col("doc.doc_id").alias("asked_id"), F.col("doc.code").alias("asked_code"), "owner"))
    bodies = scratch.keep(rows.join(asked, F.col("doc_id").eqNullSafe(F.col("asked_id")) & (F.col("code") == F.col("asked_code"))).dropDuplicates(["owner"]).select("owner", "text"), "bodies")

    def verify(pairs: DataFrame) -> DataFrame:
        a = bodies.select(F.col("owner").alias("a"), F.col("text").alias("text_a"))
        b = bodies.select(F.col("owner").alias("b"), F.col("text").alias("text_b"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [linked(x, y) for x, y in zip(sets(batch.column(2)), sets(batch.column(3)))]
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

        return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")

    # Each of these steps is written on its own, so that their shuffles of texts don't lie on disk together.
    near = scratch.keep(verify(pairs), "near")
    met = block_pairs(families, ["lead"], "owner", BLOCK).join(bodies, "owner").groupBy("lead", "first", "second")
    links = near.union(scratch.keep(met.applyInPandas(compare, "a long, b long"), "near_in_families"))
    scratch.drop("bodies")

    # Components of sets are named by the smallest document in them.
    groups = classes.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = groups.groupBy("component").agg(F.min("doc").alias("least"))
    named = groups.join(names, "component").select("set_id", "least")
    return each.join(named, "set_id", "left").select("doc", "n_shingles", "least")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Words are lower-cased in A-Z. A text of fewer than five words is one shingle. One
    without words, or null, has none and links with nothing. component_id is the
    smallest doc_id that links reach, and null if they reach only rows without one.
    """
    return grouped(docs).select("doc.doc_id", "n_shingles", F.coalesce("least.doc_id", "doc.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns, and all rows without words."""
    rows = grouped(docs).filter("n_shingles > 0").groupBy("doc", (F.col("doc") == F.col("least")).alias("kept")).agg(F.count("*").alias("n"))
    return without_marked(docs, F.xxhash64(docs["text"]), rows.filter("not kept or n > 1").select("doc.doc_id", "doc.code", "kept"))
