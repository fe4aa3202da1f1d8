"""Exact duplicates by an extendible-hash index kept in shared files.

The directory of the index splits the range of a 64-bit hash into buckets. It
starts as one bucket and doubles as long as one of them is overfull, so that
each bucket is a key range that one task can own. In a bucket, entries of equal
hash form a chain, and texts on a chain are one entry only if all their bytes
are equal. Everything here runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from flightops.session import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The directory never has more than two to this power of slots.
DEEPEST = 12


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and all else kept; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


@dataclass(frozen=True)
class Bucket:
    """The slots ``first`` to ``last`` of the deepest directory, which share their ``depth`` leading bits."""

    first: int
    last: int
    depth: int


def directory(counts: dict[int, int], capacity: int) -> list[Bucket]:
    """Double the directory until no bucket that can still be split has over ``capacity`` entries.

    ``counts`` gives the entries of each slot at the greatest depth.
    """
    done, waiting = [], [Bucket(0, (1 << DEEPEST) - 1, 0)]
    while waiting:
        b = waiting.pop()
        held = sum(counts.get(i, 0) for i in range(b.first, b.last + 1))
        if held <= capacity or b.depth == DEEPEST:
            done.append(b)
        else:
            middle = (b.first + b.last) // 2
            waiting += [Bucket(middle + 1, b.last, b.depth + 1), Bucket(b.first, middle, b.depth + 1)]
    return done


def exact_copies(docs: DataFrame, capacity: int = 100_000, hash_bits: int = 64) -> DataFrame:
    """One row for each row of ``docs``: the group of equal texts it is in.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Returns doc_id, keep_id (the largest doc_id of the group; null only if all are),
    group_size (rows), kept (doc_id is keep_id; rows that repeat that doc_id and
    text are all marked) and text_sha256. Other columns of ``docs`` are not read.
    ``hash_bits`` shortens the hash, which lengthens the chains but changes no result.
    """
    scratch = Scratch(docs.sparkSession, "exact_index")
    rows = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    key = F.shiftright(F.xxhash64("body"), 64 - hash_bits)
    slot = F.shiftrightunsigned(F.xxhash64("key"), 64 - DEEPEST).cast("int")
    entries = scratch.keep(rows.select("doc_id", key.alias("key"), F.sha2("body", 256).alias("text_sha256")), "entries")

    # Slots number 4096 at most, and so do buckets; copies count once, as they take one entry.
    held = {r["slot"]: r["n"] for r in entries.select("key").distinct().groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).collect()}
    buckets = docs.sparkSession.createDataFrame(
        [(i, b.first) for b in directory(held, capacity) for i in range(b.first, b.last + 1)], "slot int, bucket int")

    # Copies are merged in each task before the shuffle. The grouping compares whole texts.
    chains = (rows.groupBy(key.alias("key"), "body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    index = scratch.keep(chains.withColumn("slot", slot).join(F.broadcast(buckets), "slot")
                         .select("bucket", "key", "text_sha256", "keep_id", "group_size")
                         .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "index")
    return (entries.join(index.drop("bucket"), ["key", "text_sha256"], "left")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_marked(docs: DataFrame, code: Column, marked: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``marked`` (doc_id, code, kept) names, but for one row of each that is kept.

    ``code`` is computed from a row of ``docs`` and tells apart texts that share a doc_id, or have none.
    """
    scratch = Scratch(docs.sparkSession, "marked_rows")
    marked = scratch.keep(marked.select(F.col("doc_id").alias("marked_id"), F.col("code").alias("marked_code"), "kept"), "marked")
    # Written on its own, so that its size shows that there are few of them.
    repeated = scratch.keep(marked.filter("kept").drop("kept"), "repeated")

    def same(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["marked_id"]) & (code == rows["marked_code"])

    one = (docs.join(repeated, same(repeated), "left_semi").select(F.struct("*").alias("doc"), "doc_id", code.alias("code"))
           .dropDuplicates(["doc_id", "code"]).select("doc.*"))
    return docs.join(marked.drop("kept"), same(marked), "left_anti").union(one)


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: one of those with the largest doc_id."""
    rows = exact_copies(docs).filter("group_size > 1").groupBy("doc_id", F.col("text_sha256").alias("code"), "kept").agg(F.count("*").alias("n"))
    return without_marked(docs, F.sha2(normalised(docs["text"]), 256), rows.filter("not kept or n > 1"))
