"""Secret scans over every version of every document, with a ledger of what has been scanned.

Each distinct text is a blob, named by its SHA-256. The ledger is a table in shared
storage with a row for each pair of a blob and a version of a rule. A scan runs the
rules only over pairs that are not there yet, adds them, and joins the findings back
to all documents that hold the blob. A changed rule has another version and is run
again on all blobs; unchanged ones are not. All work is done by DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Matches whose places are added up in one list.
RUN = 128
LEDGER = "blob string, version string, spans array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches, in characters from 0, ends exclusive; leftmost matches that do not overlap.

    Texts between matches and the matches themselves alternate, so their lengths add up to the places.
    """
    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` of a value that is computed only once, however often it occurs there."""
        return F.transform(F.array(value), use)[0]

    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, 0), F.char_length).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, rule.group), F.char_length).alias("held"))
    none = F.array().cast("array<struct<start: int, stop: int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        stop = start + F.coalesce(part["size"], F.lit(0))
        new = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(part["held"] >= rule.least, F.concat(state["found"], new)).otherwise(state["found"]).alias("found"))

    def length(part: Column) -> Column:
        return part["gap"] + F.coalesce(part["size"], F.lit(0))

    # Lists grow by copying, so they are built in short runs, and only the start of each run depends on those before.
    runs = bound(parts, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / RUN).cast("int")), lambda i: F.slice(p, i * RUN + 1, F.lit(RUN))))
    starts = lambda r: F.aggregate(r, F.array(F.lit(0)), lambda at, run: F.concat(
        F.array(at[0] + F.aggregate(run, F.lit(0), lambda n, part: n + length(part))), at), lambda at: F.slice(F.reverse(at), 1, F.size(r)))
    found = bound(runs, lambda r: F.flatten(F.zip_with(r, starts(r), lambda run, at: F.aggregate(
        run, F.struct(at.alias("at"), none.alias("found")), step, lambda state: state["found"]))))
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, blob, found) for every row of ``docs``; ``found`` lists (start, kind, stop) by start, then by order of the rules.

    ``ledger`` is a folder in shared storage, made if it is not there. A null text is
    empty. Rows that repeat a doc_id are versions of one document, each with its own findings. One scan
    may write to a ledger at a time; a scan that broke off leaves no partial rows, and
    is simply run again.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    versions = [r.version for r in rules]
    past = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("version").isin(versions))
    text = F.coalesce("text", F.lit(""))

    # At most one version of each rule for a blob.
    seen = past.groupBy("blob").agg(F.collect_set("version").alias("seen"))
    blobs = docs.select(text.alias("text")).distinct().withColumn("blob", F.sha2("text", 256))
    blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    checks = [F.when(~F.array_contains("seen", r.version), F.struct(F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans"))) for r in rules]
    new = (blobs.filter(F.size(F.array_except(F.array(*map(F.lit, versions)), "seen")) > 0)
           .select("blob", F.explode(F.array_compact(F.array(*checks))).alias("check")).select("blob", "check.version", "check.spans"))
    new.write.mode("append").parquet(ledger)

    now = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("version").isin(versions) & (F.size("spans") > 0))
    order = F.array_position(F.array(*map(F.lit, versions)), F.col("version")).cast("int")
    marked = now.select("blob", "version", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), order.alias("rule"), s["stop"].alias("stop"))).alias("spans"))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    # A pair that was written twice, by a scan run again, counts once.
    found = (marked.dropDuplicates(["blob", "version"]).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
             .select("blob", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.element_at(kinds, s["rule"]).alias("kind"), s["stop"].alias("stop"))).alias("found")))
    none = F.array().cast("array<struct<start: int, kind: string, stop: int>>")
    return docs.select("doc_id", F.sha2(text, 256).alias("blob")).join(found, "blob", "left").select("doc_id", "blob", F.coalesce("found", none).alias("found"))
