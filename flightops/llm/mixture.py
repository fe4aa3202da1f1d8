"""Mixing of sources to target weights by budgets on a tree.

Sources form a tree, for instance domain, language, source. A budget of tokens
runs down the tree by weight. A leaf can give its text a limited number of
times. What it lacks goes to its siblings first, and only what all of them
together lack moves up to the branches beside them. Each leaf then gives whole
epochs and the first tokens of one more, in an order drawn from a seed. All
work on documents is done by DataFrame expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

#: An epoch's order is split into parts by so many leading bits. Only the part where a leaf's budget ends is ranked row by row.
PART_BITS = 12
#: Leaves whose budgets the driver works out.
MOST_LEAVES = 100_000

Path = tuple[str | None, ...]


def share_out(budget: float, weights: Mapping, limits: Mapping) -> dict:
    """Split a budget by weight so that no part exceeds its limit; what is over goes to the others by weight."""
    given, open_ = dict.fromkeys(limits, 0.0), {k for k in limits if weights[k] > 0 and limits[k] > 0}
    while open_ and budget > 0:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if budget * weights[k] / total >= limits[k]}
        for k in full or open_:
            given[k] = limits[k] if full else budget * weights[k] / total
        if not full:
            break
        budget -= sum(limits[k] for k in full)
        open_ -= full
    return given


def budgets(available: Mapping[Path, int], weights: Mapping[Path, float], budget: float, epochs: float) -> dict[Path, float]:
    """Tokens for each leaf. ``weights`` is keyed by the path of any node; one that is not named weighs 1."""
    limits: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[Path]] = defaultdict(set)

    def usable(path: Path) -> bool:
        return all(weights.get(path[:n], 1) > 0 for n in range(1, len(path) + 1))

    for leaf, tokens in available.items():
        for n in range(len(leaf) + 1):
            limits[leaf[:n]] += tokens * epochs * usable(leaf)
            if n:
                children[leaf[: n - 1]].add(leaf[:n])
    out, waiting = {}, [((), min(budget, limits[()]))]
    while waiting:
        node, tokens = waiting.pop()
        if below := sorted(children[node], key=repr):
            # A node's limit is all that its leaves can give, so a shortage below it is settled among them before it leaves the node.
            waiting += share_out(tokens, {k: weights.get(k, 1) for k in below}, {k: limits[k] for k in below}).items()
        else:
            out[node] = tokens
    return out


def mixed(docs: DataFrame, levels: Sequence[Column], weights: Mapping[Path, float], tokens: Column,
          budget: int | None = None, epochs: float = 4, seed: int = 0) -> DataFrame:
    """Documents in the proportions of ``weights``, as rows (doc struct, leaf array, epoch, tokens).

    ``levels`` are the columns of the tree from the top; null is a value of its own.
    ``tokens`` measures a row; rows without tokens count as one. ``budget`` is the
    total to select, by default all tokens there are. Each leaf gives ``epochs`` times
    its tokens at most. The document on which a leaf's budget ends is included. Rows
    that are equal in all columns of ``docs`` are ranked as one and come or go together.
    """
    if not docs.columns:
        raise ValueError("no columns")
    leaf = F.array(*[level.cast("string") for level in levels])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), leaf.alias("leaf"),
                       F.greatest(F.coalesce(tokens.cast("long"), F.lit(1)), F.lit(1)).alias("tokens"))

    # The number of leaves is checked before they are read; their number follows the tree, not the documents.
    sizes = rows.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).limit(MOST_LEAVES + 1).collect()
    if len(sizes) > MOST_LEAVES:
        raise ValueError(f"the tree has over {MOST_LEAVES} leaves")
    available = {tuple(r["leaf"]): r["tokens"] for r in sizes}
    wanted = budgets(available, weights, sum(available.values()) if budget is None else budget, epochs)
    plan = [(list(k), int(v // available[k]), int(v % available[k])) for k, v in wanted.items() if v >= 1]
    plan = docs.sparkSession.createDataFrame(plan, "leaf array<string>, whole int, rest long")

    place = lambda epoch: F.xxhash64(F.lit(seed), epoch, F.col("doc"))
    part = F.shiftright("place", 64 - PART_BITS).cast("int")
    last = (rows.join(F.broadcast(plan), "leaf").filter("rest > 0").withColumn("place", place(F.col("whole"))).withColumn("part", part))
    # How many tokens lie before each part: a small table of leaves by parts.
    before = Window.partitionBy("leaf").orderBy("part")
    ends = (last.groupBy("leaf", "rest", "part").agg(F.sum("tokens").alias("held"))
            .withColumn("before", F.sum("held").over(before) - F.col("held"))
            .filter("before < rest and before + held >= rest")
            .select("leaf", F.col("part").alias("last_part"), "before"))
    # One row a leaf.
    last = last.join(F.broadcast(ends), "leaf")
    running = F.sum("tokens").over(Window.partitionBy("leaf", "part").orderBy("place").rangeBetween(Window.unboundedPreceding, -1))
    ending = (last.filter("part = last_part").withColumn("before", F.col("before") + F.coalesce(running, F.lit(0)))
              .filter("before < rest"))
    out = ["doc", "leaf", F.col("whole").alias("epoch"), "tokens"]
    again = (rows.join(F.broadcast(plan), "leaf").filter("whole > 0")
             .select("doc", "leaf", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"), "tokens"))
    return again.unionByName(last.filter("part < last_part").select(*out)).unionByName(ending.select(*out))
