"""Placement of documents on shards by a lookup table that shards fill in turn.

Every shard prefers the slots of a prime-sized table in an order of its own, a
permutation drawn from its name. Shards take turns to claim the free slot that they
prefer most, so each ends up with nearly the same number of slots. A document
is placed by one lookup of its hashed key. When a shard is added or removed, most
documents stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import DataFrame, functions as F

#: A prime; shards differ by about their number in this many slots.
SLOTS = 65_537


def fill(shards: Sequence[str] | Mapping[str, int], slots: int = SLOTS) -> list[str]:
    """The shard of each slot. A mapping gives the number of claims a shard has in each turn."""
    claims = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not claims or min(claims.values()) < 0 or not any(claims.values()):
        raise ValueError("no shard may claim a slot")
    if len(claims) > slots // 100:
        raise ValueError(f"{slots} slots are too few for {len(claims)} shards")
    if slots < 2 or any(slots % i == 0 for i in range(2, isqrt(slots) + 1)):
        raise ValueError(f"{slots} is no prime, so not every shard would come by all slots")
    at, step = {}, {}
    for name in claims:
        digest = hashlib.sha256(name.encode()).digest()
        at[name] = int.from_bytes(digest[:8], "little") % slots
        step[name] = int.from_bytes(digest[8:16], "little") % (slots - 1) + 1
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for name in sorted(claims):
            for _ in range(min(claims[name], free)):
                while table[at[name]] is not None:
                    at[name] = (at[name] + step[name]) % slots
                table[at[name]] = name
                free -= 1
    return table


def placed(docs: DataFrame, shards: Sequence[str] | Mapping[str, int], slots: int = SLOTS) -> DataFrame:
    """(doc_id, slot, shard) for every row of ``docs``.

    Rows with equal ids are placed together. Rows without an id are placed by their text,
    so that they spread; null texts among those share one slot.
    """
    # The table has ``slots`` rows at any size of the corpus.
    table = docs.sparkSession.createDataFrame([*enumerate(fill(shards, slots))], "slot int, shard string")
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    return (docs.select("doc_id", F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
            .join(F.broadcast(table), "slot").select("doc_id", "slot", "shard"))
