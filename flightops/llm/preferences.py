"""Training rows for preference tuning from pairs of conversations.

A pair is a chosen and a rejected conversation. The turns on which both agree from
the start on are the prompt and are rendered once. What follows in either one is a
completion, in which only the words of the assistant and the end of its turn count for the loss.
A turn begins and ends with a token that no text is ever encoded to, so a text can't pretend
to be another turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightops.llm.curve_packing import tokenizer

#: The label of a token that the loss leaves out.
MASKED = -100
LAST = (1 << 63) - 1


def formatted(chosen: DataFrame, rejected: DataFrame, vocabulary: str) -> DataFrame:
    """(pair_id, part, turn, role, ids, labels), one row for each turn of a prompt, a chosen or a rejected completion.

    Both inputs have pair_id, turn, role and text. Rows of one part in the order of
    turn, role and text make up its token sequence, so a conversation of any length
    is never held in one place. Turns without a number come last, null texts are
    empty, and a null role is written as ``unknown``. Where both conversations are
    the same there is only a prompt; where one is missing there is no prompt. Pairs
    without an id are left out. The token at both ends of a turn has the id that follows those of the ranks.
    """
    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.filter("pair_id is not null").select(
            "pair_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"), F.lit(name).alias("side"))

    turns = side(chosen, "chosen").union(side(rejected, "rejected"))
    # A turn is the same in both if its rows are, in any order: sums of row hashes are equal.
    code = F.xxhash64("role", "text").cast("decimal(38)")
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    cuts = (turns.groupBy("pair_id", "turn").agg(F.sum(code * sign).alias("d"), F.sum(sign).alias("n"))
            .groupBy("pair_id").agg(F.min(F.when((F.col("d") != 0) | (F.col("n") != 0), F.col("turn"))).alias("cut")))
    parts = (turns.join(cuts, "pair_id")
             .withColumn("part", F.when(F.col("cut").isNull() | (F.col("turn") < F.col("cut")), "prompt").otherwise(F.col("side")))
             .filter("part != 'prompt' or side = 'chosen'"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(vocabulary)
        mark = np.array([encoding.n_vocab], np.int32)
        for batch in batches:
            ids, labels = [], []
            for part, role, text in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))):
                head = np.concatenate([mark, encoding.ids(f"{role}\n").astype(np.int32)])
                body = np.concatenate([encoding.ids(text).astype(np.int32), mark])
                ids.append(np.concatenate([head, body]))
                counts = part != "prompt" and role == "assistant"
                labels.append(np.concatenate([np.full(len(head), MASKED, np.int32), body if counts else np.full(len(body), MASKED, np.int32)]))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(4)), pa.array(ids, pa.list_(pa.int32())), pa.array(labels, pa.list_(pa.int32()))],
                                             ["pair_id", "part", "turn", "role", "ids", "labels"])

    rows = parts.select("pair_id", "part", "turn", "role", "text")
    return rows.mapInArrow(render, f"pair_id {rows.schema['pair_id'].dataType.simpleString()}, part string, turn long, role string, ids array<int>, labels array<int>")
