"""A table keyed by group, maintained by a streaming aggregation.

The stream keeps running totals in its checkpointed state and emits, per
micro-batch, the rows of the keys that changed (update mode). Each batch is
written to its own ``batch=<id>`` folder with overwrite, so a batch replayed
after a restart replaces itself instead of appending. The current table is
the row of the latest batch per key; nothing is lost or counted twice.

Every few batches are merged with the snapshot before them into a new one, which
holds one row a key and is published under the number of the last batch in it.
Readers take the current snapshot and the batches after it, so what they read
grows with the keys and not with the age of the stream. A merge that broke off
was never published, and is simply done again after a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.sources import releases

#: Batches between two snapshots.
MERGE_EVERY = 20


class KeyedTable:
    """The table in ``folder``, with the columns of ``schema``, of which ``keys`` name a row."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: str):
        self.spark, self.folder, self.keys = spark, folder, keys
        self.schema = T.StructType.fromDDL(schema)
        self.stored = T.StructType([*self.schema, T.StructField("batch", T.LongType())])

    def _batches(self, after: int) -> list[int]:
        found = [int(n.removeprefix("batch=")) for n in releases.names(self.spark, self.folder) if n.startswith("batch=")]
        return sorted(b for b in found if b > after)

    def _latest(self) -> DataFrame:
        """For every key its row of the latest batch that touched it, and the number of that batch."""
        last, snapshot = releases.published(self.spark, self.folder) or (-1, None)
        rows = self.spark.read.schema(self.stored).parquet(snapshot) if snapshot else self.spark.createDataFrame([], self.stored)
        if later := self._batches(last):
            updates = self.spark.read.schema(self.stored).option("basePath", self.folder).parquet(*[f"{self.folder}/batch={b}" for b in later])
            rows = rows.unionByName(updates)
        values = [f.name for f in self.schema if f.name not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("__v"), F.max("batch").alias("batch"))
        return newest.select(*self.keys, *[F.col(f"__v.{v}").alias(v) for v in values], "batch")

    def read(self) -> DataFrame:
        """The current rows."""
        return self._latest().select(*[f.name for f in self.schema])

    def merge(self, upto: int) -> str:
        """Publish a snapshot of all batches to ``upto``, the last one written."""
        snapshot = releases.new_folder(self.folder)
        self._latest().write.parquet(snapshot)
        releases.publish(self.spark, self.folder, snapshot, upto)
        return snapshot

    def start(self, aggregated: DataFrame, checkpoint_dir: str, once: bool = True, merge_every: int = MERGE_EVERY):
        """Start writing an aggregated stream; returns the StreamingQuery.

        Batches and snapshots that two later snapshots cover are removed if this stream wrote them.
        """
        written: list[tuple[int, str]] = []

        def write_batch(batch: DataFrame, number: int) -> None:
            folder = f"{self.folder}/batch={number}"
            batch.write.mode("overwrite").parquet(folder)
            written.append((number, folder))
            before = (releases.published(self.spark, self.folder) or (-1,))[0]
            if number - before >= merge_every:
                snapshot = self.merge(number)
                # Readers may still be at the snapshot before this one and the batches after it.
                for item in [w for w in written if w[0] < before or w[0] == before and "batch=" in w[1]]:
                    releases.remove(self.spark, item[1])
                    written.remove(item)
                written.append((number, snapshot))

        writer = (aggregated.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch))
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
        return writer.start()
