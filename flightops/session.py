"""Where a job keeps its checkpoints and outputs.

Jobs cut long lineage and stage intermediate results under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``. It is read from the
session; only when it is unset does the library choose a folder under the
SQL warehouse, which is shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        current = sc.getCheckpointDir()
        if current:
            return current
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/flightops_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one input folder; reruns replace it."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/flightops_out/{job}/{tag}"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/flightops_scratch/{job}/{uuid.uuid4().hex}"


#: Removes the shuffle files of an execution when it ends, rather than when the driver collects its garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one run, written to a folder of its own in shared storage.

    A written table survives the loss of an executor and cuts the lineage.
    ``drop`` removes a table that this object wrote once it is read no more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.written = spark, scratch_dir(spark, job), set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        if name in self.written:
            raise ValueError(f"{name} is written already")
        before = self.spark.conf.get(CLEAN_SHUFFLES)
        self.spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(f"{self.folder}/{name}")
        finally:
            self.spark.conf.set(CLEAN_SHUFFLES, before)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        self.written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
