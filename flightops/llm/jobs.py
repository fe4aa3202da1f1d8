"""Corpus jobs over a data folder: functions of (spark, data_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightops.llm import ball_search, curve_packing, exact_index, mixture, quality, secret_ledger, shard_table, shingle_join, token_counts, vector_links
from flightops.session import scratch_dir

#: Documents that score less are taken for bad.
LEAST_QUALITY = 0.3
#: The corpus is dealt out over so many training shards.
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))

#: Which sources make up a domain of the mixture; others are ``web``.
DOMAINS = {"reference": ("src1", "src2", "src3"), "forum": ("src4", "src5", "src6", "src7")}
#: Target weights of domains and of languages within them. What is not named weighs 1.
WEIGHTS = {("web",): 5, ("reference",): 3, ("forum",): 2,
           **{(domain, "en"): 3 for domain in ("web", "reference", "forum")}}
#: How often a document may be given at most.
EPOCHS = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A file in the folder that TOKENIZER_DIR names; by default the ranks of the byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of their ids, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").filter(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    scored = quality.with_scores(table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document is in."""
    return exact_index.exact_copies(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = curve_packing.packed(table(spark, data_dir, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of each document."""
    return shard_table.placed(table(spark, data_dir, "documents"), SHARDS)


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near duplicates each embedding has, and its component."""
    return vector_links.near_vectors(table(spark, data_dir, "embeddings"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents in the proportions of ``WEIGHTS``, measured by a fourth of their bytes."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return mixture.mixed(docs, [domain, F.col("lang"), F.col("source")], WEIGHTS, F.ceil(F.octet_length("text") / 4), epochs=EPOCHS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mixture, once for each epoch in which they are given."""
    chosen = mix(table(spark, data_dir, "documents"))
    return chosen.select("doc.doc_id", F.col("leaf")[0].alias("domain"), F.col("leaf")[1].alias("lang"), F.col("leaf")[2].alias("source"), "epoch", "tokens")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicate documents that each document is in."""
    return shingle_join.near_duplicates(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in each document, scanned with a new ledger."""
    found = secret_ledger.scan(table(spark, data_dir, "documents"), scratch_dir(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes and tokens of each document, and whether it is longer than a training sequence."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return ball_search.best_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
