"""From raw documents to training shards, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` with all documents its predecessor kept and
returns a DataFrame. All but the last return the columns of ``documents``; the last adds each
document's place in the shards. :func:`run` writes each stage's result as Parquet and reads it
back, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, quality, queries, sharding, simhash, staging


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = quality.score_column(spark, queries.quality_model(spark, docs, sf_dir))
    return docs.where(score(F.col("text")) >= queries.ACCEPT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = decontamination.found_items(docs, queries.table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights, each document at most
    once."""
    return queries.mixture(docs, epochs=1).drop("epoch")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``: eight even shards along a Hilbert curve."""
    return sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], 8)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the sharded documents."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staging.stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
