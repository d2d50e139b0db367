"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes what its predecessor kept.  Stages are written as Parquet and read
again, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import decontamination, mixing, near_duplicates, quality, sharding
from offerlens.llm.tables import read_table, stage

SHARDS = 40


@lru_cache(maxsize=1)
def quality_model(spark: SparkSession, sf_dir: str) -> quality.AdditiveModel:
    """The quality classifier, learned from the labelled documents of the folder.

    Two stages score texts, so it is kept until the next folder or run.
    """
    return quality.train_quality_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.with_quality(docs, quality_model(spark, sf_dir), name="__quality").where(F.col("__quality") >= quality.MIN_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers or names."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents, good ones rather repeated, so that each source has its share of the words."""
    return mixing.mixed_documents(docs, quality_model(spark, sf_dir))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the mix into shards of near-equal size with similar documents."""
    sized = docs.withColumn("__size", sharding.document_bytes())
    return sharding.shard_rows(sized, "__size", ["lang", "source", "n_chars"], n_shards=SHARDS).drop("__size")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    quality_model.cache_clear()
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
