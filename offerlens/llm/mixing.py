"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a word budget.  Complete passes over a source come first;
what is left of the budget goes to documents in the order of exponential keys
scaled by quality, so better documents are likelier to be repeated once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm import quality
from offerlens.llm.tables import read_table, stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Sampling keys are summed in bins of this many to a factor of e.
BINS_PER_E = 2048


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the words of all sources by weights 1, 2, 3, 1, 2, 3, ...

    ``sizes`` has source and source_size.  Sources are taken by code point, null
    last.  No target exceeds ``max_repeats`` times its source; what a full source
    cannot take goes to the others by weight.  The common level (target per unit
    of weight) of the sources that are not full follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("limit", F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("limit", max_repeats * F.col("source_size") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn("full", F.coalesce(F.sum(max_repeats * F.col("source_size")).over(before), F.lit(0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.sum("weight").over(rest))
    )
    # The first source that its level does not fill; of equal limits too, each row has a level of its own.
    levels = levels.withColumn("turn", F.row_number().over(filling))
    level = F.min(F.when(F.col("level") <= F.col("limit"), F.struct("turn", "level"))).over(Window.partitionBy())
    target = F.least(F.col("weight") * level["level"], (max_repeats * F.col("source_size")).cast("double"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: str, weight: str, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add source_size, target and taken (words the mix takes, repeats counted).

    ``docs`` has ``key``, source, ``size`` (words) and ``weight`` (quality, above
    0; null counts as 0.05).  The document at the end of a budget is taken in
    part, so each source's taken words are within a document's rounding of its target.  Null is a
    source of its own, empty documents are taken with 0 words, and equal inputs
    give equal mixes.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    rank = -F.log(uniform) / F.greatest(F.coalesce(F.col(weight), F.lit(0.05)), F.lit(1e-6))
    docs = docs.select(*kept).withColumn("__rank", rank).withColumn("__bin", F.floor(F.log("__rank") * BINS_PER_E))

    bins = stage(docs.groupBy("source", "__bin").agg(F.sum(size).alias("__words")), "mix-bins")
    sources = source_targets(bins.groupBy("source").agg(F.sum("__words").alias("source_size")))
    passes = F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0)))
    sources = sources.withColumn("__passes", passes).withColumn("__left", F.floor(F.col("target") - F.col("__passes") * F.col("source_size")))
    sources = stage(sources.withColumnRenamed("source", "__source"), "mix-sources")
    of_source = F.col("source").eqNullSafe(F.col("__source"))

    # The bin, then the key in it, at which each budget ends.
    upto = lambda order: F.sum("__words").over(Window.partitionBy("source").orderBy(order)) - F.col("__words")
    ending = bins.withColumn("__before", upto("__bin")).join(sources, of_source).where("__before < __left and __before + __words >= __left")
    ending = ending.select("__source", "__bin", "__before", "__left").withColumnRenamed("__bin", "__last")
    ranks = docs.join(ending, of_source & (F.col("__bin") == F.col("__last"))).groupBy("source", "__before", "__left", "__rank").agg(F.sum(size).alias("__words"))
    room = F.col("__left") - F.col("__before") - upto("__rank")
    last = ranks.withColumn("__room", room).where("__room > 0 and __room <= __words").select("source", F.col("__rank").alias("__cut"), (F.col("__room") / F.col("__words")).alias("__part"))
    last = last.withColumnRenamed("source", "__s")
    budget = stage(sources.join(last, F.col("__source").eqNullSafe(F.col("__s")), "left").drop("__s"), "mix-budgets")

    extra = F.when(F.col("__rank") < F.col("__cut"), F.col(size)).when(F.col("__rank") == F.col("__cut"), F.floor(F.col(size) * F.col("__part"))).otherwise(0)
    taken = (F.col("__passes") * F.col(size) + extra).cast("long")
    return docs.join(budget, of_source).select(*kept, "source_size", "target", taken.alias("taken"))


def with_words(docs: DataFrame, model: quality.AdditiveModel) -> DataFrame:
    """``docs`` with their number of words and, as sampling weight, their quality score."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return quality.with_quality(docs.withColumn("__size", words), model, name="__weight")


def mixed_documents(docs: DataFrame, model: quality.AdditiveModel) -> DataFrame:
    """The mix itself: each document as often as it is taken, rounded to whole documents.

    Passes over a source are whole, so only the document at the end of a budget is
    rounded.  Documents without words are kept once.
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("__row"))
    # Written first, so each text is scored once.
    taken = mix_sources(stage(with_words(rows, model).drop("text"), "weighted-documents"), "__size", "__weight")
    times = F.when(F.col("__size") > 0, F.round(F.col("taken") / F.col("__size"))).otherwise(1).cast("int")
    return taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).select("__row.*")


def source_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    docs = with_words(docs, quality.train_quality_model(docs, read_table(spark, source_dir, "labels")))
    docs = stage(docs.select("doc_id", "source", F.col("__size").alias("size"), F.col("__weight").alias("weight")), "document-words")
    return mix_sources(docs, "size", "weight").select("doc_id", "size", "source_size", "target", "taken")
