"""Temporal holdout of the modelling dataset and its class statistics.

Each account's latest receipt (greatest time, ties to the greatest offer id,
null lowest) is its test row; all earlier receipts are training rows.  The
latest receipt is found with one aggregate per account, max(struct(time,
offer_id)), which combines map-side, so a very active account costs no more
than others; the result joins back on account id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.plans import features, ingest
from offerlens.sources import tables

T = "time_since_test_start"
KEY = ["account_id", "offer_id", T]


def with_split(dataset: DataFrame) -> DataFrame:
    """Add split = 'test' for each account's latest receipt, else 'train'."""
    last = dataset.groupBy("account_id").agg(
        F.max(F.struct(F.col(T).alias("t"), F.col("offer_id").alias("o"))).alias("__last")
    ).withColumnRenamed("account_id", "__acct")
    joined = dataset.join(last, dataset["account_id"].eqNullSafe(last["__acct"]), "left")
    is_test = (F.col(T) == F.col("__last.t")) & F.col("offer_id").eqNullSafe(F.col("__last.o"))
    return joined.withColumn(
        "split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__acct", "__last")


def split_dataset(labelled: DataFrame, events: DataFrame, offers: DataFrame, profiles: DataFrame, bucket_width: float | None) -> DataFrame:
    """The modelling dataset with its split."""
    rows = features.modelling_dataset(labelled, events, offers, profiles, bucket_width)
    if bucket_width is not None:
        return with_split(rows)
    # Rows of accounts with few rows already lie together, so a window needs no shuffle.
    latest = F.max(F.struct(T, "offer_id")).over(Window.partitionBy("account_id"))
    return rows.withColumn("split", F.when(F.struct(T, "offer_id").eqNullSafe(latest), "test").otherwise("train"))


def split_ratio(split_rows: DataFrame) -> DataFrame:
    return split_rows.agg(
        F.count(F.when(F.col("split") == "train", F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("split") == "test", F.lit(1))).alias("n_test"),
    ).withColumn(
        "test_share", F.try_divide(F.col("n_test").cast("double"), (F.col("n_train") + F.col("n_test")).cast("double"))
    )


def class_balance(split_rows: DataFrame) -> DataFrame:
    per = split_rows.groupBy("split", "target").agg(F.count(F.lit(1)).alias("n"))
    overall = per.groupBy("target").agg(F.sum("n").alias("n")).select(
        F.lit("all").alias("split"), "target", F.col("n").cast("long").alias("n")
    )
    rows = per.unionByName(overall)
    totals = rows.groupBy("split").agg(F.sum("n").alias("__total")).withColumnRenamed("split", "__s")
    return rows.join(totals, rows["split"] == totals["__s"], "inner").select(
        "split", "target", "n", (F.col("n") / F.col("__total")).alias("share")
    )


def class_weights(split_rows: DataFrame) -> DataFrame:
    """Balanced weights n_train / (2 * n_class) on the training split."""
    train = split_rows.where(F.col("split") == "train")
    per = train.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("__total"))
    return per.join(F.broadcast(total), how="inner").select(
        "target", "n", (F.col("__total") / (F.lit(2.0) * F.col("n"))).alias("weight")
    )


def with_class_weight(train: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight of each training row's target."""
    w = class_weights(train.withColumn("split", F.lit("train"))).select(
        F.col("target").alias("__t"), F.col("weight").alias(weight_col)
    )
    return train.join(F.broadcast(w), train["target"] == w["__t"], "left").drop("__t")


# ---------------------------------------------------------------- jobs


def load_split(spark: SparkSession, source_dir: str) -> tuple[DataFrame, ingest.Paths]:
    """Build the dataset, split it and write the train and test tables."""
    paths = ingest.paths_for(spark, source_dir)
    rows = features.clean_and_write(spark, source_dir, paths, paths.split_all, split_dataset)
    write_parts(rows, paths)
    return rows, paths


def write_parts(rows: DataFrame, paths: ingest.Paths) -> None:
    """Write the modelling dataset and its two splits as tables of their own."""
    tables.write_table(rows.drop("split"), paths.dataset)
    tables.write_table(rows.where(F.col("split") == "train").drop("split"), paths.train)
    tables.write_table(rows.where(F.col("split") == "test").drop("split"), paths.test)


def last_offer_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's latest receipt is test, the rest train."""
    rows, _ = load_split(spark, source_dir)
    return rows.select(*KEY, "split")


def split_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and test sizes and the test share."""
    return split_ratio(load_split(spark, source_dir)[0])


def class_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class shares overall, in train and in test."""
    return class_balance(load_split(spark, source_dir)[0])


def class_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced class weights of the training split."""
    return class_weights(load_split(spark, source_dir)[0])
