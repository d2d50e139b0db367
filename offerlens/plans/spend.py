"""How much an account spends after it receives an offer, so that offers can be chosen by value."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import DEFAULT_BUCKET_WIDTH
from offerlens.functions.cleaning import TRANSACTION
from offerlens.operators.gather import side_by_side
from offerlens.operators.pit import point_in_time_scan, sum_of
from offerlens.plans import features, ingest, labels, model, split
from offerlens.sources import tables

T = "time_since_test_start"
KEY = ["account_id", "offer_id", T]
MAX_DEPTH = 4


def spend_after_receipts(events: DataFrame, bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Receipts with spend: all purchases from the receipt until the account's next receipt.

    Amounts are summed as whole hundredths of a cent, so that the difference of two running sums is
    exact.  Null amounts add nothing.
    """
    unit = 10_000
    bought = events.where(F.col("event") == TRANSACTION).select("account_id", T, F.round(F.col("amount") * unit).cast("long").alias("__amount"))
    times = events.where(F.col("event") == "offer received").select("account_id", T).distinct()
    later = point_in_time_scan(bought, times, ["account_id"], T, T, [sum_of("__later", F.col("__amount"))], direction="forward", inclusive=True, bucket_width=bucket_width)
    later = later.select(F.col("account_id").alias("__account"), F.col(T).alias("__time"), F.coalesce("__later", F.lit(0)).alias("__later"))
    rows = labels.with_next_offer(labels.receipts(events), events, bucket_width).select(*KEY, "next_offer_time")
    at = lambda time: (F.col("account_id") == F.col("__account")) & (F.col(time) == F.col("__time"))
    rows = rows.join(later, at(T)).drop("__account", "__time").withColumnRenamed("__later", "__from")
    rows = rows.join(later, at("next_offer_time"), "left")
    return rows.select(*KEY, ((F.col("__from") - F.coalesce("__later", F.lit(0))) / unit).alias("spend"))


def spend_dataset(labelled: DataFrame, events: DataFrame, offers: DataFrame, profiles: DataFrame, bucket_width: float | None) -> DataFrame:
    """The modelling dataset with its split and the spend after each receipt."""
    rows = split.split_dataset(labelled, events, offers, profiles, bucket_width)
    return side_by_side(KEY, [rows, spend_after_receipts(events, bucket_width)]).select(*rows.columns, "spend")


def fit_spend(train: DataFrame) -> PipelineModel:
    """Learn spend from the inputs of the conversion model, prepared in the same way."""
    regression = GBTRegressor(featuresCol=model.FEATURES, labelCol="spend", predictionCol="predicted_spend", maxDepth=MAX_DEPTH, seed=model.SEED)
    return Pipeline(stages=[*model.preparation_stages(train), regression]).fit(model.in_few_parts(train))


def spend_errors(predicted: DataFrame) -> DataFrame:
    """Mean absolute and root mean squared error of each split, and of always predicting the train mean."""
    mean = predicted.where("split = 'train'").agg(F.avg("spend").alias("mean"))
    error = F.col("spend") - F.col("predicted_spend")
    rows = predicted.join(F.broadcast(mean))
    return rows.groupBy("split").agg(F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(F.col("spend") - F.col("mean"))).alias("mae_of_mean"))


def offer_spend_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted and actual spend after each test receipt; the model and its errors are saved."""
    paths = ingest.paths_for(spark, source_dir)
    rows = features.clean_and_write(spark, source_dir, paths, f"{paths.run_root}/spend_rows", spend_dataset)
    split.write_parts(tables.stage(spark, rows.drop("spend"), paths.split_all), paths)
    fitted = fit_spend(rows.where("split = 'train'"))
    fitted.write().overwrite().save(f"{paths.root}/spend_model/model")
    predicted = tables.stage(spark, fitted.transform(rows).select(*KEY, "split", "spend", "predicted_spend"), f"{paths.run_root}/predicted_spend")
    tables.write_csv(spend_errors(predicted), f"{paths.root}/spend_model/errors")
    return predicted.where("split = 'test'").drop("split")
