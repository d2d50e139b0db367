"""Conversion labels of offer receipts.

A receipt is a distinct (account_id, offer_id, time_since_test_start) among the
'offer received' rows of the cleaned log.  Two labels exist:

* as-of label: the same account completed the same offer at or after the
  receipt time (no expiry; one completion may label several receipts);
* informational label: for offers without completion, the account bought
  something between the receipt and its next receipt of any offer.

The final target takes the informational label for informational offers and
the as-of label for everything else.  All lookups are point-in-time scans, so
the plan stays linear and spreads busy accounts over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import DEFAULT_BUCKET_WIDTH
from offerlens.functions.cleaning import COMPLETED, RECEIVED, TRANSACTION
from offerlens.operators.gather import side_by_side
from offerlens.operators.pit import min_of, point_in_time_scan
from offerlens.plans import ingest

KEY = ["account_id", "offer_id", "time_since_test_start"]
T = "time_since_test_start"
INFORMATIONAL = "informational"


def receipts(events: DataFrame) -> DataFrame:
    """Distinct offer receipts of the cleaned log (null offer ids included)."""
    return events.where(F.col("event") == RECEIVED).select(*KEY).distinct()


def with_completion(receipt_rows: DataFrame, events: DataFrame, bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add completion_time: earliest completion of the same account and offer at
    or after the receipt, and target_asof (1 when there is one)."""
    completions = events.where(F.col("event") == COMPLETED).select("account_id", "offer_id", T)
    out = point_in_time_scan(
        completions,
        receipt_rows,
        ["account_id", "offer_id"],
        T,
        T,
        [min_of("completion_time", F.col(T))],
        direction="forward",
        inclusive=True,
        bucket_width=bucket_width,
    )
    return out.withColumn(
        "target_asof", F.col("completion_time").isNotNull().cast("int")
    )


def with_next_offer(receipt_rows: DataFrame, events: DataFrame, bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add next_offer_time (next receipt of any offer strictly later) and
    next_purchase_time (first purchase at or after the receipt), one scan."""
    data = events.where(F.col("event").isin(RECEIVED, TRANSACTION)).select(
        "account_id", "event", T
    )
    return point_in_time_scan(
        data,
        receipt_rows,
        ["account_id"],
        T,
        T,
        [
            min_of(
                "next_offer_time",
                F.when(F.col("event") == RECEIVED, F.col(T)),
                inclusive=False,
            ),
            min_of(
                "next_purchase_time",
                F.when(F.col("event") == TRANSACTION, F.col(T)),
                inclusive=True,
            ),
        ],
        direction="forward",
        bucket_width=bucket_width,
    )


def informational_target() -> F.Column:
    """1 when a purchase falls in [receipt time, next receipt time)."""
    bought = F.col("next_purchase_time").isNotNull() & (
        F.col("next_offer_time").isNull()
        | (F.col("next_purchase_time") < F.col("next_offer_time"))
    )
    return bought.cast("int")


def offer_types(offers: DataFrame) -> DataFrame:
    return offers.select(F.col("id").alias("__type_key"), F.col("offer_type").alias("__offer_type"))


def with_offer_type(rows: DataFrame, offers: DataFrame) -> DataFrame:
    t = offer_types(offers)
    return rows.join(t, rows["offer_id"] == t["__type_key"], "left").drop("__type_key")


def labelled_receipts(events: DataFrame, offers: DataFrame, bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Receipts with completion_time, next_offer_time, both labels and target."""
    base = receipts(events)
    r = side_by_side(KEY, [with_completion(base, events, bucket_width), with_next_offer(base, events, bucket_width)])
    r = with_offer_type(r, offers)
    is_info = F.coalesce(F.col("__offer_type") == INFORMATIONAL, F.lit(False))
    return (
        r.withColumn("is_informational", is_info)
        .withColumn("target_informational", informational_target())
        .withColumn(
            "target",
            F.when(is_info, F.col("target_informational")).otherwise(F.col("target_asof")),
        )
        .drop("__offer_type")
    )


# ---------------------------------------------------------------- views


def conversion_label_asof(events: DataFrame) -> DataFrame:
    return with_completion(receipts(events), events).select(
        *KEY, "completion_time", F.col("target_asof").alias("target")
    )


def next_offer_time(events: DataFrame) -> DataFrame:
    return with_next_offer(receipts(events), events).select(*KEY, "next_offer_time")


def informational_label(events: DataFrame, offers: DataFrame) -> DataFrame:
    r = with_offer_type(receipts(events), offers).where(
        F.col("__offer_type") == INFORMATIONAL
    )
    return with_next_offer(r.drop("__offer_type"), events).select(
        *KEY, "next_offer_time", informational_target().alias("target_informational")
    )


def final_label(events: DataFrame, offers: DataFrame) -> DataFrame:
    return labelled_receipts(events, offers).select(*KEY, "target")


HOURS_PER_DAY = 24


def offer_expiry_label(events: DataFrame, offers: DataFrame) -> DataFrame:
    """As-of label that only counts completions inside the offer's validity.

    An offer is valid for ``duration`` days from its receipt, so a receipt
    converts when the same account completes the same offer at a time in
    [receipt, receipt + duration x 24 hours].  The earliest completion at or
    after the receipt is found by the same forward scan as the open-ended
    label; a completion inside the window exists exactly when that earliest
    one is inside it.  Receipts of offers missing from the catalogue (or
    without a duration) have no expiry and get a null target.
    """
    d = offers.select(F.col("id").alias("__dur_key"), F.col("duration"))
    r = receipts(events)
    r = r.join(d, r["offer_id"] == d["__dur_key"], "left").drop("__dur_key")
    expires = F.col(T) + F.col("duration") * F.lit(HOURS_PER_DAY)
    out = with_completion(r.withColumn("expires_at", expires), events)
    inside = F.col("completion_time").isNotNull() & (F.col("completion_time") <= F.col("expires_at"))
    return out.select(
        *KEY,
        "duration",
        "expires_at",
        "completion_time",
        F.when(F.col("expires_at").isNotNull(), inside.cast("int")).alias("target"),
    )


# ---------------------------------------------------------------- jobs


def _clean_inputs(spark: SparkSession, source_dir: str):
    paths = ingest.paths_for(spark, source_dir)
    events = ingest.run_clean_events(spark, source_dir, paths)
    offers = ingest.run_clean_offers(spark, source_dir, paths)
    return events, offers


def conversion_label_asof_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts labelled by a later completion of the same offer."""
    events, _ = _clean_inputs(spark, source_dir)
    return conversion_label_asof(events)


def next_offer_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts with the time of the account's next receipt."""
    events, _ = _clean_inputs(spark, source_dir)
    return next_offer_time(events)


def informational_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Informational receipts labelled by a purchase before the next offer."""
    events, offers = _clean_inputs(spark, source_dir)
    return informational_label(events, offers)


def final_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts with the combined conversion target."""
    events, offers = _clean_inputs(spark, source_dir)
    return final_label(events, offers)


def offer_expiry_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts labelled by a completion within the offer's duration."""
    events, offers = _clean_inputs(spark, source_dir)
    return offer_expiry_label(events, offers)
