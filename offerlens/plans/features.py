"""Point-in-time features of offer receipts and the modelling dataset.

Every feature of a receipt uses only what was known when it was sent:

* history up to one hour before the receipt (offers received and viewed,
  money spent, rewards earned) -- one fused point-in-time scan;
* hours since the account's previous receipt;
* whether an earlier receipt of the same offer converted;
* offer attributes and channel flags, profile attributes and calendar
  features of the registration day.

The modelling dataset has one row per distinct receipt; repeated raw rows
never multiply it, because every feature is computed on distinct receipts and
they are gathered by receipt.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.config import DEFAULT_BUCKET_WIDTH
from offerlens.functions import derived
from offerlens.functions.cleaning import RECEIVED, VIEWED
from offerlens.operators.accounts import dealt_by_account
from offerlens.operators.gather import side_by_side
from offerlens.operators.pit import count_of, max_of, point_in_time_scan, sum_of
from offerlens.plans import ingest, labels
from offerlens.sources import tables

KEY = labels.KEY
T = labels.T

# Width of the "past" window: rows at most this many hours before a receipt.
HISTORY_GAP_HOURS = 1.0

DATASET_COLUMNS = [
    "account_id",
    "offer_id",
    "event",
    "time_since_test_start",
    "target",
    "num_past_offers",
    "num_past_viewed",
    "total_past_amount",
    "total_past_reward",
    "past_offer_conversion",
    "time_since_last_offer",
    "age",
    "credit_card_limit",
    "gender",
    "registered_on",
    "discount_value",
    "channels",
    "min_value",
    "offer_type",
    "duration",
    "registered_on_seno",
    "registered_on_cos",
    "year_registered",
    "month_registered",
    "email",
    "web",
    "mobile",
    "social",
    "qtd_canais",
]


# ---------------------------------------------------------------- dimensions


def calendar_features(profiles: DataFrame) -> DataFrame:
    """Cyclic and calendar features of each account's registration day."""
    cols = derived.calendar_columns(F.col("registered_on"))
    return profiles.select("id", "registered_on", *[c.alias(n) for n, c in cols.items()])


def channel_features(offers: DataFrame) -> DataFrame:
    """Four channel flags and the channel count of each offer."""
    cols = derived.channel_columns(F.col("channels"))
    return offers.select("id", *[c.alias(n) for n, c in cols.items()])


# ---------------------------------------------------------------- history


def with_past_activity(
    receipt_rows: DataFrame, events: DataFrame, gap: float = HISTORY_GAP_HOURS, bucket_width: float | None = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Add history features over the account's rows at time <= t - gap.

    num_past_offers counts receipts with an offer id (0 when none);
    num_past_viewed counts views, null when the window holds no row at all;
    total_past_amount / total_past_reward are sums, null without a value.
    Repeated rows count each time.
    """
    out = point_in_time_scan(
        events,
        receipt_rows,
        ["account_id"],
        T,
        F.col(T) - F.lit(float(gap)),
        [
            count_of(
                "num_past_offers",
                F.when((F.col("event") == RECEIVED) & F.col("offer_id").isNotNull(), F.lit(1)),
            ),
            count_of("__viewed", F.when(F.col("event") == VIEWED, F.lit(1))),
            count_of("__rows", F.lit(1)),
            sum_of("total_past_amount", F.col("amount")),
            sum_of("total_past_reward", F.col("reward")),
        ],
        direction="backward",
        inclusive=True,
        bucket_width=bucket_width,
    )
    return out.withColumn(
        "num_past_viewed", F.when(F.col("__rows") > 0, F.col("__viewed"))
    ).drop("__viewed", "__rows")


def with_time_since_last_offer(receipt_rows: DataFrame, bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add hours since the previous receipt, receipts ordered by (time,
    offer_id nulls first); 0 for all but the first receipt at a shared time."""
    all_receipts = receipt_rows.select("account_id", T)
    prev = point_in_time_scan(
        all_receipts,
        receipt_rows,
        ["account_id"],
        T,
        T,
        [max_of("__prev_time", F.col(T))],
        direction="backward",
        inclusive=False,
        bucket_width=bucket_width,
    )
    first_at_time = Window.partitionBy("account_id", T).orderBy(
        F.col("offer_id").asc_nulls_first()
    )
    return (
        prev.withColumn("__rank", F.row_number().over(first_at_time))
        .withColumn(
            "time_since_last_offer",
            F.when(F.col("__rank") > 1, F.lit(0.0)).otherwise(F.col(T) - F.col("__prev_time")),
        )
        .drop("__rank", "__prev_time")
    )


def with_past_conversion(receipt_rows: DataFrame, labelled: DataFrame, bucket_width: float | None = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add past_offer_conversion: 1 when an earlier receipt (strictly earlier
    time) of the same account and offer has target 1, else null."""
    converted = labelled.where(F.col("target") == 1).select("account_id", "offer_id", T)
    return point_in_time_scan(
        converted,
        receipt_rows,
        ["account_id", "offer_id"],
        T,
        T,
        [max_of("past_offer_conversion", F.lit(1))],
        direction="backward",
        inclusive=False,
        bucket_width=bucket_width,
    )


# ---------------------------------------------------------------- views


def past_offer_features(events: DataFrame) -> DataFrame:
    return with_past_activity(labels.receipts(events), events).select(
        *KEY, "num_past_offers", "num_past_viewed", "total_past_amount", "total_past_reward"
    )


def time_since_last_offer(events: DataFrame) -> DataFrame:
    return with_time_since_last_offer(labels.receipts(events)).select(*KEY, "time_since_last_offer")


def past_offer_conversion(labelled: DataFrame) -> DataFrame:
    base = labelled.select(*KEY)
    return with_past_conversion(base, labelled).select(*KEY, "past_offer_conversion")


def modelling_dataset(
    labelled: DataFrame, events: DataFrame, offers: DataFrame, profiles: DataFrame, bucket_width: float | None = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Assemble the training table from labelled receipts (see
    labels.labelled_receipts, ideally staged) and the cleaned tables."""
    base = labelled.select(*KEY)
    rows = side_by_side(
        KEY,
        [
            labelled.select(*KEY, "target"),
            with_past_activity(base, events, bucket_width=bucket_width),
            with_time_since_last_offer(base, bucket_width),
            with_past_conversion(base, labelled, bucket_width),
        ],
    )

    offer_dim = offers.select(
        F.col("id").alias("__offer_key"),
        *ingest.OFFER_COLUMNS,
        *[c.alias(n) for n, c in derived.channel_columns(F.col("channels")).items()],
    )
    profile_dim = profiles.select(
        F.col("id").alias("__profile_key"),
        *ingest.PROFILE_COLUMNS,
        *[c.alias(n) for n, c in derived.calendar_columns(F.col("registered_on")).items()],
    )
    joined = rows.join(offer_dim, rows["offer_id"] == offer_dim["__offer_key"], "left").join(
        profile_dim, rows["account_id"] == profile_dim["__profile_key"], "left"
    )
    return joined.withColumn("event", F.lit(RECEIVED)).select(*DATASET_COLUMNS)


# ---------------------------------------------------------------- jobs


def write_dataset(
    events: DataFrame,
    offers: DataFrame,
    profiles: DataFrame,
    labelled_path: str,
    write: Callable[[DataFrame], DataFrame],
    rows_of: Callable[..., DataFrame] = modelling_dataset,
) -> DataFrame:
    """Label the receipts, write them, and hand the rows made of them to ``write``.

    The log is dealt out by account once; labels and features then work on each
    account's rows where they lie.  ``rows_of`` takes the arguments of
    ``modelling_dataset`` for a part of the accounts.  ``write`` must write the rows, as
    what they are computed from is dropped afterwards.
    """
    with dealt_by_account(events) as parts:
        labelled = [labels.labelled_receipts(rows, offers, width).persist(StorageLevel.DISK_ONLY) for rows, width in parts]
        tables.write_table(reduce(DataFrame.unionByName, labelled), labelled_path)
        made = [rows_of(done, rows, offers, profiles, width) for done, (rows, width) in zip(labelled, parts, strict=True)]
        out = write(reduce(DataFrame.unionByName, made))
        for done in labelled:
            done.unpersist()
    return out


def clean_and_write(
    spark: SparkSession, source_dir: str, paths: ingest.Paths, path: str, rows_of: Callable[..., DataFrame] = modelling_dataset
) -> DataFrame:
    """Clean the raw tables and write the rows made of them at ``path`` (see ``write_dataset``)."""
    events = ingest.run_clean_events(spark, source_dir, paths)
    offers = ingest.run_clean_offers(spark, source_dir, paths)
    profiles = ingest.run_clean_profiles(spark, source_dir, paths)
    write = lambda rows: tables.stage(spark, rows, path)
    return write_dataset(events, offers, profiles, f"{paths.run_root}/labelled_receipts", write, rows_of)


def build_dataset(spark: SparkSession, source_dir: str, paths: ingest.Paths) -> DataFrame:
    """Clean, label, build and write the modelling dataset."""
    return clean_and_write(spark, source_dir, paths, paths.dataset)


def load_dataset(spark: SparkSession, source_dir: str) -> tuple[DataFrame, ingest.Paths]:
    paths = ingest.paths_for(spark, source_dir)
    return build_dataset(spark, source_dir, paths), paths


def modelling_dataset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct receipt with its target and point-in-time features."""
    return load_dataset(spark, source_dir)[0]


def past_offer_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of each receipt's account up to one hour before it."""
    paths = ingest.paths_for(spark, source_dir)
    return past_offer_features(ingest.run_clean_events(spark, source_dir, paths))


def time_since_last_offer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours between each receipt and the account's previous receipt."""
    paths = ingest.paths_for(spark, source_dir)
    return time_since_last_offer(ingest.run_clean_events(spark, source_dir, paths))


def past_offer_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts of offers the account already converted on earlier."""
    paths = ingest.paths_for(spark, source_dir)
    events = ingest.run_clean_events(spark, source_dir, paths)
    offers = ingest.run_clean_offers(spark, source_dir, paths)
    labelled = tables.stage(
        spark, labels.labelled_receipts(events, offers), f"{paths.run_root}/labelled_receipts"
    )
    return past_offer_conversion(labelled)


def calendar_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar features of each cleaned profile's registration day."""
    paths = ingest.paths_for(spark, source_dir)
    return calendar_features(ingest.run_clean_profiles(spark, source_dir, paths))


def channel_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel flags and counts of each catalogue offer."""
    return channel_features(tables.read_offer_catalog(spark, source_dir))
