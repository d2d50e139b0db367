"""Ingest: clean the three raw tables and join them into the merged event log.

Every cleaner is a row-wise projection (no shuffle) except the profile
de-duplication, which is one hash aggregate by id with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens import config
from offerlens.functions import cleaning as C
from offerlens.sources import tables

OFFER_COLUMNS = ["offer_type", "min_value", "discount_value", "duration", "channels"]
PROFILE_COLUMNS = ["gender", "age", "registered_on", "credit_card_limit"]
EVENT_COLUMNS = [
    "account_id",
    "event",
    "time_since_test_start",
    "amount",
    "offer_id",
    "reward",
]
VALID_OFFER_TYPES = ("bogo", "discount", "informational")


# ---------------------------------------------------------------- offers


def clean_offers(offers: DataFrame) -> DataFrame:
    """The offer cleaner is the identity: values and list order are kept."""
    return offers.select("id", "offer_type", "min_value", "discount_value", "duration", "channels")


def offer_validation_report(offers: DataFrame) -> DataFrame:
    """Rows of the catalogue that fail validation, with the reason.

    Checks: id present and unique, known offer type, email among the channels.
    Failing rows are reported, never dropped or merged.
    """
    id_count = offers.groupBy("id").agg(F.count(F.lit(1)).alias("id_rows"))
    checked = offers.join(id_count, offers["id"].eqNullSafe(id_count["id"]), "left").select(
        offers["*"], "id_rows"
    )
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("id").isNull(), F.lit("id is null")),
        F.when(F.col("id_rows") > 1, F.lit("id repeated")),
        F.when(
            ~F.coalesce(F.col("offer_type").isin(*VALID_OFFER_TYPES), F.lit(False)),
            F.lit("unknown offer_type"),
        ),
        F.when(
            ~F.coalesce(F.array_contains("channels", "email"), F.lit(False)),
            F.lit("email channel missing"),
        ),
    )
    return (
        checked.withColumn("reason", reasons)
        .where(F.col("reason") != "")
        .drop("id_rows")
    )


# ---------------------------------------------------------------- profiles


def _cleaned_profile_rows(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "id",
        C.clean_gender(F.col("gender")).alias("gender"),
        C.clean_age(F.col("age")).alias("age"),
        C.parse_yyyymmdd(F.col("registered_on")).alias("registered_on"),
        C.nan_to_null(F.col("credit_card_limit")).alias("credit_card_limit"),
    )


def _profile_versions(profiles: DataFrame) -> DataFrame:
    """Per id: one cleaned row (the largest, so the choice is deterministic)
    and whether the id has rows that differ after cleaning."""
    rows = _cleaned_profile_rows(profiles)
    body = F.struct(*[F.col(c) for c in PROFILE_COLUMNS])
    return rows.groupBy("id").agg(
        F.max(body).alias("hi"), F.min(body).alias("lo"), F.count(F.lit(1)).alias("n_rows")
    )


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """One cleaned row per account id.

    gender null becomes 'Nulo', age 118 becomes null, registered_on is parsed
    from yyyyMMdd text (anything else gives null), NaN limits become null.
    Exact repeats collapse; for ids with differing rows one of them is kept.
    """
    return _profile_versions(profiles).select("id", *[F.col(f"hi.{c}").alias(c) for c in PROFILE_COLUMNS])


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Ids whose raw rows disagree after cleaning."""
    return (
        _profile_versions(profiles)
        .where(~F.col("hi").eqNullSafe(F.col("lo")))
        .select("id", "n_rows")
    )


# ---------------------------------------------------------------- events


def _event_fields(events: DataFrame) -> DataFrame:
    return events.select(
        "account_id",
        F.col("event").alias("raw_event"),
        C.normalise_event(F.col("event")).alias("event"),
        "time_since_test_start",
        C.nan_to_null(F.col("value.amount")).alias("amount"),
        C.normalise_offer_id(
            F.coalesce(F.col("value.`offer id`"), F.col("value.offer_id"))
        ).alias("offer_id"),
        C.nan_to_null(F.col("value.reward")).alias("reward"),
    )


def _rejection_reason() -> F.Column:
    return (
        F.when(F.col("account_id").isNull(), F.lit("account_id is null"))
        .when(F.col("time_since_test_start").isNull(), F.lit("time is null"))
        .when(F.col("event").isNull(), F.lit("unknown event"))
    )


def clean_events(events: DataFrame) -> DataFrame:
    """One typed, flattened row per usable raw event (repeats stay).

    event names are normalised; the offer id is taken from either payload
    field, trimmed and lower-cased; NaN amounts and rewards become null.  Rows
    without account, time or a valid event go to the quarantine instead.
    """
    return (
        _event_fields(events)
        .where(_rejection_reason().isNull())
        .select(*EVENT_COLUMNS)
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """Raw rows that clean_events rejects, with the first reason found."""
    fields = _event_fields(events).withColumn("reason", _rejection_reason())
    return fields.where(F.col("reason").isNotNull()).select(
        "account_id",
        "raw_event",
        "time_since_test_start",
        "amount",
        "offer_id",
        "reward",
        "reason",
    )


# ---------------------------------------------------------------- merged log


def merge_event_log(events: DataFrame, offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every cleaned event with its offer's attributes and account's profile.

    Both joins are left joins on a dimension key, so no event is lost and the
    dimension ids are not kept.  The catalogue is tiny and Spark broadcasts it
    on its measured size; the profile join is a sort-merge join whose skewed
    partitions (a very active account) adaptive execution splits.
    """
    o = offers.select(F.col("id").alias("__offer_key"), *OFFER_COLUMNS)
    p = profiles.select(F.col("id").alias("__profile_key"), *PROFILE_COLUMNS)
    return (
        events.join(o, events["offer_id"] == o["__offer_key"], "left")
        .join(p, events["account_id"] == p["__profile_key"], "left")
        .select(*EVENT_COLUMNS, *OFFER_COLUMNS, *PROFILE_COLUMNS)
    )


# ---------------------------------------------------------------- jobs


class Paths:
    """Locations of the processed tables derived from one raw source.

    Tables a job stages live in a folder of their own per run, so a run never
    overwrites files that a DataFrame of another run (or an earlier call in
    the same session) is still reading.  The saved model and its metrics live
    at the source's root, where later runs find and reuse them.
    """

    def __init__(self, root: str, run_root: str | None = None):
        self.root = root
        run = run_root or root
        self.run_root = run
        self.offers = f"{run}/offers"
        self.offer_report = f"{run}/offers_validation"
        self.profiles = f"{run}/profiles"
        self.profile_conflicts = f"{run}/profiles_conflicts"
        self.events = f"{run}/events"
        self.quarantine = f"{run}/events_quarantine"
        self.merged = f"{run}/merged_events"
        self.dataset = f"{run}/modelling_dataset"
        self.split_all = f"{run}/split/all"
        self.train = f"{run}/split/train"
        self.test = f"{run}/split/test"
        self.model = f"{root}/model"
        self.metrics = f"{root}/metrics"


def paths_for(spark: SparkSession, source_dir: str) -> Paths:
    root = config.table_root(spark, source_dir)
    return Paths(root, config.run_root(root))


def run_clean_offers(spark: SparkSession, source_dir: str, paths: Paths) -> DataFrame:
    raw = tables.read_offer_catalog(spark, source_dir)
    tables.write_table(offer_validation_report(raw), paths.offer_report)
    return tables.stage(spark, clean_offers(raw), paths.offers)


def run_clean_profiles(spark: SparkSession, source_dir: str, paths: Paths) -> DataFrame:
    raw = tables.read_customer_profiles(spark, source_dir)
    tables.write_table(profile_conflicts(raw), paths.profile_conflicts)
    return tables.stage(spark, clean_profiles(raw), paths.profiles)


def run_clean_events(spark: SparkSession, source_dir: str, paths: Paths) -> DataFrame:
    raw = tables.read_offer_events(spark, source_dir)
    tables.write_table(quarantined_events(raw), paths.quarantine)
    # Partitioned by event type: label and feature scans each read only the
    # event types they need.
    return tables.stage(spark, clean_events(raw), paths.events, partition_by=["event"])


def run_merged_event_log(spark: SparkSession, source_dir: str, paths: Paths) -> DataFrame:
    events = run_clean_events(spark, source_dir, paths)
    offers = run_clean_offers(spark, source_dir, paths)
    profiles = run_clean_profiles(spark, source_dir, paths)
    return tables.stage(spark, merge_event_log(events, offers, profiles), paths.merged)


def clean_offers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the catalogue with its schema, report invalid rows, write it."""
    return run_clean_offers(spark, source_dir, paths_for(spark, source_dir))


def clean_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and de-duplicate profiles, report conflicting ids, write them."""
    return run_clean_profiles(spark, source_dir, paths_for(spark, source_dir))


def clean_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the event log, write the quarantine and the cleaned table."""
    return run_clean_events(spark, source_dir, paths_for(spark, source_dir))


def merged_event_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all three tables and write the merged event log."""
    return run_merged_event_log(spark, source_dir, paths_for(spark, source_dir))
