"""What offers brought in: purchases credited to offers, and buying against a control group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.functions.cleaning import RECEIVED, TRANSACTION, VIEWED
from offerlens.operators.pit import max_of, point_in_time_scan
from offerlens.plans import ingest
from offerlens.sources import tables

T = "time_since_test_start"


def live_spans(events: DataFrame, offers: DataFrame) -> DataFrame:
    """When an offer may prompt purchases: account_id, offer_id, seen, until.

    A span starts when the account views the offer and ends when the offer
    expires, counted from its latest receipt up to the view.  That receipt gives the
    longest span, so earlier ones need no span of their own.
    """
    seen = events.where(F.col("event") == VIEWED).select("account_id", "offer_id", F.col(T).alias("seen")).distinct()
    received = events.where(F.col("event") == RECEIVED).select("account_id", "offer_id", T)
    spans = point_in_time_scan(received, seen, ["account_id", "offer_id"], T, "seen", [max_of("received", F.col(T))], direction="backward", inclusive=True)
    hours = offers.select(F.col("id").alias("offer_id"), (24 * F.col("duration")).alias("hours"))
    spans = spans.join(hours, "offer_id").withColumn("until", F.col("received") + F.col("hours"))
    return spans.where(F.col("seen") <= F.col("until")).select("account_id", "offer_id", "seen", "until")


def revenue_attribution(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Purchases credited to the offer viewed last among those live at the time.

    One row per catalogue offer and one with null offer_id for purchases without a live
    offer: purchases, buyers (distinct accounts) and amount.  Purchases of an account at
    one time are first added up, so an account joins its spans with at most one row for each
    distinct time, however many purchases it has.
    """
    moments = events.where(F.col("event") == TRANSACTION).groupBy("account_id", T).agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    spans = live_spans(events, offers)
    live = (F.col("m.account_id") == F.col("s.account_id")) & F.col(f"m.{T}").between(F.col("s.seen"), F.col("s.until"))
    latest = F.min(F.struct(-F.col("s.seen"), F.col("s.offer_id").alias("offer_id")))["offer_id"]
    credited = moments.alias("m").join(spans.alias("s"), live).groupBy("m.account_id", f"m.{T}").agg(latest.alias("offer_id"))
    found = moments.join(credited, ["account_id", T], "left").groupBy("offer_id", "account_id").agg(F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount"))
    found = found.groupBy("offer_id").agg(F.sum("purchases").alias("purchases"), F.count("*").alias("buyers"), F.sum("amount").alias("amount"))
    wanted = offers.select(F.col("id").alias("wanted")).union(offers.sparkSession.createDataFrame([(None,)], "wanted string"))
    zero = {c: F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (("purchases", "long"), ("buyers", "long"), ("amount", "double"))}
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("offer_id")), "left").select(F.col("wanted").alias("offer_id"), *zero.values())


def uplift_by_wave(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Buying rate of accounts sent an offer in a wave against accounts sent nothing in it.

    A wave is a distinct receipt time and lasts until the next.  Control groups are counted
    by subtraction: all accounts less those that received something, so accounts are
    never paired with waves.
    """
    known = profiles.select(F.col("id").alias("account_id")).distinct()
    received = events.where(F.col("event") == RECEIVED).select(F.col(T).alias("wave"), "account_id", "offer_id").distinct()
    bought = events.where(F.col("event") == TRANSACTION).select(T, "account_id").distinct()
    # One row for each distinct time of the log, which does not grow with its accounts.
    times = bought.select(F.col(T).alias("at"), F.lit(None).cast("double").alias("starts")).union(received.select("wave", "wave")).groupBy("at").agg(F.max("starts").alias("starts"))
    times = times.select("at", F.last("starts", ignorenulls=True).over(Window.orderBy("at")).alias("wave")).where("wave is not null")
    buyers = bought.join(times, bought[T] == times["at"]).select("wave", "account_id").distinct().join(known, "account_id", "left_semi").withColumn("buys", F.lit(1))
    received = received.join(known, "account_id", "left_semi")

    treated = received.select("wave", "account_id").distinct().join(buyers, ["wave", "account_id"], "left")
    treated = treated.groupBy("wave").agg(F.count("*").alias("treated"), F.count("buys").alias("treated_buyers"))
    control = treated.join(buyers.groupBy("wave").agg(F.count("*").alias("buyers")), "wave", "left").crossJoin(F.broadcast(known.agg(F.count("*").alias("known"))))
    control = control.select("wave", (F.col("known") - F.col("treated")).alias("control_accounts"), (F.coalesce("buyers", F.lit(0)) - F.col("treated_buyers")).alias("control_buyers"))

    sent = received.where("offer_id is not null").join(buyers, ["wave", "account_id"], "left").groupBy("wave", "offer_id").agg(F.count("*").alias("accounts"), F.count("buys").alias("buyers"))
    p, q = F.col("buyers") / F.col("accounts"), F.try_divide("control_buyers", "control_accounts")
    rows = sent.join(control, "wave").select("wave", "offer_id", "accounts", "control_accounts", p.alias("buy_rate"), q.alias("control_buy_rate"))
    error = lambda rate, n: F.try_divide(F.col(rate) * (1 - F.col(rate)), F.col(n))
    return rows.select(
        "*",
        (F.col("buy_rate") - F.col("control_buy_rate")).alias("uplift"),
        F.sqrt(error("buy_rate", "accounts") + error("control_buy_rate", "control_accounts")).alias("std_error"),
    )


# ---------------------------------------------------------------- jobs


def offer_revenue_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that each offer prompted, and revenue that came without one."""
    events = ingest.run_clean_events(spark, source_dir, ingest.paths_for(spark, source_dir))
    return revenue_attribution(events, tables.read_offer_catalog(spark, source_dir))


def offer_uplift_by_wave_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each offer raised the share of accounts that buy, wave by wave."""
    events = ingest.run_clean_events(spark, source_dir, ingest.paths_for(spark, source_dir))
    return uplift_by_wave(events, ingest.clean_profiles(tables.read_customer_profiles(spark, source_dir)))
