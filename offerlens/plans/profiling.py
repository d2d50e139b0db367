"""Profiling tables: the exploratory analysis of the test, as DataFrames.

Counts, histograms, summary statistics, box-plot statistics, two-way tables,
binned joint distributions, correlations and data-quality checks.  Every
table is an aggregation with map-side combine; nothing gathers raw rows on
one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.functions import cleaning as C
from offerlens.functions import derived, stats
from offerlens.operators.pit import count_of, min_of, point_in_time_scan
from offerlens.plans import features, ingest, labels
from offerlens.sources import tables

T = "time_since_test_start"


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _share(n: F.Column, total: F.Column) -> F.Column:
    return F.try_divide(n.cast("double"), total.cast("double"))


def _with_total_share(counts: DataFrame, n_col: str = "n") -> DataFrame:
    """Add share = n / sum(n) over an already aggregated (small) table."""
    total = counts.agg(F.sum(n_col).alias("__total"))
    return counts.join(F.broadcast(total), how="inner").withColumn(
        "share", _share(F.col(n_col), F.col("__total"))
    ).drop("__total")


# ---------------------------------------------------------------- raw audits


def event_mix(raw_events: DataFrame) -> DataFrame:
    """Rows per raw event spelling and the valid name it normalises to."""
    return raw_events.groupBy(F.col("event").alias("raw_event")).agg(
        F.count(F.lit(1)).alias("n")
    ).select("raw_event", C.normalise_event(F.col("raw_event")).alias("event"), "n")


def repeated_event_rows(raw_events: DataFrame) -> DataFrame:
    """Per raw event value: rows, distinct rows and exact repeats."""
    full = raw_events.groupBy(
        "event",
        "account_id",
        T,
        F.col("value.amount").alias("a"),
        F.col("value.`offer id`").alias("o1"),
        F.col("value.offer_id").alias("o2"),
        F.col("value.reward").alias("r"),
    ).agg(F.count(F.lit(1)).alias("__c"))
    return full.groupBy("event").agg(
        F.sum("__c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        "event",
        F.col("rows").cast("long").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
    )


def offer_id_conflicts(raw_events: DataFrame) -> DataFrame:
    """How often both offer-id fields are set and how often they disagree."""
    a, b = F.col("value.`offer id`"), F.col("value.offer_id")
    both = a.isNotNull() & b.isNotNull()
    return raw_events.agg(
        _count_if(a.isNotNull() | b.isNotNull()).alias("rows_with_either"),
        _count_if(both).alias("rows_with_both"),
        _count_if(both & (a != b)).alias("raw_disagree"),
        _count_if(both & (F.lower(F.trim(a)) != F.lower(F.trim(b)))).alias("disagree"),
    )


def age_frequency(raw_profiles: DataFrame) -> DataFrame:
    return raw_profiles.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def registration_date_range(raw_profiles: DataFrame) -> DataFrame:
    day = C.parse_yyyymmdd(F.col("registered_on"))
    missing = F.col("registered_on").isNull() | (F.trim(F.col("registered_on")) == "")
    return raw_profiles.agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(missing).alias("n_missing"),
        _count_if(~missing & day.isNull()).alias("n_unparseable"),
    )


def duplicate_profile_ids(raw_profiles: DataFrame) -> DataFrame:
    """Ids stored more than once: rows and distinct versions."""
    versions = raw_profiles.groupBy(
        "id", "gender", "age", "registered_on", "credit_card_limit"
    ).agg(F.count(F.lit(1)).alias("__c"))
    return (
        versions.groupBy("id")
        .agg(F.sum("__c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .select("id", F.col("n_rows").cast("long").alias("n_rows"), "n_versions")
    )


def offer_type_counts(offers: DataFrame) -> DataFrame:
    return offers.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("distinct_offers")
    )


def profile_gender_counts(profiles: DataFrame) -> DataFrame:
    counts = profiles.groupBy("gender").agg(F.count(F.lit(1)).alias("n"))
    return _with_total_share(counts)


# ---------------------------------------------------------------- histograms


def histogram(df: DataFrame, value: str, width: float, out: str = "bin_start") -> DataFrame:
    """Counts per fixed-width bin floor(x / width) * width; nulls one bin."""
    w = float(width)
    b = (F.floor(F.col(value) / F.lit(w)) * F.lit(w)).cast("double")
    return df.groupBy(b.alias(out)).agg(F.count(F.lit(1)).alias("n"))


def credit_limit_histogram(profiles: DataFrame, width: float = 5000.0) -> DataFrame:
    return histogram(profiles, "credit_card_limit", width)


def amount_histogram(events: DataFrame, width: float = 10.0) -> DataFrame:
    return histogram(events.where(F.col("amount").isNotNull()), "amount", width)


def amount_describe(events: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max of amounts."""
    amounts = events.where(F.col("amount").isNotNull())
    moments = amounts.agg(
        F.count("amount").alias("n"),
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("std"),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
    )
    q = stats.exact_percentiles(amounts, [], "amount", [0.25, 0.5, 0.75]).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("p75"),
    )
    return moments.join(q, how="inner").select(
        "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max"
    )


def approx_amount_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles 1..99 of amounts from one streaming quantile sketch."""
    probs = [p / 100.0 for p in range(1, 100)]
    amounts = events.where(F.col("amount").isNotNull())
    sketch = amounts.agg(
        F.percentile_approx("amount", probs, accuracy).alias("__q"),
        F.count(F.lit(1)).alias("n"),
    )
    return sketch.select(
        F.posexplode(F.array(*[F.lit(i) for i in range(1, 100)])).alias("__i", "p"),
        "__q",
        "n",
    ).select(F.col("p").cast("int").alias("p"), F.col("__q")[F.col("__i")].alias("value"), "n")


# ---------------------------------------------------------------- merged-log tables


def box_amount_by_gender(merged: DataFrame) -> DataFrame:
    return stats.box_stats(merged, ["gender"], "amount")


def box_age_by_gender(merged: DataFrame) -> DataFrame:
    return stats.box_stats(merged, ["gender"], "age")


def box_limit_by_offer_type(merged: DataFrame) -> DataFrame:
    return stats.box_stats(merged, ["offer_type"], "credit_card_limit", bucket_width=1000.0)


def channels_by_event_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy(
        derived.channel_set(F.col("channels")).alias("channel_set"), "event"
    ).agg(F.count(F.lit(1)).alias("n"))


def offer_type_by_event_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy("offer_type", "event").agg(F.count(F.lit(1)).alias("n"))


def gender_by_offer_type_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy("gender", "offer_type").agg(F.count(F.lit(1)).alias("n"))


def amount_vs_limit_bins(merged: DataFrame, amount_width=10.0, limit_width=5000.0) -> DataFrame:
    rows = merged.where(F.col("amount").isNotNull() & F.col("credit_card_limit").isNotNull())
    return rows.groupBy(
        "gender",
        (F.floor(F.col("credit_card_limit") / limit_width) * limit_width).cast("double").alias("limit_bin"),
        (F.floor(F.col("amount") / amount_width) * amount_width).cast("double").alias("amount_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))


def amount_vs_age_bins(merged: DataFrame, amount_width=10.0, age_width=5) -> DataFrame:
    rows = merged.where(F.col("amount").isNotNull() & F.col("age").isNotNull())
    return rows.groupBy(
        "gender",
        (F.floor(F.col("age") / F.lit(age_width)) * F.lit(age_width)).cast("long").alias("age_bin"),
        (F.floor(F.col("amount") / amount_width) * amount_width).cast("double").alias("amount_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- clean-log tables


def offer_event_funnel(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("offer_id").isNotNull())
    counts = rows.groupBy("offer_id").agg(
        _count_if(F.col("event") == C.RECEIVED).alias("received"),
        _count_if(F.col("event") == C.VIEWED).alias("viewed"),
        _count_if(F.col("event") == C.COMPLETED).alias("completed"),
    )
    return funnel_rates(counts)


def funnel_rates(counts: DataFrame) -> DataFrame:
    rec = F.when(F.col("received") > 0, F.col("received").cast("double"))
    return counts.select(
        "offer_id",
        "received",
        "viewed",
        "completed",
        (F.col("viewed") / rec).alias("view_rate"),
        (F.col("completed") / rec).alias("completion_rate"),
    )


def offer_reward_cost(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("offer_id").isNotNull())
    done = F.col("event") == C.COMPLETED
    agg = rows.groupBy("offer_id").agg(
        _count_if(F.col("event") == C.RECEIVED).alias("received"),
        _count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.col("reward"))), F.lit(0.0)).alias("total_reward"),
    )
    return agg.withColumn(
        "reward_per_receipt",
        F.when(F.col("received") > 0, F.col("total_reward") / F.col("received")),
    )


def account_activity_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("account_id").agg(
        _count_if(F.col("event") == C.RECEIVED).alias("received"),
        _count_if(F.col("event") == C.VIEWED).alias("viewed"),
        _count_if(F.col("event") == C.COMPLETED).alias("completed"),
        _count_if(F.col("event") == C.TRANSACTION).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.sum("reward").alias("total_reward"),
        F.min(T).alias("first_time"),
        F.max(T).alias("last_time"),
    )


def offer_receipts_by_time(events: DataFrame) -> DataFrame:
    rows = events.where((F.col("event") == C.RECEIVED) & F.col("offer_id").isNotNull())
    per_account = rows.groupBy(T, "offer_id", "account_id").agg(F.count(F.lit(1)).alias("__c"))
    return per_account.groupBy(T, "offer_id").agg(
        F.sum("__c").cast("long").alias("receipts"), F.count(F.lit(1)).alias("accounts")
    )


def approx_distinct_accounts_per_offer(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = events.where(F.col("offer_id").isNotNull() & F.col("account_id").isNotNull())

    def acc(ev):
        return F.approx_count_distinct(F.when(F.col("event") == ev, F.col("account_id")), rsd)

    return rows.groupBy("offer_id").agg(
        acc(C.RECEIVED).alias("received_accounts"),
        acc(C.VIEWED).alias("viewed_accounts"),
        acc(C.COMPLETED).alias("completed_accounts"),
    )


def orphan_reference_counts(events: DataFrame, profiles: DataFrame, offers: DataFrame) -> DataFrame:
    p = profiles.select(F.col("id").alias("__pid")).distinct()
    o = offers.select(F.col("id").alias("__oid")).distinct()
    j = events.join(p, events["account_id"] == p["__pid"], "left").join(
        o, events["offer_id"] == o["__oid"], "left"
    )
    return j.groupBy("event").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(F.col("__pid").isNull()).alias("no_profile"),
        _count_if(F.col("offer_id").isNotNull() & F.col("__oid").isNull()).alias("unknown_offer"),
        _count_if(F.col("offer_id").isNull()).alias("no_offer"),
    )


def transaction_preview(events: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` purchases by account id descending, time ascending (top-k)."""
    top = (
        events.where(F.col("event") == C.TRANSACTION)
        .orderBy(F.col("account_id").desc(), F.col(T).asc())
        .limit(n)
        .select("account_id", T, "amount")
    )
    # The window sees only the n rows kept by the top-k.
    w = F.row_number().over(Window.orderBy(F.col("account_id").desc(), F.col(T).asc()))
    return top.select(w.cast("int").alias("rank"), "account_id", T, "amount")


def top_accounts_by_events(events: DataFrame, n: int = 10) -> DataFrame:
    per_account = events.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("event") == C.TRANSACTION).alias("n_transactions"),
    )
    total = events.agg(F.count(F.lit(1)).alias("__total"))
    top = per_account.orderBy(F.col("n_rows").desc(), F.col("account_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("account_id").asc()))
    return top.join(F.broadcast(total), how="inner").select(
        rank.cast("int").alias("rank"),
        "account_id",
        "n_rows",
        "n_transactions",
        _share(F.col("n_rows"), F.col("__total")).alias("share"),
    )


# ---------------------------------------------------------------- label tables


def offer_response_times(events: DataFrame) -> DataFrame:
    """Per offer: receipts, how many were viewed / completed at or after the
    receipt, and exact median hours to the first view and completion."""
    data = events.where(F.col("event").isin(C.VIEWED, C.COMPLETED)).select(
        "account_id", "offer_id", "event", T
    )
    r = point_in_time_scan(
        data,
        labels.receipts(events),
        ["account_id", "offer_id"],
        T,
        T,
        [
            min_of("view_time", F.when(F.col("event") == C.VIEWED, F.col(T))),
            min_of("completion_time", F.when(F.col("event") == C.COMPLETED, F.col(T))),
        ],
        direction="forward",
        inclusive=True,
    )
    r = r.withColumn("__to_view", F.col("view_time") - F.col(T)).withColumn(
        "__to_complete", F.col("completion_time") - F.col(T)
    )
    counts = r.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count("view_time").alias("viewed"),
        F.count("completion_time").alias("completed"),
    )
    mv = stats.exact_percentiles(r, ["offer_id"], "__to_view", [0.5]).select(
        F.col("offer_id").alias("__o1"), F.col("value").alias("median_hours_to_view")
    )
    mc = stats.exact_percentiles(r, ["offer_id"], "__to_complete", [0.5]).select(
        F.col("offer_id").alias("__o2"), F.col("value").alias("median_hours_to_complete")
    )
    return (
        counts.join(mv, counts["offer_id"].eqNullSafe(mv["__o1"]), "left")
        .join(mc, counts["offer_id"].eqNullSafe(mc["__o2"]), "left")
        .select("offer_id", "receipts", "viewed", "completed", "median_hours_to_view", "median_hours_to_complete")
    )


def conversion_rate_by_offer(labelled: DataFrame, offers: DataFrame) -> DataFrame:
    per_offer = labelled.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("receipts"), _count_if(F.col("target") == 1).alias("conversions")
    )
    t = labels.offer_types(offers)
    return per_offer.join(t, per_offer["offer_id"] == t["__type_key"], "left").select(
        "offer_id",
        F.col("__offer_type").alias("offer_type"),
        "receipts",
        "conversions",
        (F.col("conversions") / F.col("receipts")).alias("conversion_rate"),
    )


def repeat_receipt_conversion(labelled: DataFrame) -> DataFrame:
    """Conversion rate of receipts by how often the same offer reached the
    same account before (strictly earlier receipt times).

    The earlier-receipt count is a backward point-in-time scan over the
    distinct receipts keyed by (account, offer), so an account holding a large
    share of the log is spread over many tasks instead of one window
    partition.  Receipts without an offer id cannot repeat an offer and fall
    into a null group; the final grouping is a small map-side-combined
    aggregate with one row per repeat count.
    """
    earlier = labelled.select("account_id", "offer_id", labels.T)
    counted = point_in_time_scan(
        earlier,
        labelled.select("account_id", "offer_id", labels.T, "target"),
        ["account_id", "offer_id"],
        labels.T,
        labels.T,
        [count_of("__before", F.lit(1))],
        direction="backward",
        inclusive=False,
    )
    prior = F.when(F.col("offer_id").isNotNull(), F.col("__before")).cast("long")
    return counted.groupBy(prior.alias("prior_sends")).agg(
        F.count(F.lit(1)).alias("receipts"),
        _count_if(F.col("target") == 1).alias("conversions"),
    ).withColumn("conversion_rate", F.col("conversions") / F.col("receipts"))


def channel_conversion_rates(labelled: DataFrame, offers: DataFrame) -> DataFrame:
    """Conversion rate of the receipts of offers sent on each channel.

    A receipt counts once for every channel its offer uses.  All four channels
    are summed in one global aggregate (partial per task, a single row
    shuffled) and then unpivoted, so the plan never multiplies the receipts.
    Receipts of offers missing from the catalogue count for no channel.
    """
    flags = offers.select(
        F.col("id").alias("__chan_key"),
        *[derived.has_channel(F.col("channels"), n).alias(f"__{n}") for n in derived.CHANNELS],
    )
    r = labelled.select("offer_id", "target")
    r = r.join(flags, r["offer_id"] == flags["__chan_key"], "left")
    aggs = []
    for n in derived.CHANNELS:
        on = F.coalesce(F.col(f"__{n}"), F.lit(False))
        aggs += [
            _count_if(on).alias(f"__r_{n}"),
            _count_if(on & (F.col("target") == 1)).alias(f"__c_{n}"),
        ]
    wide = r.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("channel"),
                F.col(f"__r_{n}").alias("receipts"),
                F.col(f"__c_{n}").alias("conversions"),
            )
            for n in derived.CHANNELS
        ]
    )
    return wide.select(F.inline(rows)).withColumn(
        "conversion_rate", F.try_divide(F.col("conversions"), F.col("receipts"))
    )


# ---------------------------------------------------------------- dataset tables

CORRELATION_COLUMNS = [
    "age",
    "credit_card_limit",
    "discount_value",
    "duration",
    "email",
    "min_value",
    "mobile",
    "num_past_offers",
    "num_past_viewed",
    "past_offer_conversion",
    "qtd_canais",
    "registered_on_cos",
    "registered_on_seno",
    "social",
    "target",
    "time_since_last_offer",
    "time_since_test_start",
    "total_past_amount",
    "total_past_reward",
    "web",
]


def correlation_matrix(dataset: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson r for every unordered column pair.

    One pass over the rows: each task multiplies its matrix of values with itself and
    with the mask of present values, and sends a few sums for each pair.  Values are
    taken relative to those of one row, so large means cost no digits.  Zero variance
    or fewer than two rows give null, never an error.
    """
    cols = sorted(columns)
    rows = dataset.select(*[F.col(c).cast("double").alias(c) for c in cols])
    origin = np.nan_to_num(np.array(rows.first() or [0.0] * len(cols), float))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            x = batch.to_numpy(float) - origin
            present = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            total += np.stack([present.T @ present, x.T @ present, (x * x).T @ present, x.T @ x])
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    found = rows.mapInPandas(sums, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    cells = np.zeros(4 * len(cols) ** 2)
    cells[found["at"]] = found["value"]
    n, first, square, product = cells.reshape(4, len(cols), len(cols))
    out = []
    for i, j in combinations(range(len(cols)), 2):
        spread = [n[i, j] * square[a, b] - first[a, b] ** 2 for a, b in ((i, j), (j, i))]
        varies = n[i, j] >= 2 and min(s - 1e-12 * n[i, j] * square[a, b] for s, (a, b) in zip(spread, ((i, j), (j, i)), strict=True)) > 0
        r = (n[i, j] * product[i, j] - first[i, j] * first[j, i]) / np.sqrt(spread[0] * spread[1]) if varies else None
        out.append((cols[i], cols[j], int(n[i, j]), None if r is None else float(r)))
    return dataset.sparkSession.createDataFrame(out, "col_a string, col_b string, n long, r double")


def feature_null_counts(dataset: DataFrame) -> DataFrame:
    fields = dataset.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in fields:
        c = F.col(f.name)
        missing = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(_count_if(missing).alias(f"__null_{f.name}"))
    wide = dataset.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"__null_{f.name}").alias("n_null"))
            for f in fields
        ]
    )
    return wide.select("__n", F.explode(rows).alias("__r")).select(
        F.col("__r.column_name").alias("column_name"),
        F.col("__n").alias("n_rows"),
        F.col("__r.n_null").alias("n_null"),
        _share(F.col("__r.n_null"), F.col("__n")).alias("null_share"),
    )


def age_band() -> F.Column:
    """Decade of the age as text, 'unknown' without one."""
    return F.when(
        F.col("age").isNotNull(), (F.floor(F.col("age") / 10) * 10).cast("long").cast("string")
    ).otherwise(F.lit("unknown"))


def segment_conversion_rates(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("gender", age_band().alias("age_band"), "offer_type").agg(
        F.count(F.lit(1)).alias("receipts"), _count_if(F.col("target") == 1).alias("converted")
    ).withColumn("rate", F.col("converted") / F.col("receipts"))


# ---------------------------------------------------------------- jobs


def _paths(spark, source_dir):
    return ingest.paths_for(spark, source_dir)


# Reports read the raw tables through the cleaning rules and write nothing, so a scan
# reads only the columns that its report needs.


def _events(spark, source_dir):
    return ingest.clean_events(tables.read_offer_events(spark, source_dir))


def _profiles(spark, source_dir):
    return ingest.clean_profiles(tables.read_customer_profiles(spark, source_dir))


def _merged(spark, source_dir):
    offers = ingest.clean_offers(tables.read_offer_catalog(spark, source_dir))
    return ingest.merge_event_log(_events(spark, source_dir), offers, _profiles(spark, source_dir))


def event_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw event spellings, their valid names and row counts."""
    return event_mix(tables.read_offer_events(spark, source_dir))


def repeated_event_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats in the raw log per stored event value."""
    return repeated_event_rows(tables.read_offer_events(spark, source_dir))


def offer_id_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreement of the two offer-id payload fields."""
    return offer_id_conflicts(tables.read_offer_events(spark, source_dir))


def age_frequency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each raw age value."""
    return age_frequency(tables.read_customer_profiles(spark, source_dir))


def registration_date_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range of parseable registration days and counts of bad ones."""
    return registration_date_range(tables.read_customer_profiles(spark, source_dir))


def duplicate_profile_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile ids stored more than once."""
    return duplicate_profile_ids(tables.read_customer_profiles(spark, source_dir))


def offer_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue offers per offer type."""
    return offer_type_counts(tables.read_offer_catalog(spark, source_dir))


def profile_gender_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender categories among cleaned profiles."""
    return profile_gender_counts(_profiles(spark, source_dir))


def credit_limit_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of credit card limits, 5000-wide bins."""
    return credit_limit_histogram(_profiles(spark, source_dir))


def amount_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of purchase amounts, 10-wide bins."""
    return amount_histogram(_events(spark, source_dir))


def amount_describe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of purchase amounts."""
    return amount_describe(_events(spark, source_dir))


def approx_amount_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate amount percentiles 1..99."""
    return approx_amount_percentiles(_events(spark, source_dir))


def box_amount_by_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of amounts per gender."""
    return box_amount_by_gender(_merged(spark, source_dir))


def box_age_by_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of age per gender over event rows."""
    return box_age_by_gender(_merged(spark, source_dir))


def box_limit_by_offer_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics of credit limit per offer type over event rows."""
    return box_limit_by_offer_type(_merged(spark, source_dir))


def channels_by_event_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel set against event type."""
    return channels_by_event_counts(_merged(spark, source_dir))


def offer_type_by_event_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offer type against event type."""
    return offer_type_by_event_counts(_merged(spark, source_dir))


def gender_by_offer_type_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender against offer type."""
    return gender_by_offer_type_counts(_merged(spark, source_dir))


def amount_vs_limit_bins_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joint bins of amount and credit limit per gender."""
    return amount_vs_limit_bins(_merged(spark, source_dir))


def amount_vs_age_bins_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joint bins of amount and age per gender."""
    return amount_vs_age_bins(_merged(spark, source_dir))


def offer_event_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts, views, completions and rates per offer."""
    return offer_event_funnel(_events(spark, source_dir))


def offer_reward_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewards paid per offer, in total and per receipt."""
    return offer_reward_cost(_events(spark, source_dir))


def account_activity_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One activity row per account."""
    return account_activity_summary(_events(spark, source_dir))


def offer_receipts_by_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts and recipients per send time and offer."""
    return offer_receipts_by_time(_events(spark, source_dir))


def approx_distinct_accounts_per_offer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct accounts per offer and event."""
    return approx_distinct_accounts_per_offer(_events(spark, source_dir))


def orphan_reference_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events without profile or with unknown or missing offer, per event."""
    offers = ingest.clean_offers(tables.read_offer_catalog(spark, source_dir))
    return orphan_reference_counts(_events(spark, source_dir), _profiles(spark, source_dir), offers)


def transaction_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First twenty purchases by account descending, time ascending."""
    return transaction_preview(_events(spark, source_dir))


def top_accounts_by_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest accounts and their share of the log."""
    return top_accounts_by_events(_events(spark, source_dir))


def offer_response_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per offer: matched views and completions and median hours to each."""
    # Several scans look up the same log, so it is written once.
    return offer_response_times(ingest.run_clean_events(spark, source_dir, _paths(spark, source_dir)))


def conversion_rate_by_offer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate per offer over all receipts."""
    paths = _paths(spark, source_dir)
    events = ingest.run_clean_events(spark, source_dir, paths)
    offers = ingest.run_clean_offers(spark, source_dir, paths)
    return conversion_rate_by_offer(labels.labelled_receipts(events, offers), offers)


def correlation_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise-complete correlations of the dataset's twenty numeric columns."""
    return correlation_matrix(features.load_dataset(spark, source_dir)[0])


def feature_null_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the modelling dataset."""
    return feature_null_counts(features.load_dataset(spark, source_dir)[0])


def segment_conversion_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate per gender, age band and offer type."""
    return segment_conversion_rates(features.load_dataset(spark, source_dir)[0])


def repeat_receipt_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate by the number of earlier sends of the same offer."""
    paths = _paths(spark, source_dir)
    events = ingest.run_clean_events(spark, source_dir, paths)
    offers = ingest.run_clean_offers(spark, source_dir, paths)
    return repeat_receipt_conversion(labels.labelled_receipts(events, offers))


def channel_conversion_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate per offer channel."""
    paths = _paths(spark, source_dir)
    events = ingest.run_clean_events(spark, source_dir, paths)
    offers = ingest.run_clean_offers(spark, source_dir, paths)
    return channel_conversion_rates(labels.labelled_receipts(events, offers), offers)
