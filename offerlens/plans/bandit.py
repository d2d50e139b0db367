"""The next wave by Thompson sampling: one offer for each account.

In each segment (gender and age band) an offer's conversion rate is believed to follow a
Beta distribution of what was seen there.  Every account draws one rate for each offer and
gets the offer with the largest, so offers that convert are sent most and uncertain ones
are still tried.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.plans import features, ingest
from offerlens.plans.profiling import age_band
from offerlens.sources import tables

SEED = 42
SEGMENT = ["gender", "age_band"]


def send_plan(profiles: DataFrame, dataset: DataFrame, offers: DataFrame, seed: int = SEED) -> DataFrame:
    """One row for each account: account_id and the offer_id to send.

    An account's draws depend on its id, its segment's counts and ``seed`` alone, so order and
    file layout change nothing.  The catalogue must have an offer.
    """
    ids = sorted(r[0] for r in offers.select("id").distinct().collect())
    counts = dataset.groupBy("gender", age_band().alias("age_band"), "offer_id").agg(F.count("*").alias("n"), F.sum("target").alias("c"))
    seen = F.map_from_entries(F.collect_list(F.struct("offer_id", F.struct("n", "c"))))
    segments = counts.where(F.col("offer_id").isin(ids)).groupBy(*SEGMENT).agg(seen.alias("seen"))
    segments = segments.select(*[F.col(c).alias(f"__{c}") for c in SEGMENT], "seen")

    @F.pandas_udf("int")
    def choice(account: pd.Series, converted: pd.Series, others: pd.Series) -> pd.Series:
        draw = lambda a, c, o: np.random.default_rng([seed, crc32(a.encode()), len(a)]).beta(1 + c, 1 + o).argmax()
        return pd.Series([draw(*x) for x in zip(account, converted, others, strict=True)], dtype="int32")

    rows = profiles.select(F.col("id").alias("account_id"), "gender", age_band().alias("age_band"))
    rows = rows.join(segments, F.col("gender").eqNullSafe(F.col("__gender")) & (F.col("age_band") == F.col("__age_band")), "left")
    catalogue = F.array(*map(F.lit, ids))
    found = lambda of: F.transform(catalogue, lambda o: F.coalesce(of(F.element_at("seen", o)), F.lit(0)))
    chosen = choice("account_id", found(lambda x: x["c"]), found(lambda x: x["n"] - x["c"]))
    return rows.select("account_id", F.get(catalogue, chosen).alias("offer_id"))


def bandit_send_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The offer that each known account should be sent next."""
    dataset, _ = features.load_dataset(spark, source_dir)
    profiles = ingest.clean_profiles(tables.read_customer_profiles(spark, source_dir))
    return send_plan(profiles, dataset, ingest.clean_offers(tables.read_offer_catalog(spark, source_dir)))
