"""Cleaning, labelling and preparation rules on small rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from offerlens import schemas
from offerlens.functions import cleaning, derived
from offerlens.plans import features, ingest, labels, prep, profiling

T = "time_since_test_start"


def _events(spark, rows):
    return spark.createDataFrame(rows, schemas.OFFER_EVENTS)


def test_event_names_normalise_and_quarantine(spark):
    rows = [
        ("a", "Offer Received", 0.0, (None, "X1 ", None, None)),
        ("a", "offer  viewed", 1.0, (None, None, "x1", None)),
        ("a", "transaction ", 2.0, (float("nan"), None, None, None)),
        ("a", "OFFER COMPLETED", 3.0, (None, "", "x1", 5.0)),
        ("a", "signup", 4.0, (None, None, None, None)),
        (None, "transaction", 5.0, (1.0, None, None, None)),
        ("b", "transaction", None, (1.0, None, None, None)),
    ]
    raw = _events(spark, rows)
    clean = ingest.clean_events(raw).orderBy(T).collect()
    assert [r["event"] for r in clean] == list(cleaning.VALID_EVENTS[:2]) + ["transaction", "offer completed"]
    assert clean[0]["offer_id"] == "x1" and clean[1]["offer_id"] == "x1"
    assert clean[2]["amount"] is None
    # An empty first field wins over the second and becomes null.
    assert clean[3]["offer_id"] is None and clean[3]["reward"] == 5.0
    reasons = sorted(r["reason"] for r in ingest.quarantined_events(raw).collect())
    assert reasons == ["account_id is null", "time is null", "unknown event"]


def test_profile_cleaning_rules(spark):
    rows = [
        ("p1", None, 118, "2017", float("nan")),
        ("p2", "F", 40, "20180231", 1000.0),
        ("p3", "M", 50, "20170212", 2000.0),
        ("p3", "M", 50, "20170212", 2000.0),
    ]
    raw = spark.createDataFrame(rows, schemas.CUSTOMER_PROFILES)
    out = {r["id"]: r for r in ingest.clean_profiles(raw).collect()}
    assert len(out) == 3
    assert out["p1"]["gender"] == "Nulo" and out["p1"]["age"] is None
    assert out["p1"]["registered_on"] is None and out["p1"]["credit_card_limit"] is None
    assert out["p2"]["registered_on"] is None
    assert str(out["p3"]["registered_on"]) == "2017-02-12"
    assert ingest.profile_conflicts(raw).count() == 0


def test_half_open_purchase_window(spark):
    offers = spark.createDataFrame(
        [("info", "informational", 0, 0, 3.0, ["email"]), ("disc", "discount", 5, 2, 7.0, ["email"])],
        schemas.OFFER_CATALOG,
    )
    rec = (None, "info", None, None)
    rows = [
        ("a", "offer received", 2.0, rec),
        ("a", "offer received", 5.0, (None, "disc", None, None)),
        ("a", "transaction", 5.0, (3.0, None, None, None)),
        ("b", "offer received", 2.0, rec),
        ("b", "offer received", 5.0, (None, "disc", None, None)),
        ("b", "transaction", 2.0, (None, None, None, None)),
        ("c", "offer received", 2.0, rec),
        ("c", "transaction", 9.0, (1.0, None, None, None)),
    ]
    events = ingest.clean_events(_events(spark, rows))
    got = {r["account_id"]: r for r in labels.informational_label(events, offers).collect()}
    assert got["a"]["target_informational"] == 0 and got["a"]["next_offer_time"] == 5.0
    assert got["b"]["target_informational"] == 1
    assert got["c"]["target_informational"] == 1 and got["c"]["next_offer_time"] is None


def test_final_target_and_null_offer(spark):
    offers = spark.createDataFrame([("disc", "discount", 5, 2, 7.0, ["email"])], schemas.OFFER_CATALOG)
    rows = [
        ("a", "offer received", 0.0, (None, "disc", None, None)),
        ("a", "offer completed", 30.0, (None, None, "disc", 2.0)),
        ("a", "offer received", 1.0, (None, None, None, None)),
        ("a", "offer completed", 40.0, (None, None, None, 2.0)),
    ]
    events = ingest.clean_events(_events(spark, rows))
    got = {r["time_since_test_start"]: r["target"] for r in labels.final_label(events, offers).collect()}
    assert got == {0.0: 1, 1.0: 0}


def test_time_since_last_offer_ties(spark):
    rows = [
        ("a", "offer received", 0.0, (None, "x", None, None)),
        ("a", "offer received", 10.0, (None, "y", None, None)),
        ("a", "offer received", 10.0, (None, "x", None, None)),
        ("a", "offer received", 10.0, (None, None, None, None)),
    ]
    events = ingest.clean_events(_events(spark, rows))
    got = {(r["offer_id"], r[T]): r["time_since_last_offer"] for r in features.time_since_last_offer(events).collect()}
    assert got == {("x", 0.0): None, (None, 10.0): 10.0, ("x", 10.0): 0.0, ("y", 10.0): 0.0}


def test_channel_flags_with_null_element(spark):
    df = spark.createDataFrame([("o", ["email", None]), ("p", None)], "id string, channels array<string>")
    cols = derived.channel_columns(F.col("channels"))
    out = {r["id"]: r for r in df.select("id", *[c.alias(n) for n, c in cols.items()]).collect()}
    assert out["o"]["email"] is True and out["o"]["web"] is False and out["o"]["qtd_canais"] == 2
    assert out["p"]["email"] is None and out["p"]["qtd_canais"] is None


def test_calendar_uses_literal_pi(spark):
    df = spark.createDataFrame([("a", "20170212")], "id string, d string").select(
        "id", cleaning.parse_yyyymmdd(F.col("d")).alias("registered_on")
    )
    row = features.calendar_features(df).collect()[0]
    assert abs(row["registered_on_seno"] - math.sin(43 * 2 * 3.14159 / 365)) < 1e-15
    assert (row["year_registered"], row["month_registered"]) == (2017, 2)


def test_zero_variance_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    row = profiling.correlation_matrix(df, ["a", "b"]).collect()[0]
    assert row["n"] == 3 and row["r"] is None


def test_population_standardisation_and_median(spark):
    cols = prep.NUMERIC + prep.CATEGORICAL
    base = {c: None for c in cols}
    rows = []
    for x in (1.0, 2.0, 4.0, 10.0):
        r = dict(base)
        r["age"] = x
        rows.append(r)
    schema = ", ".join(
        f"{c} {'string' if c in ('gender', 'offer_type') else 'double'}" for c in cols
    )
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    scaling = {s.feature: s for s in prep.fit_scaling(df)}
    assert scaling["age"].fill == 3.0
    first = df.select(prep.scaled_column(scaling["age"]).alias("z")).collect()[0]["z"]
    assert abs(first - (-0.931)) < 1e-3


def test_unknown_category_encodes_as_zeros(spark):
    train = spark.createDataFrame([("x",), ("y",)], "gender string")
    for c in prep.CATEGORICAL[1:]:
        train = train.withColumn(c, F.lit(None).cast("string"))
    cats = prep.fit_categories(train)
    assert cats["gender"] == ["x", "y"] and cats["offer_type"] == ["missing"]
    test = (
        spark.createDataFrame([("z",)], "gender string")
        .withColumn("account_id", F.lit("a"))
        .withColumn("offer_id", F.lit("o"))
        .withColumn(T, F.lit(0.0))
    )
    for c in prep.CATEGORICAL[1:]:
        test = test.withColumn(c, F.lit(None).cast("string"))
    cells = prep.onehot(test, cats).where(F.col("feature") == "gender").collect()
    assert sorted(r["value"] for r in cells) == [0.0, 0.0]
