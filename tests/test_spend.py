"""Spend after offers against a plain loop, and a model that beats the mean."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from offerlens.plans import ingest, spend
from offerlens.sources import tables


def test_spend_against_a_plain_loop(spark, data_dir):
    events = ingest.clean_events(tables.read_offer_events(spark, os.path.join(data_dir, "odd"))).persist()
    log = events.collect()
    received, bought = {}, {}
    for r in log:
        if r.event == "offer received":
            received.setdefault(r.account_id, set()).add((r.time_since_test_start, r.offer_id))
        elif r.event == "transaction":
            bought.setdefault(r.account_id, []).append((r.time_since_test_start, r.amount or 0))
    expected = {}
    for account, offers in received.items():
        for t, offer in offers:
            end = min((x for x, _ in offers if x > t), default=float("inf"))
            expected[account, offer, t] = pytest.approx(sum(a for x, a in bought.get(account, []) if t <= x < end))
    assert {tuple(r)[:3]: r.spend for r in spend.spend_after_receipts(events).collect()} == expected


def test_model_beats_the_mean(spark, data_dir):
    predicted = spend.offer_spend_model_job(spark, os.path.join(data_dir, "sf0.01"))
    assert predicted.columns == ["account_id", "offer_id", "time_since_test_start", "spend", "predicted_spend"]
    rows = predicted.agg(F.count("*"), F.countDistinct("account_id"), F.count_if(F.col("predicted_spend").isNull() | F.isnan("predicted_spend"))).first()
    assert rows[0] == rows[1] > 0 and rows[2] == 0
    root = ingest.paths_for(spark, os.path.join(data_dir, "sf0.01")).root
    errors = {r["split"]: r for r in spark.read.option("header", True).csv(f"{root}/spend_model/errors").collect()}
    assert float(errors["test"].mae) < float(errors["test"].mae_of_mean)
