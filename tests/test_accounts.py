"""Labels and features of accounts computed where their rows lie, and of busy ones in buckets."""

from __future__ import annotations

import re

from compare import normalise
from offerlens.operators.accounts import busy_accounts, dealt_by_account
from offerlens.plans import features, ingest, labels, split
from offerlens.sources import tables


def cleaned(spark, source):
    events = ingest.clean_events(tables.read_offer_events(spark, source))
    offers = ingest.clean_offers(tables.read_offer_catalog(spark, source))
    return events, offers, ingest.clean_profiles(tables.read_customer_profiles(spark, source))


def test_busy_accounts_are_those_with_many_rows(spark):
    events = spark.createDataFrame([("a",)] * 30 + [("b",)] * 5 + [("c",)], "account_id string")
    assert busy_accounts(events, 5) == ["a"]
    assert busy_accounts(events.where("false"), 5) == []


def test_rows_are_those_of_the_whole_log_in_buckets(spark, sf0001):
    events, offers, profiles = cleaned(spark, sf0001)
    labelled = labels.labelled_receipts(events, offers).persist()
    whole = split.with_split(features.modelling_dataset(labelled, events, offers, profiles))
    rows = lambda df: normalise([tuple(r) for r in df.select(*whole.columns).collect()], 6)
    found = []
    with dealt_by_account(events, busy_rows=60) as parts:
        assert len(parts) == 2
        for part, width in parts:
            done = labels.labelled_receipts(part, offers, width)
            found.append(split.split_dataset(done, part, offers, profiles, width))
        assert rows(found[0].unionByName(found[1])) == rows(whole)


def test_dealt_rows_are_not_shuffled_again(spark, sf0001):
    events, offers, profiles = cleaned(spark, sf0001)
    with dealt_by_account(events) as [(dealt, width)]:
        done = labels.labelled_receipts(dealt, offers, width).persist()
        done.count()
        rows = split.split_dataset(done, dealt, offers, profiles.limit(0), width)
        plan = rows._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert not re.search(r"Exchange hashpartitioning\(account_id", plan)
        done.unpersist()
