"""Columns computed apart are gathered by key, and each adds only its own file reads."""

from __future__ import annotations

import pytest

from offerlens.operators.gather import side_by_side
from offerlens.plans import features, ingest, labels
from offerlens.sources import tables


def file_scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


def test_gathers_by_key_with_null_keys_and_missing_rows(spark):
    a = spark.createDataFrame([(1, None, 5), (1, "x", None), (None, "x", 7)], "k int, j string, a int")
    b = spark.createDataFrame([(1, None, 0.5), (2, "y", 1.5)], "k int, j string, b double")
    got = {(r.k, r.j): (r.a, r.b) for r in side_by_side(["k", "j"], [a, b]).collect()}
    assert got == {(1, None): (5, 0.5), (1, "x"): (None, None), (None, "x"): (7, None), (2, "y"): (None, 1.5)}


def test_columns_of_one_name_are_refused(spark):
    a = spark.createDataFrame([(1, 2)], "k int, a int")
    with pytest.raises(ValueError, match="share columns"):
        side_by_side(["k"], [a, a])


def test_a_feature_adds_only_its_own_scans(spark, sf0001):
    paths = ingest.paths_for(spark, sf0001)
    events = ingest.run_clean_events(spark, sf0001, paths)
    offers = ingest.run_clean_offers(spark, sf0001, paths)
    profiles = ingest.run_clean_profiles(spark, sf0001, paths)
    base = labels.receipts(events)
    apart = file_scans(labels.with_completion(base, events)) + file_scans(labels.with_next_offer(base, events))
    labelled = labels.labelled_receipts(events, offers)
    assert file_scans(labelled) == apart + 1

    labelled = tables.stage(spark, labelled, f"{paths.run_root}/labelled_receipts")
    base = labelled.select(*features.KEY)
    apart = (
        file_scans(base)
        + file_scans(features.with_past_activity(base, events))
        + file_scans(features.with_time_since_last_offer(base))
        + file_scans(features.with_past_conversion(base, labelled))
    )
    assert file_scans(features.modelling_dataset(labelled, events, offers, profiles)) == apart + 2
