"""The batch jobs agree with independent reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from offerlens.plans import features, ingest, ingest_sql, labels, labels_sql

CASES = [
    ("clean_offers", ingest.clean_offers_job, ingest_sql.CLEAN_OFFERS_SQL),
    ("clean_events", ingest.clean_events_job, ingest_sql.CLEAN_EVENTS_SQL),
    ("clean_profiles", ingest.clean_profiles_job, ingest_sql.CLEAN_PROFILES_SQL),
    ("merged_event_log", ingest.merged_event_log_job, ingest_sql.MERGED_EVENT_LOG_SQL),
    ("conversion_label_asof", labels.conversion_label_asof_job, labels_sql.CONVERSION_LABEL_ASOF_SQL),
    ("next_offer_time", labels.next_offer_time_job, labels_sql.NEXT_OFFER_TIME_SQL),
    ("informational_label", labels.informational_label_job, labels_sql.INFORMATIONAL_LABEL_SQL),
    ("final_label", labels.final_label_job, labels_sql.FINAL_LABEL_SQL),
    ("offer_expiry_label", labels.offer_expiry_label_job, labels_sql.OFFER_EXPIRY_LABEL_SQL),
    ("past_offer_features", features.past_offer_features_job, labels_sql.PAST_OFFER_FEATURES_SQL),
    ("past_offer_conversion", features.past_offer_conversion_job, labels_sql.PAST_OFFER_CONVERSION_SQL),
    ("time_since_last_offer", features.time_since_last_offer_job, labels_sql.TIME_SINCE_LAST_OFFER_SQL),
    ("calendar_features", features.calendar_features_job, labels_sql.CALENDAR_FEATURES_SQL),
    ("channel_features", features.channel_features_job, labels_sql.CHANNEL_FEATURES_SQL),
    ("modelling_dataset", features.modelling_dataset_job, labels_sql.MODELLING_DATASET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    source = os.path.join(data_dir, folder)
    assert_same(job(spark, source), sql, source)
