"""The profiling and split tables agree with independent reference SQL."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from offerlens.plans import profiling as P
from offerlens.plans import profiling_sql as S
from offerlens.plans import split

CASES = [
    ("event_mix", P.event_mix_job, S.EVENT_MIX_SQL, 6),
    ("repeated_event_rows", P.repeated_event_rows_job, S.REPEATED_EVENT_ROWS_SQL, 6),
    ("offer_id_conflicts", P.offer_id_conflicts_job, S.OFFER_ID_CONFLICTS_SQL, 6),
    ("age_frequency", P.age_frequency_job, S.AGE_FREQUENCY_SQL, 6),
    ("registration_date_range", P.registration_date_range_job, S.REGISTRATION_DATE_RANGE_SQL, 6),
    ("duplicate_profile_ids", P.duplicate_profile_ids_job, S.DUPLICATE_PROFILE_IDS_SQL, 6),
    ("offer_type_counts", P.offer_type_counts_job, S.OFFER_TYPE_COUNTS_SQL, 6),
    ("profile_gender_counts", P.profile_gender_counts_job, S.PROFILE_GENDER_COUNTS_SQL, 6),
    ("credit_limit_histogram", P.credit_limit_histogram_job, S.CREDIT_LIMIT_HISTOGRAM_SQL, 6),
    ("amount_histogram", P.amount_histogram_job, S.AMOUNT_HISTOGRAM_SQL, 6),
    ("amount_describe", P.amount_describe_job, S.AMOUNT_DESCRIBE_SQL, 6),
    ("box_amount_by_gender", P.box_amount_by_gender_job, S.BOX_AMOUNT_BY_GENDER_SQL, 6),
    ("box_age_by_gender", P.box_age_by_gender_job, S.BOX_AGE_BY_GENDER_SQL, 6),
    ("box_limit_by_offer_type", P.box_limit_by_offer_type_job, S.BOX_LIMIT_BY_OFFER_TYPE_SQL, 6),
    ("channels_by_event_counts", P.channels_by_event_counts_job, S.CHANNELS_BY_EVENT_COUNTS_SQL, 6),
    ("offer_type_by_event_counts", P.offer_type_by_event_counts_job, S.OFFER_TYPE_BY_EVENT_COUNTS_SQL, 6),
    ("gender_by_offer_type_counts", P.gender_by_offer_type_counts_job, S.GENDER_BY_OFFER_TYPE_COUNTS_SQL, 6),
    ("amount_vs_limit_bins", P.amount_vs_limit_bins_job, S.AMOUNT_VS_LIMIT_BINS_SQL, 6),
    ("amount_vs_age_bins", P.amount_vs_age_bins_job, S.AMOUNT_VS_AGE_BINS_SQL, 6),
    ("offer_event_funnel", P.offer_event_funnel_job, S.OFFER_EVENT_FUNNEL_SQL, 6),
    ("offer_reward_cost", P.offer_reward_cost_job, S.OFFER_REWARD_COST_SQL, 6),
    ("account_activity_summary", P.account_activity_summary_job, S.ACCOUNT_ACTIVITY_SUMMARY_SQL, 6),
    ("offer_receipts_by_time", P.offer_receipts_by_time_job, S.OFFER_RECEIPTS_BY_TIME_SQL, 6),
    ("orphan_reference_counts", P.orphan_reference_counts_job, S.ORPHAN_REFERENCE_COUNTS_SQL, 6),
    ("transaction_preview", P.transaction_preview_job, S.TRANSACTION_PREVIEW_SQL, 6),
    ("top_accounts_by_events", P.top_accounts_by_events_job, S.TOP_ACCOUNTS_BY_EVENTS_SQL, 6),
    ("offer_response_times", P.offer_response_times_job, S.OFFER_RESPONSE_TIMES_SQL, 6),
    ("conversion_rate_by_offer", P.conversion_rate_by_offer_job, S.CONVERSION_RATE_BY_OFFER_SQL, 6),
    ("segment_conversion_rates", P.segment_conversion_rates_job, S.SEGMENT_CONVERSION_RATES_SQL, 6),
    ("repeat_receipt_conversion", P.repeat_receipt_conversion_job, S.REPEAT_RECEIPT_CONVERSION_SQL, 6),
    ("channel_conversion_rates", P.channel_conversion_rates_job, S.CHANNEL_CONVERSION_RATES_SQL, 6),
    ("correlation_matrix", P.correlation_matrix_job, S.CORRELATION_MATRIX_SQL, 5),
    ("feature_null_counts", P.feature_null_counts_job, S.FEATURE_NULL_COUNTS_SQL, 6),
    ("split_ratio", split.split_ratio_job, S.SPLIT_RATIO_SQL, 6),
    ("class_balance", split.class_balance_job, S.CLASS_BALANCE_SQL, 6),
    ("class_weights", split.class_weights_job, S.CLASS_WEIGHTS_SQL, 6),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,digits", CASES, ids=[c[0] for c in CASES])
def test_table_matches_sql(spark, data_dir, folder, name, job, sql, digits):
    source = os.path.join(data_dir, folder)
    assert_same(job(spark, source), sql, source, digits=digits)
