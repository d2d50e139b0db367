"""Reference SQL (DuckDB dialect) for the profiling tables.

Each constant states one profiling table directly over the raw tables
(views offer_events, offer_catalog, customer_profiles): plain GROUP BY,
quantile_cont for exact percentiles and correlated subqueries for the
receipt matches.  The tests run them beside the Spark jobs and compare rows.
"""

from offerlens.plans.ingest_sql import CLEAN_EVENTS_CTE, CLEAN_PROFILES_CTE, MERGED_EVENT_LOG_SQL
from offerlens.plans.features import DATASET_COLUMNS
from offerlens.plans.labels_sql import MODELLING_DATASET_SQL, RECEIPTS_CTE
from offerlens.plans.profiling import CORRELATION_COLUMNS

MERGED_CTE = f"merged AS ({MERGED_EVENT_LOG_SQL})"
DATASET_CTE = f"dataset AS ({MODELLING_DATASET_SQL})"

EVENT_MIX_SQL = r"""
SELECT event AS raw_event,
       CASE WHEN lower(trim(regexp_replace(event, '\s+', ' ', 'g')))
                 IN ('offer received', 'offer viewed', 'offer completed', 'transaction')
            THEN lower(trim(regexp_replace(event, '\s+', ' ', 'g'))) END AS event,
       count(*) AS n
FROM offer_events
GROUP BY 1
"""

REPEATED_EVENT_ROWS_SQL = """
WITH versions AS (
    SELECT event, count(*) AS c
    FROM offer_events
    GROUP BY event, account_id, time_since_test_start, value.amount, value."offer id",
             value.offer_id, value.reward
)
SELECT event, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated
FROM versions
GROUP BY event
"""

OFFER_ID_CONFLICTS_SQL = """
SELECT count(*) FILTER (WHERE value."offer id" IS NOT NULL OR value.offer_id IS NOT NULL)
           AS rows_with_either,
       count(*) FILTER (WHERE value."offer id" IS NOT NULL AND value.offer_id IS NOT NULL)
           AS rows_with_both,
       count(*) FILTER (WHERE value."offer id" IS NOT NULL AND value.offer_id IS NOT NULL
                          AND value."offer id" <> value.offer_id) AS raw_disagree,
       count(*) FILTER (WHERE value."offer id" IS NOT NULL AND value.offer_id IS NOT NULL
                          AND lower(trim(value."offer id")) <> lower(trim(value.offer_id)))
           AS disagree
FROM offer_events
"""

AGE_FREQUENCY_SQL = """
SELECT age, count(*) AS n FROM customer_profiles GROUP BY age
"""

REGISTRATION_DATE_RANGE_SQL = """
WITH d AS (
    SELECT registered_on IS NULL OR trim(registered_on) = '' AS missing,
           CASE WHEN regexp_full_match(registered_on, '[0-9]{8}')
                THEN try_strptime(registered_on, '%Y%m%d')::DATE END AS day
    FROM customer_profiles
)
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS n_rows,
       count(*) FILTER (WHERE missing) AS n_missing,
       count(*) FILTER (WHERE NOT missing AND day IS NULL) AS n_unparseable
FROM d
"""

DUPLICATE_PROFILE_IDS_SQL = """
WITH versions AS (
    SELECT id, count(*) AS c
    FROM customer_profiles
    GROUP BY id, gender, age, registered_on, credit_card_limit
)
SELECT id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM versions
GROUP BY id
HAVING sum(c) > 1
"""

OFFER_TYPE_COUNTS_SQL = """
SELECT offer_type, count(*) AS n, count(DISTINCT id) AS distinct_offers
FROM offer_catalog
GROUP BY offer_type
"""

PROFILE_GENDER_COUNTS_SQL = f"""
WITH {CLEAN_PROFILES_CTE}
SELECT gender, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM clean_profiles
GROUP BY gender
"""

CREDIT_LIMIT_HISTOGRAM_SQL = f"""
WITH {CLEAN_PROFILES_CTE}
SELECT CAST(floor(credit_card_limit / 5000.0) * 5000.0 AS DOUBLE) AS bin_start, count(*) AS n
FROM clean_profiles
GROUP BY 1
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT CAST(floor(amount / 10.0) * 10.0 AS DOUBLE) AS bin_start, count(*) AS n
FROM clean_events
WHERE amount IS NOT NULL
GROUP BY 1
"""

AMOUNT_DESCRIBE_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT count(amount) AS n, avg(amount) AS mean,
       CASE WHEN count(amount) >= 2 THEN stddev_samp(amount) END AS std,
       min(amount) AS min,
       quantile_cont(amount, 0.25) AS p25,
       quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75,
       max(amount) AS max
FROM clean_events
WHERE amount IS NOT NULL
"""


def box_sql(group_col: str, value_col: str) -> str:
    """Box-plot statistics of ``value_col`` per ``group_col`` over the merged log."""
    return f"""
WITH {CLEAN_EVENTS_CTE}, {CLEAN_PROFILES_CTE}, {MERGED_CTE},
vals AS (
    SELECT {group_col} AS g, CAST({value_col} AS DOUBLE) AS v FROM merged
    WHERE {value_col} IS NOT NULL AND NOT isnan(CAST({value_col} AS DOUBLE))
),
q AS (
    SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY g
)
SELECT q.g AS {group_col}, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN vals v ON q.g IS NOT DISTINCT FROM v.g
GROUP BY q.g, q.n, q.q1, q.median, q.q3
"""


BOX_AMOUNT_BY_GENDER_SQL = box_sql("gender", "amount")
BOX_AGE_BY_GENDER_SQL = box_sql("gender", "age")
BOX_LIMIT_BY_OFFER_TYPE_SQL = box_sql("offer_type", "credit_card_limit")

CHANNELS_BY_EVENT_COUNTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {CLEAN_PROFILES_CTE}, {MERGED_CTE}
SELECT CASE WHEN channels IS NOT NULL THEN array_to_string(list_sort(channels), ',') END
           AS channel_set,
       event, count(*) AS n
FROM merged
GROUP BY 1, 2
"""

OFFER_TYPE_BY_EVENT_COUNTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {CLEAN_PROFILES_CTE}, {MERGED_CTE}
SELECT offer_type, event, count(*) AS n FROM merged GROUP BY 1, 2
"""

GENDER_BY_OFFER_TYPE_COUNTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {CLEAN_PROFILES_CTE}, {MERGED_CTE}
SELECT gender, offer_type, count(*) AS n FROM merged GROUP BY 1, 2
"""

AMOUNT_VS_LIMIT_BINS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {CLEAN_PROFILES_CTE}, {MERGED_CTE}
SELECT gender,
       CAST(floor(credit_card_limit / 5000.0) * 5000.0 AS DOUBLE) AS limit_bin,
       CAST(floor(amount / 10.0) * 10.0 AS DOUBLE) AS amount_bin,
       count(*) AS n
FROM merged
WHERE amount IS NOT NULL AND credit_card_limit IS NOT NULL
GROUP BY 1, 2, 3
"""

AMOUNT_VS_AGE_BINS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {CLEAN_PROFILES_CTE}, {MERGED_CTE}
SELECT gender,
       CAST(floor(age / 5) * 5 AS BIGINT) AS age_bin,
       CAST(floor(amount / 10.0) * 10.0 AS DOUBLE) AS amount_bin,
       count(*) AS n
FROM merged
WHERE amount IS NOT NULL AND age IS NOT NULL
GROUP BY 1, 2, 3
"""

OFFER_EVENT_FUNNEL_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
c AS (
    SELECT offer_id,
           count(*) FILTER (WHERE event = 'offer received') AS received,
           count(*) FILTER (WHERE event = 'offer viewed') AS viewed,
           count(*) FILTER (WHERE event = 'offer completed') AS completed
    FROM clean_events WHERE offer_id IS NOT NULL GROUP BY offer_id
)
SELECT offer_id, received, viewed, completed,
       CASE WHEN received > 0 THEN viewed / received END AS view_rate,
       CASE WHEN received > 0 THEN completed / received END AS completion_rate
FROM c
"""

OFFER_REWARD_COST_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
c AS (
    SELECT offer_id,
           count(*) FILTER (WHERE event = 'offer received') AS received,
           count(*) FILTER (WHERE event = 'offer completed') AS completed,
           coalesce(sum(reward) FILTER (WHERE event = 'offer completed'), 0.0) AS total_reward
    FROM clean_events WHERE offer_id IS NOT NULL GROUP BY offer_id
)
SELECT offer_id, received, completed, total_reward,
       CASE WHEN received > 0 THEN total_reward / received END AS reward_per_receipt
FROM c
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT account_id,
       count(*) FILTER (WHERE event = 'offer received') AS received,
       count(*) FILTER (WHERE event = 'offer viewed') AS viewed,
       count(*) FILTER (WHERE event = 'offer completed') AS completed,
       count(*) FILTER (WHERE event = 'transaction') AS transactions,
       sum(amount) AS total_amount, sum(reward) AS total_reward,
       min(time_since_test_start) AS first_time, max(time_since_test_start) AS last_time
FROM clean_events
GROUP BY account_id
"""

OFFER_RECEIPTS_BY_TIME_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT time_since_test_start, offer_id, count(*) AS receipts,
       count(DISTINCT account_id) AS accounts
FROM clean_events
WHERE event = 'offer received' AND offer_id IS NOT NULL
GROUP BY 1, 2
"""

ORPHAN_REFERENCE_COUNTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT event, count(*) AS n,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_profiles p
                                           WHERE p.id = e.account_id)) AS no_profile,
       count(*) FILTER (WHERE e.offer_id IS NOT NULL
                          AND NOT EXISTS (SELECT 1 FROM offer_catalog o
                                           WHERE o.id = e.offer_id)) AS unknown_offer,
       count(*) FILTER (WHERE e.offer_id IS NULL) AS no_offer
FROM clean_events e
GROUP BY event
"""

TRANSACTION_PREVIEW_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY account_id DESC, time_since_test_start ASC) AS INTEGER)
           AS rank,
       account_id, time_since_test_start, amount
FROM clean_events
WHERE event = 'transaction'
ORDER BY account_id DESC, time_since_test_start ASC
LIMIT 20
"""

TOP_ACCOUNTS_BY_EVENTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
per AS (
    SELECT account_id, count(*) AS n_rows,
           count(*) FILTER (WHERE event = 'transaction') AS n_transactions
    FROM clean_events GROUP BY account_id
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, account_id ASC) AS INTEGER) AS rank,
       account_id, n_rows, n_transactions,
       n_rows / (SELECT count(*) FROM clean_events) AS share
FROM per
ORDER BY n_rows DESC, account_id ASC
LIMIT 10
"""

OFFER_RESPONSE_TIMES_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
receipts AS (
    SELECT DISTINCT account_id, offer_id, time_since_test_start AS t
    FROM clean_events WHERE event = 'offer received'
),
matched AS (
    SELECT r.offer_id, r.t,
           (SELECT min(v.time_since_test_start) FROM clean_events v
             WHERE v.event = 'offer viewed' AND v.account_id = r.account_id
               AND v.offer_id = r.offer_id AND v.time_since_test_start >= r.t) AS view_time,
           (SELECT min(c.time_since_test_start) FROM clean_events c
             WHERE c.event = 'offer completed' AND c.account_id = r.account_id
               AND c.offer_id = r.offer_id AND c.time_since_test_start >= r.t)
               AS completion_time
    FROM receipts r
)
SELECT offer_id, count(*) AS receipts, count(view_time) AS viewed,
       count(completion_time) AS completed,
       quantile_cont(view_time - t, 0.5) AS median_hours_to_view,
       quantile_cont(completion_time - t, 0.5) AS median_hours_to_complete
FROM matched
GROUP BY offer_id
"""

CONVERSION_RATE_BY_OFFER_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT offer_id, any_value(offer_type) AS offer_type, count(*) AS receipts,
       count(*) FILTER (WHERE target = 1) AS conversions,
       count(*) FILTER (WHERE target = 1) / count(*) AS conversion_rate
FROM final
GROUP BY offer_id
"""

SEGMENT_CONVERSION_RATES_SQL = f"""
WITH {DATASET_CTE}
SELECT gender,
       CASE WHEN age IS NOT NULL THEN CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR)
            ELSE 'unknown' END AS age_band,
       offer_type, count(*) AS receipts,
       count(*) FILTER (WHERE target = 1) AS converted,
       count(*) FILTER (WHERE target = 1) / count(*) AS rate
FROM dataset
GROUP BY 1, 2, 3
"""

SPLIT_ROWS_CTE = f"""{DATASET_CTE},
split_rows AS (
    SELECT *, CASE WHEN row_number() OVER (
                        PARTITION BY account_id
                        ORDER BY time_since_test_start DESC, offer_id DESC NULLS LAST) = 1
                   THEN 'test' ELSE 'train' END AS split
    FROM dataset
)"""

SPLIT_RATIO_SQL = f"""
WITH {SPLIT_ROWS_CTE}
SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       count(*) FILTER (WHERE split = 'test') / count(*) AS test_share
FROM split_rows
"""

CLASS_BALANCE_SQL = f"""
WITH {SPLIT_ROWS_CTE},
per AS (
    SELECT split, target, count(*) AS n FROM split_rows GROUP BY 1, 2
    UNION ALL
    SELECT 'all' AS split, target, count(*) AS n FROM split_rows GROUP BY 2
)
SELECT split, target, n, n / sum(n) OVER (PARTITION BY split) AS share FROM per
"""

CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_ROWS_CTE},
per AS (SELECT target, count(*) AS n FROM split_rows WHERE split = 'train' GROUP BY target)
SELECT target, n, CAST((SELECT sum(n) FROM per) AS DOUBLE) / (2.0 * n) AS weight FROM per
"""


def correlation_sql(columns: list[str] = CORRELATION_COLUMNS) -> str:
    """Pairwise-complete Pearson r for every unordered pair of ``columns``."""
    cols = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs, rows = [], []
    for k, (a, b) in enumerate(pairs):
        x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
        aggs.append(f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_{k}")
        aggs.append(f"corr({y}, {x}) AS r_{k}")
        rows.append(
            f"{{'col_a': '{a}', 'col_b': '{b}', 'n': n_{k}, "
            f"'r': CASE WHEN n_{k} >= 2 THEN r_{k} END}}"
        )
    return f"""
WITH {DATASET_CTE},
wide AS (SELECT {", ".join(aggs)} FROM dataset)
SELECT unnest([{", ".join(rows)}], recursive := true) FROM wide
"""


def feature_null_counts_sql(columns: list[str] = DATASET_COLUMNS) -> str:
    """Missing values per column of the modelling dataset."""
    aggs = [f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in columns]
    rows = [
        f"{{'column_name': '{c}', 'n_rows': n_rows, 'n_null': null_{c}, "
        f"'null_share': CASE WHEN n_rows > 0 THEN null_{c} / n_rows END}}"
        for c in columns
    ]
    return f"""
WITH {DATASET_CTE},
wide AS (SELECT count(*) AS n_rows, {", ".join(aggs)} FROM dataset)
SELECT unnest([{", ".join(rows)}], recursive := true) FROM wide
"""


CORRELATION_MATRIX_SQL = correlation_sql()
FEATURE_NULL_COUNTS_SQL = feature_null_counts_sql()

REPEAT_RECEIPT_CONVERSION_SQL = f"""
WITH {RECEIPTS_CTE},
counted AS (
    SELECT f.target,
           CASE WHEN f.offer_id IS NOT NULL THEN
               (SELECT count(*) FROM receipts p
                 WHERE p.account_id = f.account_id AND p.offer_id = f.offer_id AND p.t < f.t)
           END AS prior_sends
    FROM final f
)
SELECT CAST(prior_sends AS BIGINT) AS prior_sends, count(*) AS receipts,
       count(*) FILTER (WHERE target = 1) AS conversions,
       count(*) FILTER (WHERE target = 1) / count(*) AS conversion_rate
FROM counted
GROUP BY 1
"""

CHANNEL_CONVERSION_RATES_SQL = f"""
WITH {RECEIPTS_CTE},
sent AS (
    SELECT c.channel, f.target
    FROM final f
    JOIN offer_catalog o ON f.offer_id = o.id
    JOIN (VALUES ('email'), ('web'), ('mobile'), ('social')) AS c(channel)
      ON list_contains(o.channels, c.channel)
),
channels AS (SELECT * FROM (VALUES ('email'), ('web'), ('mobile'), ('social')) AS c(channel))
SELECT ch.channel, count(s.channel) AS receipts,
       count(*) FILTER (WHERE s.target = 1) AS conversions,
       CASE WHEN count(s.channel) > 0
            THEN count(*) FILTER (WHERE s.target = 1) / count(s.channel) END AS conversion_rate
FROM channels ch LEFT JOIN sent s ON s.channel = ch.channel
GROUP BY ch.channel
"""
