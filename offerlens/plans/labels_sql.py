"""Reference SQL (DuckDB dialect) for receipt labels and point-in-time features.

Written as plain correlated subqueries -- the direct statement of each
definition -- so they check the Spark scans independently.
"""

from offerlens.plans.ingest_sql import CLEAN_EVENTS_CTE, CLEAN_PROFILES_CTE

RECEIPTS_CTE = f"""{CLEAN_EVENTS_CTE},
receipts AS (
    SELECT DISTINCT account_id, offer_id, time_since_test_start AS t
    FROM clean_events WHERE event = 'offer received'
),
labelled AS (
    SELECT r.account_id, r.offer_id, r.t,
           (SELECT min(c.time_since_test_start) FROM clean_events c
             WHERE c.event = 'offer completed' AND c.account_id = r.account_id
               AND c.offer_id = r.offer_id AND c.time_since_test_start >= r.t)
               AS completion_time,
           (SELECT min(n.time_since_test_start) FROM clean_events n
             WHERE n.event = 'offer received' AND n.account_id = r.account_id
               AND n.time_since_test_start > r.t) AS next_offer_time,
           o.offer_type
    FROM receipts r LEFT JOIN offer_catalog o ON r.offer_id = o.id
),
labelled2 AS (
    SELECT *,
           CAST(completion_time IS NOT NULL AS INTEGER) AS target_asof,
           CAST(EXISTS (SELECT 1 FROM clean_events x
                         WHERE x.event = 'transaction' AND x.account_id = l.account_id
                           AND x.time_since_test_start >= l.t
                           AND (l.next_offer_time IS NULL
                                OR x.time_since_test_start < l.next_offer_time))
                AS INTEGER) AS target_informational
    FROM labelled l
),
final AS (
    SELECT *, CASE WHEN offer_type = 'informational' THEN target_informational
                   ELSE target_asof END AS target
    FROM labelled2
)"""

CONVERSION_LABEL_ASOF_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT account_id, offer_id, t AS time_since_test_start, completion_time,
       target_asof AS target
FROM labelled2
"""

NEXT_OFFER_TIME_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT account_id, offer_id, t AS time_since_test_start, next_offer_time FROM labelled
"""

INFORMATIONAL_LABEL_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT account_id, offer_id, t AS time_since_test_start, next_offer_time,
       target_informational
FROM labelled2 WHERE offer_type = 'informational'
"""

FINAL_LABEL_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT account_id, offer_id, t AS time_since_test_start, target FROM final
"""

FEATURES_CTE = f"""{RECEIPTS_CTE},
history AS (
    SELECT f.account_id, f.offer_id, f.t, f.target,
           (SELECT count(*) FROM clean_events e
             WHERE e.account_id = f.account_id AND e.time_since_test_start <= f.t - 1
               AND e.event = 'offer received' AND e.offer_id IS NOT NULL)
               AS num_past_offers,
           (SELECT CASE WHEN count(*) > 0
                        THEN count(*) FILTER (WHERE e.event = 'offer viewed') END
              FROM clean_events e
             WHERE e.account_id = f.account_id AND e.time_since_test_start <= f.t - 1)
               AS num_past_viewed,
           (SELECT sum(e.amount) FROM clean_events e
             WHERE e.account_id = f.account_id AND e.time_since_test_start <= f.t - 1)
               AS total_past_amount,
           (SELECT sum(e.reward) FROM clean_events e
             WHERE e.account_id = f.account_id AND e.time_since_test_start <= f.t - 1)
               AS total_past_reward,
           (SELECT max(1) FROM final g
             WHERE g.account_id = f.account_id AND g.offer_id = f.offer_id
               AND g.t < f.t AND g.target = 1) AS past_offer_conversion,
           f.t - lag(f.t) OVER (PARTITION BY f.account_id
                                ORDER BY f.t, f.offer_id NULLS FIRST)
               AS time_since_last_offer
    FROM final f
)"""

PAST_OFFER_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT account_id, offer_id, t AS time_since_test_start, num_past_offers,
       num_past_viewed, total_past_amount, total_past_reward
FROM history
"""

PAST_OFFER_CONVERSION_SQL = f"""
WITH {FEATURES_CTE}
SELECT account_id, offer_id, t AS time_since_test_start, past_offer_conversion FROM history
"""

TIME_SINCE_LAST_OFFER_SQL = f"""
WITH {FEATURES_CTE}
SELECT account_id, offer_id, t AS time_since_test_start, time_since_last_offer FROM history
"""

CALENDAR_FEATURES_SQL = f"""
WITH {CLEAN_PROFILES_CTE}
SELECT id, registered_on,
       sin(dayofyear(registered_on) * 2 * 3.14159 / 365) AS registered_on_seno,
       cos(dayofyear(registered_on) * 2 * 3.14159 / 365) AS registered_on_cos,
       CAST(year(registered_on) AS INTEGER) AS year_registered,
       CAST(month(registered_on) AS INTEGER) AS month_registered
FROM clean_profiles
"""

CHANNEL_FEATURES_SQL = """
SELECT id,
       CASE WHEN channels IS NOT NULL THEN coalesce(list_contains(channels, 'email'), false) END
           AS email,
       CASE WHEN channels IS NOT NULL THEN coalesce(list_contains(channels, 'web'), false) END
           AS web,
       CASE WHEN channels IS NOT NULL THEN coalesce(list_contains(channels, 'mobile'), false) END
           AS mobile,
       CASE WHEN channels IS NOT NULL THEN coalesce(list_contains(channels, 'social'), false) END
           AS social,
       CAST(len(channels) AS INTEGER) AS qtd_canais
FROM offer_catalog
"""

MODELLING_DATASET_SQL = f"""
WITH {FEATURES_CTE}, {CLEAN_PROFILES_CTE}
SELECT h.account_id, h.offer_id, 'offer received' AS event, h.t AS time_since_test_start,
       h.target, h.num_past_offers, h.num_past_viewed, h.total_past_amount,
       h.total_past_reward, h.past_offer_conversion, h.time_since_last_offer,
       p.age, p.credit_card_limit, p.gender, p.registered_on,
       o.discount_value, o.channels, o.min_value, o.offer_type, o.duration,
       sin(dayofyear(p.registered_on) * 2 * 3.14159 / 365) AS registered_on_seno,
       cos(dayofyear(p.registered_on) * 2 * 3.14159 / 365) AS registered_on_cos,
       CAST(year(p.registered_on) AS INTEGER) AS year_registered,
       CAST(month(p.registered_on) AS INTEGER) AS month_registered,
       CASE WHEN o.channels IS NOT NULL
            THEN coalesce(list_contains(o.channels, 'email'), false) END AS email,
       CASE WHEN o.channels IS NOT NULL
            THEN coalesce(list_contains(o.channels, 'web'), false) END AS web,
       CASE WHEN o.channels IS NOT NULL
            THEN coalesce(list_contains(o.channels, 'mobile'), false) END AS mobile,
       CASE WHEN o.channels IS NOT NULL
            THEN coalesce(list_contains(o.channels, 'social'), false) END AS social,
       CAST(len(o.channels) AS INTEGER) AS qtd_canais
FROM history h
LEFT JOIN offer_catalog o ON h.offer_id = o.id
LEFT JOIN clean_profiles p ON h.account_id = p.id
"""

OFFER_EXPIRY_LABEL_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
receipts AS (
    SELECT DISTINCT e.account_id, e.offer_id, e.time_since_test_start AS t
    FROM clean_events e WHERE e.event = 'offer received'
),
windowed AS (
    SELECT r.account_id, r.offer_id, r.t, o.duration, r.t + o.duration * 24 AS expires_at,
           (SELECT min(c.time_since_test_start) FROM clean_events c
             WHERE c.event = 'offer completed' AND c.account_id = r.account_id
               AND c.offer_id = r.offer_id AND c.time_since_test_start >= r.t)
               AS completion_time,
           EXISTS (SELECT 1 FROM clean_events c
                    WHERE c.event = 'offer completed' AND c.account_id = r.account_id
                      AND c.offer_id = r.offer_id AND c.time_since_test_start >= r.t
                      AND c.time_since_test_start <= r.t + o.duration * 24) AS inside
    FROM receipts r LEFT JOIN offer_catalog o ON r.offer_id = o.id
)
SELECT account_id, offer_id, t AS time_since_test_start, duration, expires_at, completion_time,
       CASE WHEN expires_at IS NOT NULL THEN CAST(inside AS INTEGER) END AS target
FROM windowed
"""
