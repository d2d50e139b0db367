"""Reference SQL (DuckDB dialect) for the ingest jobs.

Each constant computes one job's result directly from the raw tables,
registered as views named offer_events, offer_catalog and customer_profiles.
The tests run them next to the Spark jobs and compare rows.  The WITH-clause
pieces are shared by the label, feature and profiling SQL.
"""

# The cleaned event log, as a WITH-clause item named clean_events.
CLEAN_EVENTS_CTE = r"""
norm_events AS (
    SELECT account_id,
           event AS raw_event,
           lower(trim(regexp_replace(event, '\s+', ' ', 'g'))) AS ev,
           time_since_test_start,
           CASE WHEN isnan(value.amount) THEN NULL ELSE value.amount END AS amount,
           nullif(lower(trim(coalesce(value."offer id", value.offer_id))), '') AS offer_id,
           CASE WHEN isnan(value.reward) THEN NULL ELSE value.reward END AS reward
    FROM offer_events
),
clean_events AS (
    SELECT account_id, ev AS event, time_since_test_start, amount, offer_id, reward
    FROM norm_events
    WHERE account_id IS NOT NULL
      AND time_since_test_start IS NOT NULL
      AND ev IN ('offer received', 'offer viewed', 'offer completed', 'transaction')
)"""

# One cleaned profile per id; for conflicting ids the largest row is kept,
# as in the Spark job, so the two sides agree on every id.
CLEAN_PROFILES_CTE = r"""
profile_rows AS (
    SELECT id,
           coalesce(gender, 'Nulo') AS gender,
           CASE WHEN age = 118 THEN NULL ELSE age END AS age,
           CASE WHEN regexp_full_match(registered_on, '[0-9]{8}')
                THEN try_strptime(registered_on, '%Y%m%d')::DATE END AS registered_on,
           CASE WHEN isnan(credit_card_limit) THEN NULL ELSE credit_card_limit END
               AS credit_card_limit
    FROM customer_profiles
),
clean_profiles AS (
    SELECT id, gender, age, registered_on, credit_card_limit
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST,
                     registered_on DESC NULLS LAST, credit_card_limit DESC NULLS LAST
        ) AS rn
        FROM profile_rows
    )
    WHERE rn = 1
)"""

CLEAN_OFFERS_SQL = """
SELECT id, offer_type, min_value, discount_value, duration, channels FROM offer_catalog
"""

CLEAN_EVENTS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT * FROM clean_events
"""

CLEAN_PROFILES_SQL = f"""
WITH {CLEAN_PROFILES_CTE}
SELECT * FROM clean_profiles
"""

MERGED_EVENT_LOG_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, {CLEAN_PROFILES_CTE}
SELECT e.account_id, e.event, e.time_since_test_start, e.amount, e.offer_id, e.reward,
       o.offer_type, o.min_value, o.discount_value, o.duration, o.channels,
       p.gender, p.age, p.registered_on, p.credit_card_limit
FROM clean_events e
LEFT JOIN offer_catalog o ON e.offer_id = o.id
LEFT JOIN clean_profiles p ON e.account_id = p.id
"""
