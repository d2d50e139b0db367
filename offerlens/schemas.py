"""Declared schemas of the raw and processed tables.

Raw tables are always read with these schemas, never inferred, so a missing
or all-null column cannot silently change a job's shape.
"""

from pyspark.sql import types as T

OFFER_CATALOG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("offer_type", T.StringType()),
        T.StructField("min_value", T.LongType()),
        T.StructField("discount_value", T.LongType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
    ]
)

CUSTOMER_PROFILES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("registered_on", T.StringType()),
        T.StructField("credit_card_limit", T.DoubleType()),
    ]
)

# The payload struct carries the offer id under two spellings, one of them
# with a space in the field name.
EVENT_VALUE = T.StructType(
    [
        T.StructField("amount", T.DoubleType()),
        T.StructField("offer id", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("reward", T.DoubleType()),
    ]
)

OFFER_EVENTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("time_since_test_start", T.DoubleType()),
        T.StructField("value", EVENT_VALUE),
    ]
)

CLEAN_EVENTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("time_since_test_start", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("reward", T.DoubleType()),
    ]
)

CLEAN_PROFILES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("registered_on", T.DateType()),
        T.StructField("credit_card_limit", T.DoubleType()),
    ]
)

RAW_SCHEMAS = {
    "offer_catalog": OFFER_CATALOG,
    "customer_profiles": CUSTOMER_PROFILES,
    "offer_events": OFFER_EVENTS,
}
