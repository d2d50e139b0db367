"""Column expressions that clean raw values.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event names of a clean log.
VALID_EVENTS = ("offer received", "offer viewed", "offer completed", "transaction")
RECEIVED, VIEWED, COMPLETED, TRANSACTION = VALID_EVENTS

# Profile age value that means "not given".
AGE_NOT_GIVEN = 118

# Category given to a blank gender.
MISSING_GENDER = "Nulo"


def normalise_event(raw: Column) -> Column:
    """Lower-case, trim, and collapse inner white-space runs to one space;
    null when the result is not one of the valid event names."""
    name = F.lower(F.trim(F.regexp_replace(raw, r"\s+", " ")))
    return F.when(name.isin(*VALID_EVENTS), name)


def normalise_offer_id(raw: Column) -> Column:
    """Trim and lower-case an offer id; empty text becomes null."""
    cleaned = F.lower(F.trim(raw))
    return F.when(cleaned != F.lit(""), cleaned)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def parse_yyyymmdd(text: Column) -> Column:
    """Date from ``yyyyMMdd`` text: exactly eight digits forming a real day,
    otherwise null (never an error)."""
    return F.when(
        text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd")
    )


def clean_age(age: Column) -> Column:
    return F.when(age != F.lit(AGE_NOT_GIVEN), age)


def clean_gender(gender: Column) -> Column:
    return F.coalesce(gender, F.lit(MISSING_GENDER))
