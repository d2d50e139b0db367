"""Column expressions for calendar and channel features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the cyclic day-of-year encoding: the literal pi approximation
# and a fixed 365-day year, used as given in every year.
PI_LITERAL = 3.14159
DAYS_PER_YEAR = 365

# The four channels an offer can be sent through.
CHANNELS = ("email", "web", "mobile", "social")


def day_angle(date_col: Column) -> Column:
    """dayofyear * 2 * 3.14159 / 365, evaluated left to right."""
    return F.dayofyear(date_col) * F.lit(2) * F.lit(PI_LITERAL) / F.lit(DAYS_PER_YEAR)


def calendar_columns(date_col: Column) -> dict[str, Column]:
    angle = day_angle(date_col)
    return {
        "registered_on_seno": F.sin(angle),
        "registered_on_cos": F.cos(angle),
        "year_registered": F.year(date_col),
        "month_registered": F.month(date_col),
    }


def has_channel(channels: Column, name: str) -> Column:
    """True when the list holds ``name`` exactly; false otherwise (a null
    element does not make it null); null only when the list is null."""
    return F.when(
        channels.isNotNull(), F.coalesce(F.array_contains(channels, name), F.lit(False))
    )


def channel_columns(channels: Column) -> dict[str, Column]:
    out = {c: has_channel(channels, c) for c in CHANNELS}
    out["qtd_canais"] = F.when(channels.isNotNull(), F.size(channels).cast("int"))
    return out


def channel_set(channels: Column) -> Column:
    """The channel list sorted and joined with ',' (order-free label)."""
    return F.when(channels.isNotNull(), F.array_join(F.array_sort(channels), ","))
