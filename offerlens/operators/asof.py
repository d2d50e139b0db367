"""As-of join: attach to each left row the nearest right row of the same key.

Semantics match a classic ``merge_asof`` / ``ASOF LEFT JOIN``:

* ``direction='backward'``: the right row with the greatest time at or before
  the left time; ``'forward'``: the smallest time at or after it.
* ``allow_exact=False`` excludes right rows at exactly the left time.
* Every left row is kept; unmatched rows get nulls.  Null keys match nothing.
* There is no tolerance unless ``tolerance`` is given.

Built on :func:`offerlens.operators.pit.point_in_time_scan`, so the plan is
linear after the sort and an account with many rows is spread over buckets
rather than one task.  Spark's own as-of join plans a nested-loop join per
key and is quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.config import DEFAULT_BUCKET_WIDTH
from offerlens.operators.pit import Agg, point_in_time_scan

_MATCH = "__asof_match"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    right_columns: list[str] | None = None,
    *,
    direction: str = "backward",
    allow_exact: bool = True,
    tolerance: float | None = None,
    matched_time: str = "matched_time",
    bucket_width: float = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Return ``left`` plus ``matched_time`` and ``right_columns`` of the match.

    Ties between right rows at the same time are broken by the payload
    (largest for backward, smallest for forward), so the result is
    deterministic.
    """
    payload = list(right_columns or [])
    nearest = F.struct(
        F.col(right_time).cast("double").alias("t"), *[F.col(c) for c in payload]
    )
    kind = "max" if direction == "backward" else "min"
    out = point_in_time_scan(
        right,
        left,
        by,
        right_time,
        left_time,
        [Agg(_MATCH, kind, nearest)],
        direction=direction,
        inclusive=allow_exact,
        bucket_width=bucket_width,
    )
    matched = F.col(_MATCH)
    if tolerance is not None:
        gap = F.abs(F.col(f"{_MATCH}.t") - F.col(left_time).cast("double"))
        matched = F.when(gap <= F.lit(float(tolerance)), matched)
        out = out.withColumn(_MATCH, matched)
    return out.select(
        *left.columns,
        F.col(f"{_MATCH}.t").alias(matched_time),
        *[F.col(f"{_MATCH}.{c}").alias(c) for c in payload],
    )
