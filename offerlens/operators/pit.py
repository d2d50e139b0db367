"""Point-in-time scan: aggregate each key's history up to (or from) a moment.

``point_in_time_scan(data, queries, ...)`` answers, for every query row, an
aggregate over the data rows of the same key whose time lies before (or after)
the query time.  As-of joins, running sums over a value-range frame, "next
event" lookups and "ever happened before" flags are all instances.

Why not one ``Window.partitionBy(key)``: a window partition is processed by a
single task, so an account holding a large share of the log would serialise
the whole job.  The scan is computed in two levels instead:

1. Data rows are pre-aggregated per (key, time) (map-side combine), then cut
   into buckets of ``bucket_width`` time units.  A window partitioned by
   (key, bucket) gives each query the aggregate of its own bucket up to the
   query time.
2. Per (key, bucket) totals are small (at most span / width rows per key); a
   window over them partitioned by key gives the aggregate of all earlier
   buckets.  It is joined back on (key, bucket).

Only decomposable aggregates are allowed (sum, count, max, min, including max
or min of a struct to carry a payload), so the two levels merge exactly.
Forward scans negate time and reuse the same plan.

Without a ``bucket_width`` one window by key does it all.  Keys must then have few
rows each; data and queries that are already partitioned by one of the key's columns
are not shuffled again (see ``operators.accounts``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.config import DEFAULT_BUCKET_WIDTH

_T = "__pit_t"
_B = "__pit_b"
_SIDE = "__pit_side"
_ROW = "__pit_row"

_PARTIAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_COMBINE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Agg:
    """One aggregate of the scan: output ``name``, ``kind`` and the data-side
    expression it aggregates (``count`` counts non-null values)."""

    name: str
    kind: str
    expr: Column
    inclusive: bool | None = None

    def __post_init__(self) -> None:
        if self.kind not in _PARTIAL:
            raise ValueError(f"unsupported aggregate kind {self.kind!r}")


def sum_of(name: str, expr: Column, inclusive: bool | None = None) -> Agg:
    return Agg(name, "sum", expr, inclusive)


def count_of(name: str, expr: Column, inclusive: bool | None = None) -> Agg:
    return Agg(name, "count", expr, inclusive)


def max_of(name: str, expr: Column, inclusive: bool | None = None) -> Agg:
    return Agg(name, "max", expr, inclusive)


def min_of(name: str, expr: Column, inclusive: bool | None = None) -> Agg:
    return Agg(name, "min", expr, inclusive)


def _merge(kind: str, a: Column, b: Column) -> Column:
    if kind == "sum":
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
            F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        )
    if kind == "count":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if kind == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_in_time_scan(
    data: DataFrame,
    queries: DataFrame,
    by: list[str],
    data_time: str | Column,
    query_time: str | Column,
    aggs: list[Agg],
    *,
    direction: str = "backward",
    inclusive: bool = True,
    bucket_width: float | None = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Return ``queries`` with one column per ``aggs`` entry.

    Each aggregate covers the ``data`` rows with the same ``by`` values (a null
    key matches nothing) and a time ``x`` with ``x <= q`` (backward) or
    ``x >= q`` (forward) for the query time ``q``; ``inclusive=False`` makes the
    comparison strict.  Empty histories give null, except ``count`` gives 0.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    sign = 1.0 if direction == "backward" else -1.0
    bucket = F.lit(0) if bucket_width is None else F.floor(F.col(_T) / F.lit(float(bucket_width)))
    # Rows are ordered by (time, side).  At equal times inclusive data rows
    # (side 0) come before the query (side 1) and are counted; strict data
    # rows (side 2) come after it and are not.
    query_side = 1
    parts = [f"__pit_p{i}" for i in range(len(aggs))]
    incl = [inclusive if a.inclusive is None else a.inclusive for a in aggs]

    key_ok = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in by])
    pre = (
        data.withColumn(_T, _as_col(data_time).cast("double") * F.lit(sign))
        .where(key_ok & F.col(_T).isNotNull())
        .groupBy(*by, _T)
        .agg(*[_PARTIAL[a.kind](a.expr).alias(p) for a, p in zip(aggs, parts)])
        .withColumn(_B, bucket)
    )
    part_types = {f.name: f.dataType for f in pre.schema.fields if f.name in parts}

    q_cols = queries.columns
    carried = [c for c in q_cols if c not in by] or q_cols
    qrows = queries.select(
        *[F.col(k) for k in by],
        (_as_col(query_time).cast("double") * F.lit(sign)).alias(_T),
        F.struct(*[F.col(c) for c in carried]).alias(_ROW),
    ).withColumn(_B, bucket)

    # Level 1: inside each (key, bucket), running aggregate up to the query.
    row_type = qrows.schema[_ROW].dataType

    def data_rows(side: int, keep: bool) -> DataFrame:
        return pre.select(
            *by,
            _T,
            _B,
            F.lit(side).alias(_SIDE),
            *[
                F.col(p) if i == keep else F.lit(None).cast(part_types[p]).alias(p)
                for p, i in zip(parts, incl)
            ],
            F.lit(None).cast(row_type).alias(_ROW),
        )

    sides = [data_rows(0, True)] if any(incl) else []
    if not all(incl):
        sides.append(data_rows(2, False))
    level1 = reduce(DataFrame.unionByName, sides).unionByName(
        qrows.select(
            *by,
            _T,
            _B,
            F.lit(query_side).alias(_SIDE),
            *[F.lit(None).cast(part_types[p]).alias(p) for p in parts],
            _ROW,
        )
    )
    w1 = (
        Window.partitionBy(*by, *([] if bucket_width is None else [_B]))
        .orderBy(F.col(_T).asc_nulls_first(), F.col(_SIDE))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = level1.select(
        *by,
        _B,
        _SIDE,
        _ROW,
        *[_COMBINE[a.kind](p).over(w1).alias(p) for a, p in zip(aggs, parts)],
    ).where(F.col(_SIDE) == query_side)
    row = [F.col(f"{_ROW}.{c}").alias(c) if c in carried else F.col(c) for c in q_cols]
    if bucket_width is None:
        none = F.lit(None)
        return within.select(*row, *[(_merge(a.kind, F.col(p), none) if a.kind == "count" else F.col(p)).alias(a.name) for a, p in zip(aggs, parts)])

    # Level 2: totals of the key's earlier buckets.  Data totals and the
    # buckets holding queries are gathered in one aggregate per (key, bucket);
    # a window over those few rows per key sums the strictly earlier buckets.
    level2 = (
        pre.select(*by, _B, *parts, F.lit(0).alias(_SIDE))
        .unionByName(
            qrows.select(
                *by,
                _B,
                *[F.lit(None).cast(part_types[p]).alias(p) for p in parts],
                F.lit(1).alias(_SIDE),
            )
        )
        .groupBy(*by, _B)
        .agg(
            *[_COMBINE[a.kind](p).alias(p) for a, p in zip(aggs, parts)],
            F.max(_SIDE).alias(_SIDE),
        )
    )
    w2 = (
        Window.partitionBy(*by)
        .orderBy(F.col(_B).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = (
        level2.select(
            *[F.col(k).alias(k + "e") for k in [*by, _B]],
            _SIDE,
            *[_COMBINE[a.kind](p).over(w2).alias(p + "e") for a, p in zip(aggs, parts)],
        )
        .where(F.col(_SIDE) == 1)
        .drop(_SIDE)
    )

    same_bucket = [F.col(k).eqNullSafe(F.col(k + "e")) for k in [*by, _B]]
    joined = within.join(earlier, reduce(lambda x, y: x & y, same_bucket), "left")
    return joined.select(
        *row,
        *[
            _merge(a.kind, F.col(p), F.col(p + "e")).alias(a.name)
            for a, p in zip(aggs, parts)
        ],
    )
