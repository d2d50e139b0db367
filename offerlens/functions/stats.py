"""Exact percentiles and box-plot statistics, computed without gathering a
group's values in one place.

Values are first counted per (group, value).  A point-in-time scan over the
value axis gives each distinct value the number of values below it, so the
value at any 0-based rank is found by a range lookup.  Percentiles use linear
interpolation between the closest ranks (position p * (n - 1)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.pit import point_in_time_scan, sum_of

_G = "__g"
_V = "__v"
_C = "__c"


def _group_struct(group_cols: list[str]) -> Column:
    # A struct is never null even when its fields are, so null groups form
    # their own group instead of being dropped by the scan.
    if group_cols:
        return F.struct(*[F.col(c) for c in group_cols])
    return F.struct(F.lit(0).alias("all"))


def value_counts(df: DataFrame, group_cols: list[str], value: str | Column) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(_group_struct(group_cols).alias(_G), v.cast("double").alias(_V))
        .where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V)))
        .groupBy(_G, _V)
        .agg(F.count(F.lit(1)).alias(_C))
    )


def percentiles_from_counts(
    counts: DataFrame, probs: list[float], bucket_width: float
) -> DataFrame:
    """(group struct, p, value) for each group and each p in ``probs``."""
    ranked = point_in_time_scan(
        counts,
        counts,
        [_G],
        _V,
        _V,
        [sum_of("__before", F.col(_C))],
        direction="backward",
        inclusive=False,
        bucket_width=bucket_width,
    ).withColumn("__before", F.coalesce(F.col("__before"), F.lit(0)))
    targets = (
        counts.groupBy(_G)
        .agg(F.sum(_C).alias("__n"))
        .select(_G, "__n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .withColumn("__pos", F.col("p") * (F.col("__n") - 1))
        .withColumn("__lo", F.floor("__pos"))
        .withColumn("__hi", F.ceil("__pos"))
    )
    r = ranked.select(
        F.col(_G).alias("__rg"), F.col(_V), F.col("__before"), (F.col("__before") + F.col(_C)).alias("__after")
    )
    hit_lo = (r["__before"] <= targets["__lo"]) & (targets["__lo"] < r["__after"])
    hit_hi = (r["__before"] <= targets["__hi"]) & (targets["__hi"] < r["__after"])
    joined = targets.join(r, (targets[_G] == r["__rg"]) & (hit_lo | hit_hi), "inner")
    return (
        joined.groupBy(_G, "p", "__pos", "__lo")
        .agg(
            F.max(F.when(hit_lo, F.col(_V))).alias("__vlo"),
            F.max(F.when(hit_hi, F.col(_V))).alias("__vhi"),
        )
        .select(
            _G,
            "p",
            (
                F.col("__vlo") + (F.col("__pos") - F.col("__lo")) * (F.col("__vhi") - F.col("__vlo"))
            ).alias("value"),
        )
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value: str | Column,
    probs: list[float],
    bucket_width: float = 1.0,
) -> DataFrame:
    """One row per (group, p) with the exact interpolated percentile."""
    pct = percentiles_from_counts(value_counts(df, group_cols, value), probs, bucket_width)
    return pct.select(*[F.col(f"{_G}.{c}").alias(c) for c in group_cols], "p", "value")


def box_stats(
    df: DataFrame, group_cols: list[str], value: str | Column, bucket_width: float = 1.0
) -> DataFrame:
    """Per group: n, q1, median, q3, whiskers at 1.5 IQR and outlier count."""
    counts = value_counts(df, group_cols, value)
    pct = percentiles_from_counts(counts, [0.25, 0.5, 0.75], bucket_width)
    box = pct.groupBy(_G).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    box = box.withColumn("__low", F.col("q1") - F.lit(1.5) * iqr).withColumn(
        "__high", F.col("q3") + F.lit(1.5) * iqr
    )
    c = counts.withColumnRenamed(_G, "__cg")
    joined = c.join(box, c["__cg"] == box[_G], "inner")
    inside_low = F.col(_V) >= F.col("__low")
    inside_high = F.col(_V) <= F.col("__high")
    stats = joined.groupBy(_G, "q1", "median", "q3").agg(
        F.sum(_C).alias("n"),
        F.min(F.when(inside_low, F.col(_V))).alias("lower_whisker"),
        F.max(F.when(inside_high, F.col(_V))).alias("upper_whisker"),
        F.sum(F.when(~(inside_low & inside_high), F.col(_C)).otherwise(F.lit(0))).alias("n_outliers"),
    )
    return stats.select(
        *[F.col(f"{_G}.{c}").alias(c) for c in group_cols],
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )
