"""Put columns that were computed apart for the same rows side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(keys: list[str], frames: list[DataFrame]) -> DataFrame:
    """One row for each distinct ``keys`` with the other columns of all ``frames``.

    Each frame holds a key at most once; null keys are equal to each other.  Where a
    frame lacks a key, its columns are null.  Two frames may share no column but keys.

    Features computed one from another repeat all work below them, because each
    point-in-time scan reads its queries twice.  Computed apart from the same narrow
    rows and gathered here in one shuffle, each feature adds only its own reads.
    """
    columns = [c for f in frames for c in f.columns if c not in keys]
    if len(set(columns)) < len(columns):
        raise ValueError(f"frames share columns other than {keys}: {sorted(columns)}")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
