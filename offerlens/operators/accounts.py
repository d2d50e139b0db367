"""Deal a log out by account once, for many scans over each account's history."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.config import DEFAULT_BUCKET_WIDTH

# An account with more rows is busy: its history is spread over tasks.
BUSY_ROWS = 100_000
# At most this many accounts are; any other then has less than a thousandth of the log.
MOST_BUSY = 1000


def busy_accounts(events: DataFrame, busy_rows: int = BUSY_ROWS) -> list[str]:
    """Accounts with more than about ``busy_rows`` rows, found in one pass without a shuffle."""
    top = events.agg(F.expr(f"approx_top_k(account_id, {MOST_BUSY}, {10 * MOST_BUSY})").alias("top")).first()["top"]
    return sorted(r["item"] for r in top or [] if r["item"] is not None and r["count"] > busy_rows)


@contextmanager
def dealt_by_account(events: DataFrame, busy_rows: int = BUSY_ROWS) -> Iterator[list[tuple[DataFrame, float | None]]]:
    """Yield the log in parts, each with the bucket width that its point-in-time scans need.

    The rows of all ordinary accounts are shuffled once and kept on the executors' disks,
    partitioned by account, until the block ends; scans without buckets then need no
    further shuffle.  Busy accounts are a part of their own, scanned in buckets.
    """
    busy = busy_accounts(events, busy_rows)
    is_busy = F.col("account_id").isin(busy)
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (events.where(~is_busy) if busy else events).repartition(n, "account_id").persist(StorageLevel.DISK_ONLY)
    try:
        yield [(dealt, None)] + ([(events.where(is_busy), DEFAULT_BUCKET_WIDTH)] if busy else [])
    finally:
        dealt.unpersist()
