"""The bucketed profile upsert equals a plain "latest batch wins" merge.

Small raw profile batches are built here: new ids, replaced ids, an id
repeated inside one batch with equal rows, the age sentinel, a missing
gender and an unparseable registration day.  After every merge the stored
table must hold exactly the cleaned rows of each id's latest batch, a merge
must rewrite only the buckets its ids fall in, a committed batch must be
skipped, and a merge that stopped before its commit must leave no trace once
re-run.
"""

from __future__ import annotations

import os
import tempfile

from compare import normalise
from offerlens import schemas
from offerlens.plans import incremental, ingest

N_BUCKETS = 4

# Made-up profile rows for the test.
BATCHES = [
    [
        ("a1", "F", 30, "20170101", 50000.0),
        ("a2", "M", 118, "20160512", 70000.0),
        ("a3", None, 45, "not a day", None),
        ("a4", "O", 61, "20180230", 90000.0),
    ],
    [
        ("a2", "M", 40, "20160512", 72000.0),
        ("a5", "F", 22, "20181111", 30000.0),
        ("a5", "F", 22, "20181111", 30000.0),
    ],
    [
        ("a3", "F", 46, "20150101", 40000.0),
        ("a6", None, 118, None, None),
    ],
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_PROFILES)


def _stored(spark, root):
    return set(normalise([tuple(r) for r in incremental.current_profiles(spark, root).collect()]))


def _expected(spark, upto):
    latest = {}
    for rows in BATCHES[: upto + 1]:
        for r in rows:
            latest[r[0]] = r
    cleaned = ingest.clean_profiles(_raw(spark, list(latest.values())))
    return set(normalise([tuple(r) for r in cleaned.collect()]))


def test_merge_matches_latest_batch_wins(spark):
    root = tempfile.mkdtemp(prefix="offerlens-upsert-", dir="/tmp")
    for b, rows in enumerate(BATCHES):
        assert incremental.upsert_profile_batch(spark, _raw(spark, rows), b, root, N_BUCKETS)
        got = incremental.current_profiles(spark, root)
        assert got.count() == got.select("id").distinct().count()
        assert _stored(spark, root) == _expected(spark, b)
    # A committed batch is skipped and changes nothing.
    assert not incremental.upsert_profile_batch(spark, _raw(spark, BATCHES[1]), 1, root, N_BUCKETS)
    assert _stored(spark, root) == _expected(spark, len(BATCHES) - 1)


def test_merge_rewrites_only_touched_buckets(spark):
    root = tempfile.mkdtemp(prefix="offerlens-upsert-", dir="/tmp")
    incremental.upsert_profile_batch(spark, _raw(spark, BATCHES[0]), 0, root, N_BUCKETS)
    incremental.upsert_profile_batch(spark, _raw(spark, BATCHES[2]), 2, root, N_BUCKETS)
    ids = _raw(spark, BATCHES[2]).select("id")
    touched = {
        r[0] for r in ids.select(incremental._profile_bucket(ids["id"], N_BUCKETS)).collect()
    }
    written = {
        int(d.split("=")[1])
        for d in os.listdir(os.path.join(root, "versions", "v=2"))
        if d.startswith("bucket=")
    }
    assert written == touched
    assert len(written) < N_BUCKETS


def test_interrupted_merge_is_invisible_and_rerun_completes(spark):
    root = tempfile.mkdtemp(prefix="offerlens-upsert-", dir="/tmp")
    incremental.upsert_profile_batch(spark, _raw(spark, BATCHES[0]), 0, root, N_BUCKETS)
    before = _stored(spark, root)
    # A merge that stopped after writing its version but before its commit.
    cleaned = ingest.clean_profiles(_raw(spark, BATCHES[1][:1]))
    partial = cleaned.withColumn("bucket", incremental._profile_bucket(cleaned["id"], N_BUCKETS))
    partial.write.partitionBy("bucket").parquet(os.path.join(root, "versions", "v=1"))
    assert _stored(spark, root) == before
    assert incremental.upsert_profile_batch(spark, _raw(spark, BATCHES[1]), 1, root, N_BUCKETS)
    assert _stored(spark, root) == _expected(spark, 1)
