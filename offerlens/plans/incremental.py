"""Incremental loads: batches of raw rows merged into processed tables.

Both loads are idempotent per batch id and safe to interrupt:

* Event append: a batch's cleaned and rejected rows are written into their
  own ``batch_id=<n>`` partitions (dynamic partition overwrite), then a
  commit record is written.  Readers keep only committed batches (a semi join
  on the tiny commit table), so a run stopped inside a batch leaves nothing
  visible, and a re-run of that batch overwrites its partial files.  A
  committed batch id is skipped.  Exact repeated rows inside or across
  batches are data and are kept.
* Profile upsert: the table is split into ``PROFILE_BUCKETS`` hash buckets
  of the id.  A merge rewrites only the buckets its ids fall in: it reads
  those buckets, drops the ids it replaces, adds the batch's cleaned rows and
  writes them as a new version of just those buckets.  A manifest per merge
  names, for every bucket, the version holding it (the earlier manifest with
  the touched buckets repointed), and a commit record makes it current.  An
  interrupted merge leaves an unreferenced version that its re-run
  overwrites.  The ids whose stored values changed are written next to it.
  A committed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens import schemas
from offerlens.plans import ingest
from offerlens.streaming import sinks

BATCH = "batch_id"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/_commits"
    schema = "batch_id long, seq long, n_rows long"
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", commit long").parquet(path).drop("commit")


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return _commits(spark, root).where(F.col(BATCH) == int(batch_id)).limit(1).count() > 0


def _commit(spark: SparkSession, root: str, batch_id: int, n_rows: DataFrame) -> None:
    seq = _commits(spark, root).agg(F.coalesce(F.max("seq"), F.lit(0)).alias("s")).first()["s"] + 1
    record = n_rows.select(
        F.lit(int(batch_id)).cast("long").alias(BATCH),
        F.lit(int(seq)).cast("long").alias("seq"),
        F.col("n_rows").cast("long"),
        F.lit(int(batch_id)).cast("long").alias("commit"),
    )
    record.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "commit"
    ).parquet(f"{root}/_commits")


# ---------------------------------------------------------------- events


def append_event_batch(spark: SparkSession, raw_batch: DataFrame, batch_id: int, root: str) -> bool:
    """Clean one batch of raw events and append it; False if already committed."""
    if is_committed(spark, root, batch_id):
        return False
    sinks.write_batch(ingest.clean_events(raw_batch), f"{root}/events", batch_id)
    sinks.write_batch(ingest.quarantined_events(raw_batch), f"{root}/quarantine", batch_id)
    _commit(spark, root, batch_id, raw_batch.agg(F.count(F.lit(1)).alias("n_rows")))
    return True


def _committed_rows(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    path = f"{root}/{name}"
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    done = _commits(spark, root).select(BATCH)
    return rows.join(F.broadcast(done), BATCH, "left_semi").drop(BATCH)


def appended_events(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned event table: rows of committed batches only."""
    return _committed_rows(spark, root, "events", schemas.CLEAN_EVENTS)


def appended_quarantine(spark: SparkSession, root: str) -> DataFrame:
    schema = ingest.quarantined_events(
        spark.createDataFrame([], schemas.OFFER_EVENTS)
    ).schema
    return _committed_rows(spark, root, "quarantine", schema)


# ---------------------------------------------------------------- profiles


# Hash buckets of the profiles table.  A merge rewrites the buckets its ids
# touch, so a small batch rewrites a small share of the table; the manifest
# has at most this many rows.
PROFILE_BUCKETS = 64
_BUCKET = "bucket"


def _profile_bucket(id_col, n_buckets: int):
    return F.pmod(F.xxhash64(id_col), F.lit(n_buckets)).cast("int")


def _latest_commit(spark: SparkSession, root: str):
    last = _commits(spark, root).orderBy(F.col("seq").desc()).limit(1).collect()
    return last[0][BATCH] if last else None


def _manifest(spark: SparkSession, root: str, version) -> DataFrame:
    """(bucket, version) of every non-empty bucket of a committed merge."""
    schema = "bucket int, version long"
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/manifests/v={int(version)}")


def _read_buckets(spark: SparkSession, root: str, pointers) -> DataFrame:
    paths = [f"{root}/versions/v={int(v)}/{_BUCKET}={int(b)}" for b, v in pointers]
    if not paths:
        return spark.createDataFrame([], schemas.CLEAN_PROFILES)
    return spark.read.schema(schemas.CLEAN_PROFILES).parquet(*paths)


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The processed profiles table as of the latest committed merge."""
    pointers = _manifest(spark, root, _latest_commit(spark, root)).collect()
    return _read_buckets(spark, root, [(r[_BUCKET], r["version"]) for r in pointers])


def upsert_profile_batch(
    spark: SparkSession,
    raw_batch: DataFrame,
    batch_id: int,
    root: str,
    n_buckets: int = PROFILE_BUCKETS,
) -> bool:
    """Merge one batch of raw profiles by id; False if already committed.

    ``n_buckets`` must stay the same for every merge into one table.
    """
    if is_committed(spark, root, batch_id):
        return False
    manifest = _manifest(spark, root, _latest_commit(spark, root))
    incoming = ingest.clean_profiles(raw_batch).withColumn(
        _BUCKET, _profile_bucket(F.col("id"), n_buckets)
    )
    touched = sorted(r[_BUCKET] for r in incoming.select(_BUCKET).distinct().collect())
    old_pointers = [
        (r[_BUCKET], r["version"]) for r in manifest.where(F.col(_BUCKET).isin(touched)).collect()
    ]
    current = _read_buckets(spark, root, old_pointers).withColumn(
        _BUCKET, _profile_bucket(F.col("id"), n_buckets)
    )
    keys = incoming.select(F.col("id").alias("__id"))
    kept = current.join(keys, current["id"].eqNullSafe(keys["__id"]), "left_anti")
    merged = kept.unionByName(incoming)
    merged.write.mode("overwrite").partitionBy(_BUCKET).parquet(
        f"{root}/versions/v={int(batch_id)}"
    )
    moved = spark.createDataFrame([(int(b), int(batch_id)) for b in touched], "bucket int, version long")
    manifest.join(moved.select(_BUCKET), _BUCKET, "left_anti").unionByName(moved).write.mode(
        "overwrite"
    ).parquet(f"{root}/manifests/v={int(batch_id)}")

    old = current.select(
        F.col("id").alias("__id"), F.struct(*[F.col(c) for c in ingest.PROFILE_COLUMNS]).alias("__old")
    )
    changed = incoming.join(old, incoming["id"].eqNullSafe(old["__id"]), "inner").where(
        ~F.struct(*[F.col(c) for c in ingest.PROFILE_COLUMNS]).eqNullSafe(F.col("__old"))
    ).select("id")
    sinks.write_batch(changed, f"{root}/changed_ids", batch_id)
    _commit(spark, root, batch_id, raw_batch.agg(F.count(F.lit(1)).alias("n_rows")))
    return True


def changed_profile_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose stored values a merge replaced, with the merging batch id."""
    path = f"{root}/changed_ids"
    if not sinks.exists(spark, path):
        return spark.createDataFrame([], "id string, batch_id long")
    return spark.read.schema("id string, batch_id long").parquet(path)
