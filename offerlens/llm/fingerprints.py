"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of all hashes.  It
grows with its text, so a short text's share in a long one can be estimated, and the
fingerprint of several texts together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.tables import read_table, stage

WORDS = 5
# One hash in this many is kept.
SCALE = 8
_KEPT_BELOW = -(2**63) + 2**64 // SCALE


def with_fingerprint(docs: DataFrame, text: str, name: str, words: int = WORDS) -> DataFrame:
    """``docs`` with an array ``name`` of the kept shingle hashes of a text, sorted.

    Shingles are ``words`` lower-case words in a row; a shorter text, also one without
    words or null, is one shingle.  A text with no hash below the threshold keeps its smallest.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("__words") - (words - 1), F.lit(1)))
    hashed = docs.withColumn("__words", split).withColumn("__hashes", F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, words))))
    below = F.filter("__hashes", lambda h: h < F.lit(_KEPT_BELOW))
    hashed = hashed.withColumn("__below", F.sort_array(F.array_distinct(below)))
    kept = F.when(F.size("__below") > 0, F.col("__below")).otherwise(F.array(F.array_min("__hashes")))
    return hashed.withColumn(name, kept).drop("__words", "__hashes", "__below")


def likeness(a: str, b: str) -> Column:
    """Estimated share of the smaller text's shingles that the other has, too."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def following(keys: DataFrame, key: str = "key") -> DataFrame:
    """``keys`` (distinct) with ``next``, the next smaller key; after the smallest comes the largest.

    Keys are dealt out by range, so each part finds its own order; only the
    first key of each part is needed beyond it.
    """
    n = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = stage(keys.repartitionByRange(n, F.col(key).desc()).withColumn("__part", F.spark_partition_id()), "key-order")
    firsts = parts.groupBy("__part").agg(F.max(key).alias("__first"))
    in_order = Window.orderBy("__part")
    after = F.coalesce(F.lead("__first").over(in_order), F.first("__first").over(in_order))
    firsts = firsts.select("__part", after.alias("__after"))
    own = F.lead(key).over(Window.partitionBy("__part").orderBy(F.col(key).desc()))
    return parts.withColumn("next", own).join(firsts, "__part").withColumn("next", F.coalesce("next", "__after")).drop("__part", "__after")


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, and the same text with its last third written over.

    The last third of the code points gives way to as many (or all) from the start of the
    next document, by descending key.  Returns key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text and to the next
    document).  Null texts are empty, and null is the smallest key.  Of documents that repeat
    a key, each gets its own row, and the first by text is the next document of others.  A
    single document is its own next one.
    """
    # A struct is never null, so null keys are ordered and joined like others.
    rows = docs.select(F.struct(F.col(key).alias("key")).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    third = lambda of: F.floor(F.char_length(of) / 3).cast("int")
    order = following(rows.groupBy("key").agg(F.max(third("text")).alias("third")))
    rows = with_fingerprint(rows, "text", "hashes")
    starts = order.select(F.col("key").alias("for"), F.col("next").alias("key"), "third").join(rows, "key")
    starts = starts.groupBy("for").agg(F.min(F.struct(F.left("text", F.col("third")).alias("start"), F.col("hashes").alias("next_hashes"))).alias("next"))
    edited = F.concat(F.left("text", F.char_length("text") - third("text")), F.left("next.start", third("text")))
    joined = rows.join(starts, rows["key"] == starts["for"]).select("key", "hashes", F.char_length("text").cast("long").alias("n_chars"), edited.alias("edited"), "next.next_hashes")
    return with_fingerprint(joined, "edited", "edited_hashes").select(
        F.col("key.key").alias(key),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("hashes").alias("fingerprint"),
        as_text("edited_hashes").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"),
        likeness("hashes", "next_hashes").alias("near_next"),
    )


def document_fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change with an edit."""
    return edited_fingerprints(read_table(spark, source_dir, "documents"))
