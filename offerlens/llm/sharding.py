"""K-d tree sharding: near-equal shards of documents with similar metadata.

The tree splits the corpus at weighted medians, each time along the metadata
dimension in which a node is widest, until every leaf is one shard.  Medians
come from histograms that Spark aggregates for all nodes of a level at once, so
a level costs two passes over a narrow table, whatever the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from offerlens.llm.tables import read_table, stage

# A row's key in a dimension: its position there, then bits of a hash of its id,
# which let a cut pass through rows with equal metadata.
POSITION_BITS, TIE_BITS, FINE_BITS = 10, 14, 12
# Rows of a shard are numbered in this many independent lanes.
SLOT_LANES = 64
ROW_OVERHEAD_BYTES = 16


def _position(rows: DataFrame, name: str) -> Column:
    """Where a value lies in its dimension, from 0 to 1023; null lies at 0.

    Numbers lie on a logarithmic scale and anything else at a hash of its
    value, so equal values are neighbours and no list of values is needed.
    """
    top = 2**POSITION_BITS - 1
    if isinstance(rows.schema[name].dataType, T.NumericType):
        scaled = F.floor(F.log2(F.greatest(F.col(name).cast("double"), F.lit(0.0)) + 1) * 16)
        return F.coalesce(F.least(scaled, F.lit(top)), F.lit(0)).cast("long")
    hashed = 1 + F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(top))
    return F.when(F.col(name).isNull(), 0).otherwise(hashed).cast("long")


def _descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move every row from its node to the child on its side of the cut."""
    right = F.element_at("__keys", F.col("__dim")) >= F.col("__cut")
    first = F.when(right, F.col("__first") + F.col("__left")).otherwise(F.col("__first"))
    leaves = F.when(right, F.col("__leaves") - F.col("__left")).otherwise(F.col("__left"))
    moved = F.col("__cut").isNotNull()
    return (
        rows.join(cuts, "__first", "left")
        .withColumn("__next", F.when(moved, first).otherwise(F.col("__first")))
        .withColumn("__leaves", F.when(moved, leaves).otherwise(F.col("__leaves")))
        .drop("__first", "__dim", "__cut", "__left")
        .withColumnRenamed("__next", "__first")
    )


def _cuts(placed: DataFrame, n_dims: int, spans: list[int]) -> DataFrame:
    """The cut of every node that holds more than one shard."""
    node = ["__first", "__leaves"]
    open_rows = placed.where("__leaves > 1")
    coarse = stage(
        open_rows.select(*node, "__size", F.posexplode("__keys").alias("__dim", "__key"))
        .groupBy(*node, (F.col("__dim") + 1).alias("__dim"), F.shiftright("__key", FINE_BITS).alias("__bin"))
        .agg(F.sum("__size").alias("__bytes")),
        "kd-histogram",
    )
    position = F.shiftright("__bin", TIE_BITS - FINE_BITS)
    span = F.element_at(F.array(*[F.lit(s) for s in spans]), F.col("__dim"))
    widest = (
        coarse.groupBy(*node, "__dim")
        .agg(((F.max(position) - F.min(position)) / F.first(span)).alias("__width"), F.sum("__bytes").alias("__total"))
        .groupBy(*node)
        .agg(F.max(F.struct("__width", -F.col("__dim"), "__total")).alias("__w"))
        .select(
            "__first",
            (-F.col("__w")["col2"]).alias("__dim"),
            F.floor(F.col("__leaves") / 2).cast("int").alias("__left"),
            (F.col("__w.__total") * F.floor(F.col("__leaves") / 2) / F.col("__leaves")).alias("__goal"),
        )
    )
    run = Window.partitionBy("__first").orderBy("__bin")
    crossing = (
        coarse.join(widest, ["__first", "__dim"])
        .withColumn("__upto", F.sum("__bytes").over(run))
        .where((F.col("__upto") >= F.col("__goal")) & (F.col("__upto") - F.col("__bytes") < F.col("__goal")))
        .select("__first", "__dim", "__left", "__goal", "__bin", (F.col("__upto") - F.col("__bytes")).alias("__below"))
    )
    key = F.element_at("__keys", F.col("__dim"))
    fine = (
        open_rows.join(crossing, "__first")
        .where(F.shiftright(key, FINE_BITS) == F.col("__bin"))
        .groupBy("__first", "__dim", "__left", "__goal", "__below", key.alias("__key"))
        .agg(F.sum("__size").alias("__bytes"))
        .withColumn("__upto", F.col("__below") + F.sum("__bytes").over(Window.partitionBy("__first").orderBy("__key")))
    )
    before = F.struct(F.abs(F.col("__upto") - F.col("__bytes") - F.col("__goal")), F.col("__key").alias("cut"))
    after = F.struct(F.abs(F.col("__upto") - F.col("__goal")), (F.col("__key") + 1).alias("cut"))
    return stage(
        fine.groupBy("__first", "__dim", "__left")
        .agg(F.min(F.least(before, after)).alias("__best"))
        .select("__first", "__dim", "__left", F.col("__best.cut").alias("__cut")),
        "kd-cuts",
    )


def shard_rows(
    rows: DataFrame,
    size: str,
    dimensions: list[str],
    key: str = "doc_id",
    n_shards: int | None = None,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... within the shard) to every row.

    Give the number of shards or the bytes that one should hold.  ``size`` names
    the column of row sizes; a null size counts as 0.  Rows with equal metadata
    are parted by a hash of ``key``, so a common source or a group of copies
    spreads over as many shards as its bytes need; rows that also share a key
    stay together.  Null metadata is a value of its own.  Columns named
    ``shard`` or ``slot`` are replaced.  An empty table stays empty, and with
    fewer rows than shards some shards stay empty.
    """
    tie = F.pmod(F.xxhash64(key), F.lit(2**TIE_BITS))
    keys = F.array(*[_position(rows, d) * 2**TIE_BITS + tie for d in dimensions])
    rows = rows.drop("shard", "slot").withColumns(
        {"__keys": keys, "__size": F.coalesce(F.col(size), F.lit(0)).cast("long"), "__lane": F.pmod(F.xxhash64(key, F.lit(1)), F.lit(SLOT_LANES))}
    )
    narrow = stage(rows.select("__keys", "__size"), "kd-keys")
    extent = [F.struct(F.min(F.col("__keys")[i]), F.max(F.col("__keys")[i])) for i in range(len(dimensions))]
    total, *ends = narrow.agg(F.sum("__size"), *extent).first()
    spans = [max(1, ((e[1] or 0) >> TIE_BITS) - ((e[0] or 0) >> TIE_BITS)) for e in ends]
    if n_shards is None:
        n_shards = max(1, math.ceil((total or 0) / shard_bytes))

    root = {"__first": F.lit(0), "__leaves": F.lit(n_shards)}
    placed, whole = narrow.withColumns(root), rows.withColumns(root)
    for _ in range(math.ceil(math.log2(n_shards))):
        cuts = _cuts(placed, len(dimensions), spans)
        placed, whole = _descend(placed, cuts), _descend(whole, cuts)

    lanes = placed_lanes(whole)
    order = Window.partitionBy("shard", "__lane").orderBy(key, "__size")
    return (
        whole.withColumnRenamed("__first", "shard")
        .withColumn("__n", F.row_number().over(order))
        .join(lanes, ["shard", "__lane"])
        .withColumn("slot", (F.col("__start") + F.col("__n") - 1).cast("long"))
        .select(*[c for c in rows.columns if not c.startswith("__")], "shard", "slot")
    )


def placed_lanes(whole: DataFrame) -> DataFrame:
    """The first slot of every lane of every shard."""
    before = Window.partitionBy("shard").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    return (
        whole.groupBy(F.col("__first").alias("shard"), "__lane")
        .agg(F.count("*").alias("__rows"))
        .select("shard", "__lane", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )


def document_bytes(text: str = "text") -> Column:
    """Stored size of a document: its UTF-8 bytes (none for null) and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")


def balanced_document_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", document_bytes().alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), "lang", "source", "n_chars"
    )
    sharded = shard_rows(stage(docs, "document-sizes"), "size", ["lang", "source", "n_chars"], n_shards=40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
