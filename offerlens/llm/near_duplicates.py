"""Near-duplicate documents by one-permutation MinHash.

A document is its set of word shingles.  One hash function splits the shingles
into bins, and the smallest hash of each bin is a sketch; empty bins borrow from
others (optimal densification).  Documents whose sketches agree in a band of bins
share a bucket.  Each bucket proposes a star of pairs around one of its members,
so the number of pairs grows with the bucket's size, not its square.  A pair
counts once the full shingle sets confirm it.  Members of a star that are then
still in different groups meet in blocks, where one matrix product compares all sets
of two blocks.  So no link within a bucket is lost, and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.hashing import mixed, text_chunks, word_hashes
from offerlens.llm.tables import read_table, stage

# 32 bands of 5 bins: a pair of similarity 0.8 shares a bucket in all but 3 of a million cases.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
# The bins from which an empty bin borrows, in order.
_LENDERS = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])
# Shingles of the sets in one block, and columns of one matrix product.
BLOCK_SHINGLES, COLUMNS = 1 << 18, 1 << 12


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text is one shingle."""
    hashes, first = word_hashes(texts)
    factors = mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(hashes) - words + 1)
    combined = np.zeros(n, np.uint64)
    for i in range(words):
        combined += hashes[i : i + n] * factors[i]
    combined = mixed(combined)
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= words:
            yield np.unique(combined[a : b - words + 1])
        elif b > a:
            # The number of words keeps it apart from a shingle.
            yield mixed((hashes[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The buckets of a set of shingles, one for each band."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    lowest, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    lowest[bins[first]], filled[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~filled)
    lenders = _LENDERS[empty]
    lowest[empty] = lowest[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    rows = mixed(lowest + np.arange(BINS, dtype=np.uint64)).reshape(BANDS, ROWS)
    return mixed((rows * np.arange(1, 2 * ROWS, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _set_key(shingles: np.ndarray) -> int:
    return int(mixed(mixed(shingles ^ np.uint64(0x5DEECE66D)).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sketches(words: int, describe: Callable[[np.ndarray], np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_chunks(batches):
        sets = list(shingle_sets(texts, words))
        described = _lists([describe(s) if len(s) else s for s in sets])
        columns = [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.int64()), described]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", "hashes"])


def _itself(shingles: np.ndarray) -> np.ndarray:
    return shingles


def connected(links: DataFrame) -> DataFrame | None:
    """One label for each group of nodes that links (a, b) join: (node, label), or None without links.

    Every node hooks onto its smallest neighbour and the links then join what
    their ends hooked onto.  The graph shrinks until no link is left.
    """
    found = None
    while True:
        links = links.where("a != b")
        links = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
        if links.isEmpty():
            return found
        nearest = links.groupBy("a").agg(F.min("b").alias("b"))
        hooks = stage(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "hooks")
        ends = [hooks.select(F.col("node").alias(end), F.col("label").alias(f"to_{end}")) for end in "ab"]
        links = links.where("a < b").join(ends[0], "a").join(ends[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        found = hooks if found is None else relabelled(found, hooks)


def relabelled(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the label that ``found`` gives to their present one, if any."""
    onward = found.select(F.col("node").alias("label"), F.col("label").alias("onward"))
    return rows.join(onward, "label", "left").withColumn("label", F.coalesce("onward", "label")).select(*rows.columns)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("hashes").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    similar = (100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))
    return pairs.join(right, "b").join(left, "a").where(similar).select(*pairs.columns)


def _links_between(percent: int, tile: pa.Table) -> pa.Table:
    """Links (a, b) of labels whose members have similar sets; each label names one of those that it is joined with."""
    label, side, sizes = (tile[c].to_numpy() for c in ("label", "side", "n_shingles"))
    hashes = tile["hashes"].combine_chunks()
    of = np.repeat(np.arange(len(tile)), np.diff(hashes.offsets.to_numpy()))
    _, column, often = np.unique(hashes.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Shingles of a single text are in no intersection.
    number = np.cumsum(often > 1) - 1
    of, column = of[often[column] > 1], number[column[often[column] > 1]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(tile), len(tile)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        has = np.zeros((len(tile), COLUMNS), np.float32)
        has[of[a:b], column[a:b] - start] = 1
        common += has @ has.T
    similar = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    # A tile of two blocks is about links between them.
    similar &= (label[:, None] != label) & ((side[:, None] != side) | (side.max() == 0))
    one, other = np.nonzero(similar)
    lowest = np.minimum(label[one], label[other])
    names, at = np.unique(np.concatenate([label[one], label[other]]), return_inverse=True)
    ends = at.reshape(2, -1)
    group = np.arange(len(names))
    while (group[ends[0]] != group[ends[1]]).any():
        lowest = np.minimum(group[ends[0]], group[ends[1]])
        for end in ends:
            np.minimum.at(group, group[end], lowest)
        group = group[group]
    return pa.table({"a": names, "b": names[group]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _late_links(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the labels of a star's members: (centre, node, n_shingles, label).

    Members with the star's most frequent label need no comparison with each other, so
    the work grows with the number of the others.
    """
    common = stars.groupBy("centre").agg(F.mode("label", True).alias("common"))
    stars = stars.join(common, "centre").withColumn("linked", F.col("label") == F.col("common"))
    blocks = lambda linked: F.ceil(F.sum(F.when(F.col("linked") == linked, F.col("n_shingles"))) / BLOCK_SHINGLES).cast("int")
    sizes = stars.groupBy("centre").agg(blocks(True).alias("n_linked"), blocks(False).alias("n_others")).where("n_others > 0")
    # Blocks 0 to n_others - 1 hold the others, the blocks that follow the linked members.
    own = F.pmod(F.xxhash64("node"), F.when(F.col("linked"), F.col("n_linked")).otherwise(F.col("n_others"))).cast("int")
    block = F.when(F.col("linked"), F.col("n_others")).otherwise(0) + own
    partners = F.when(F.col("linked"), F.col("n_others")).otherwise(F.col("n_others") + F.col("n_linked"))
    tiled = stars.join(sizes, "centre").withColumn("block", block).withColumn("partner", F.explode(F.sequence(F.lit(0), partners - 1)))
    tiled = tiled.select("node", "label", "centre", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), (F.col("block") > F.col("partner")).cast("int").alias("side"))
    return tiled.join(sets, "node").groupBy("centre", "low", "high").applyInArrow(lambda tile: _links_between(percent, tile), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-equal texts.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  Returns one row for each row
    of ``docs``: key, n_shingles, component_id (smallest key in its group) and
    kept (whether it is that one).  Equal texts are one node, so any number of
    copies costs one.  Texts without words and rows without a key are linked with
    nothing and kept.  Rows that repeat a key each get the group of their own text.
    """
    named = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = named.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_shingles long, node long, hashes array<long>"
    sketches = stage(named.mapInArrow(partial(_sketches, words, band_keys), schema), "sketches")
    linkable = sketches.where("n_shingles > 0 and id is not null")
    nodes = stage(linkable.groupBy("node", "n_shingles").agg(F.min(F.struct("id", "hashes")).alias("first")).select("node", "n_shingles", "first.*"), "sets")

    placed = nodes.select("node", "n_shingles", F.explode("hashes").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stage(placed.join(shared, "bucket"), "buckets")
    # The text from which the others were made shares most buckets with most others.
    central = members.groupBy("node").agg(F.sum("members").alias("central"))
    centres = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("central", "node"))["node"].alias("centre"))
    stars = stage(members.join(centres, "bucket").select("centre", "node", "n_shingles").distinct(), "stars")

    authors = nodes.join(central, "node", "left_semi").select("id", "node")
    texts = named.join(authors.select("id").distinct(), "id", "left_semi")
    sets = texts.mapInArrow(partial(_sketches, words, _itself), schema).join(authors, ["id", "node"], "left_semi")
    sets = stage(sets.dropDuplicates(["node"]).select("node", "n_shingles", "hashes"), "shingles")

    labels = nodes.select("node", F.col("node").alias("label"))
    sizes = nodes.select(F.col("node").alias("centre"), F.col("n_shingles").alias("n_centre"))
    pairs = stars.where("centre != node").join(sizes, "centre").where(f"100 * least(n_shingles, n_centre) >= {percent} * greatest(n_shingles, n_centre)")
    found = connected(_confirmed(pairs.select(F.col("centre").alias("a"), F.col("node").alias("b")), sets, percent))
    if found is not None:
        labels = stage(relabelled(labels, found), "labels")
    found = connected(_late_links(stage(stars.join(labels, "node"), "labelled-stars"), sets, percent))
    if found is not None:
        labels = relabelled(labels, found)
    labels = stage(labels, "labels")

    lowest = nodes.join(labels, "node").groupBy("label").agg(F.min("id").alias("component_id"))
    groups = labels.join(lowest, "label").select("node", "component_id")
    found = sketches.join(groups, "node", "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id", kept.alias("kept"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest key stays.

    Of repeated rows one stays.  Texts without words and rows without a key all stay.
    """
    kept = near_duplicates(docs, key, text).where("kept and n_shingles > 0").select(F.col(key).alias("__key")).distinct()
    linked = (F.col(key).isNotNull()) & F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    once = docs.where(linked).join(kept, F.col(key) == F.col("__key"), "left_semi").dropDuplicates([key, text])
    return once.unionByName(docs.where(~linked))


def near_duplicate_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=2)
