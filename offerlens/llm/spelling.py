"""Spelling variants: words one edit apart, and the more frequent form of each.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer length less one.  Then they also share half of the
longer word, at its start or at its end, so only words with such a half in common
are compared.  Words lie in padded matrices of code points, and all pairs of a
group are compared at once.  A large group is cut into blocks, and each pair of
blocks is a tile of its own; a tile returns one row for each word, never its pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.hashing import text_chunks
from offerlens.llm.tables import read_table, stage

MIN_LENGTH, MIN_COUNT = 5, 3
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 2
# One in this many runs loses a letter, which puts misspellings into clean text.
TYPO_EVERY = 97
# Code points of one block and of the matrices held at once, pairs compared at once,
# and words that a task counts before it hands them on.
BLOCK_CELLS, MATRIX_CELLS, PAIRS, COUNTED = 1 << 16, 1 << 20, 1 << 18, 200_000

# Letters a-z and U+00C0 to U+00FF in UTF-8.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % MIN_LENGTH)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _words(start: int, text: bytes, typo_every: int) -> Iterator[tuple[bytes, int]]:
    for run, n in Counter(_RUN.findall(text.translate(_LOWER))).items():
        h = crc32(run, start)
        if typo_every and h % typo_every == 0:
            letters = run.decode()
            at = h % len(letters)
            run = (letters[:at] + letters[at + 1 :]).encode()
        yield run, n


def _count(typo_every: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for ids, texts in text_chunks(batches):
        for key, text in zip(ids.to_pylist(), texts, strict=True):
            for word, n in _words(crc32(f"{'' if key is None else key}:".encode()), text, typo_every):
                counts[word] += n
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", typo_every: int = 0) -> DataFrame:
    """How often each word of MIN_LENGTH letters or more occurs in all texts: word, n.

    A word is a maximal run of Latin letters up to U+00FF; only A-Z are lower-cased.  Null
    texts have no words.  With ``typo_every``, about one in that many different words of a
    document loses a letter, always the same.
    """
    parts = docs.select(key, text).mapInArrow(lambda batches: _count(typo_every, batches), "word string, n long")
    return parts.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.sum("n").alias("n"))


def _matrices(words: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words from the left and from the right, zero beyond their ends."""
    at = np.arange(lengths.max() + 1)
    inside = at < lengths[:, None]
    left = np.zeros(inside.shape, np.uint8)
    left[inside] = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    right = np.where(inside, np.take_along_axis(left, np.maximum(lengths[:, None] - 1 - at, 0), axis=1), 0)
    return left, right


def _pairs(tile: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with the same ascending tile number, about PAIRS at a time."""
    partners = np.searchsorted(tile, tile, side="right") - np.arange(len(tile)) - 1
    before = np.concatenate(([0], np.cumsum(partners)))
    start = 0
    while start < len(tile):
        end = max(start + 1, int(np.searchsorted(before, before[start] + PAIRS, side="right")) - 1)
        a = np.repeat(np.arange(start, end), partners[start:end])
        yield a, a + 1 + np.arange(len(a)) - (before[a] - before[start])
        start = end


def _near(rows: pa.Table, tile: np.ndarray) -> pa.RecordBatch:
    """For each word of whole tiles with words near it: their number, and the most frequent of them."""
    letters = rows["letters"].combine_chunks()
    lengths, longest, block, counts = (x.to_numpy() for x in (pc.binary_length(letters), rows["longest"], rows["block"], rows["n"]))
    at_end, single = (x.to_numpy(zero_copy_only=False) for x in (rows["at_end"].combine_chunks(), rows["single"].combine_chunks()))
    left, right = _matrices(letters, lengths)
    found = []
    for a, b in _pairs(tile):
        # A tile of two blocks compares each word of one with each word of the other.
        wanted = (single[a] | (block[a] != block[b])) & (np.maximum(lengths[a], lengths[b]) == longest[a])
        a, b = a[wanted], b[wanted]
        prefix, suffix = ((side[a] != side[b]).argmax(axis=1) for side in (left, right))
        # A pair with a common first half is found by that half, not again by its ending.
        near = (prefix + suffix >= longest[a] - 1) & ~(at_end[a] & (prefix >= longest[a] // 2))
        found.append((a[near], b[near]))
    one, other = (np.concatenate([x[i] for x in found] + [x[1 - i] for x in found]) for i in (0, 1))
    # Rows of a tile are sorted by word, so of equal counts the first row is the smallest word.
    order = np.lexsort((other, -counts[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    words, best = rows["word"].combine_chunks(), other[first]
    columns = [words.take(pa.array(one[first])), pa.array(np.diff(first, append=len(one)), pa.int64()), words.take(pa.array(best)), pa.array(counts[best], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def _near_in_tiles(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare whole tiles, as many at a time as make matrices of bounded size."""
    tile = np.cumsum(np.diff(rows["tile"].to_numpy(), prepend=0) != 0)
    longest = rows["longest"].to_numpy().astype(np.int64)
    first = np.searchsorted(tile, tile)
    part = np.stack([np.cumsum(longest)[first] // MATRIX_CELLS, np.log2(longest).astype(np.int64)])
    cuts = [0, *(np.flatnonzero((np.diff(part) != 0).any(axis=0)) + 1), len(rows)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield _near(rows.slice(a, b - a), tile[a:b])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each tile; rows come sorted by longest, tile and word."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch["tile"].to_numpy()
        if waiting and len(tile) and waiting[-1]["tile"][-1].as_py() != tile[0]:
            yield from _near_in_tiles(pa.Table.from_batches(waiting))
            waiting = []
        # The last tile may go on in the next batch.
        earlier = np.flatnonzero(tile != tile[-1]) if len(tile) else tile
        cut = int(earlier[-1]) + 1 if len(earlier) else 0
        if cut:
            yield from _near_in_tiles(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        if cut < len(tile):
            waiting.append(batch.slice(cut))
    if waiting:
        yield from _near_in_tiles(pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n) one edit from others: n_near (how many), form and form_n (the most frequent, ties to the smallest).

    Words are distinct and hold code points up to U+00FF.
    """
    halves = []
    for longest in (F.char_length("word"), F.char_length("word") + 1):
        size = (longest / 2).cast("int")
        halves += [F.struct(longest.alias("longest"), F.lit(end).alias("at_end"), (F.right if end else F.left)(F.col("word"), size).alias("half")) for end in (False, True)]
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.longest", "key.at_end", F.xxhash64("key").alias("group"))
    blocks = F.ceil(F.count("*") * F.first("longest") / BLOCK_CELLS).cast("int").alias("blocks")
    worthwhile = (F.count("*") > 1) & (F.max(F.char_length("word")) == F.first("longest"))
    groups = keyed.groupBy("group").agg(blocks, worthwhile.alias("worthwhile")).where("worthwhile").select("group", "blocks")
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tiled = keyed.join(groups, "group").withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("group", F.least("block", "with"), F.greatest("block", "with"))
    rows = tiled.select("word", "n", F.encode("word", "ISO-8859-1").alias("letters"), "longest", "at_end", "block", (F.col("block") == F.col("with")).alias("single"), tile.alias("tile"))
    found = rows.repartition("tile").sortWithinPartitions("longest", "tile", "word").mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: (word, root) for each (word, form).  No word may be its own form's form."""
    links = stage(forms.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        # Each pass doubles the number of forms that a word has followed.
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = stage(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "spelling-links")
        if followed.where("moved").isEmpty():
            return links
        links = followed.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group words (word, n) with their more frequent spellings.

    Returns word, form (of the words one edit away the most frequent, if it is
    FORM_RATIO times as frequent as the word), root (the last of all forms that follow,
    or the word itself), n, n_near (number of words one edit away) and form_n.  A table
    without words gives none.
    """
    words = stage(words.select("word", "n"), "spelling-words")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")])
    found = stage(found, "spelling-forms")
    found = found.join(roots(found.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among all frequent words of the documents, with planted misspellings."""
    counts = word_counts(read_table(spark, source_dir, "documents"), typo_every=TYPO_EVERY)
    return spelling_variants(counts.where(F.col("n") >= MIN_COUNT))
