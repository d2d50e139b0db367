"""Removal of passages that repeat across documents, with a run-length index.

Windows of 50 bytes are dealt out by an anchor, the 20 bytes in them with the
smallest hash, so equal windows meet wherever they stand.  A run of windows with
one anchor is one string, known by its hash at first.  Equal strings are settled
by their hashes.  Where an anchor has different strings, their bytes are fetched:
a run-length compressed Burrows-Wheeler transform of them gives matching
statistics, and long matches with an earlier document are marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.hashing import passage_hashes, running_sums, text_chunks
from offerlens.llm.tables import read_table

WINDOW, ANCHOR = 50, 20
# Texts are cut into windows in groups of this many bytes, strings indexed in blocks of this many,
# which is quickest to sort.
CHUNK_BYTES, INDEX_BYTES = 3 << 20, 24_000
# Closes each string of an index; no UTF-8 text holds it.
END = 255
_PLACE = np.uint64((1 << 24) - 1)

# What travels of each run of windows, and in how many bytes.  Text tells apart texts that share a document id.
# Strings that repeat are known by their hash alone, so all of its bytes travel.
RUNS = {"anchor": 6, "string": 8, "doc": 8, "text": 2, "start": 4, "windows": 1}
STRINGS = {"anchor": 6, "doc": 8, "text": 2, "start": 4, "windows": 1}


def pack(values: np.ndarray, width: int) -> bytes:
    """The low bytes of whole numbers, byte by byte rather than number by number, which compresses well."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: pa.Scalar, width: int) -> np.ndarray:
    columns = np.frombuffer(data.as_buffer(), np.uint8).reshape(width, -1)
    out = np.zeros((columns.shape[1], 8), np.uint8)
    out[:, :width] = columns.T
    return out.view(np.int64).ravel()


def unpacked(batches: Iterator[pa.RecordBatch], widths: dict[str, int]) -> dict[str, np.ndarray]:
    """The numbers of all packed rows, joined by column, and their ``bytes`` if they have any."""
    parts = {name: [np.empty(0, np.int64)] for name in widths} | {"bytes": [np.empty(0, np.uint8)]}
    for batch in batches:
        for name, width in widths.items():
            parts[name] += [unpack(x, width) for x in batch[name]]
        if "bytes" in batch.schema.names:
            parts["bytes"] += [np.frombuffer(x.as_buffer(), np.uint8) for x in batch["bytes"]]
    return {name: np.concatenate(x) for name, x in parts.items()}


def packed_rows(columns: dict[str, np.ndarray], widths: dict[str, int], n_parts: int, data: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each part (anchor modulo ``n_parts``); with ``data``, also the bytes of each string."""
    part = columns["anchor"] % n_parts
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    rows = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    packed = {"part": pa.array([int(part[r[0]]) for r in rows], pa.int32())}
    packed |= {name: pa.array([pack(columns[name][r], width) for r in rows], pa.binary()) for name, width in widths.items()}
    if data is not None:
        packed["bytes"] = pa.array([data[spread(columns["at"][r], columns["windows"][r] + WINDOW - 1)].tobytes() for r in rows], pa.binary())
    return pa.RecordBatch.from_pydict(packed)


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every piece, one piece after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


class RunLengthIndex:
    """Burrows-Wheeler runs of many strings, each closed by ``END``, with the suffixes at run starts."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        ends = np.flatnonzero(text == END)
        place = np.arange(n)
        # Bytes left before the end of the string.
        self.rest = np.repeat(ends, np.diff(ends, prepend=-1)) - place
        self.order = self._suffix_order(text, place)
        before = np.concatenate(([END], text[:-1]))[self.order]
        starts = np.empty(n, bool)
        starts[:1], starts[1:] = True, (before[1:] != before[:-1]) | (before[1:] == END)
        self.run_starts = np.flatnonzero(starts)
        self.run_heads = before[self.run_starts]
        self.samples = self.order[self.run_starts]

    def _suffix_order(self, text: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Suffixes by content up to their string's end, then by place."""
        n = len(text)
        key = np.concatenate((text, np.full(8, END, np.uint8))).astype(np.uint64)
        for step in (1, 2, 4):
            key = (key[:-step] << np.uint64(8 * step)) | key[step:]
        key = key[:n]
        short = self.rest < 8
        key[short] |= np.uint64(2**64 - 1) >> (np.uint64(8) * self.rest[short].astype(np.uint64))
        self.words = key
        # Ranks by the first ``step`` bytes; a sort takes as many of them as fit into its key.
        bits, longest, step = int(n + 1).bit_length(), int(self.rest.max(initial=0)) + 1, 8
        fit = 63 // bits
        while True:
            order = np.argsort(key)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate(([True], np.diff(key[order]) != 0))[:n])
            last = step * (fit - 1) >= longest
            key = rank
            for i in range(1, fit - last):
                key = key << bits | np.where(self.rest >= i * step, rank[np.minimum(place + i * step, n - 1)], n + 1)
            if last:
                return np.argsort(key << bits | place)
            step *= fit

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes pairs of suffixes share, up to the nearer end."""
        most = np.minimum(self.rest[a], self.rest[b])
        shared, live = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(live):
            at = shared[live]
            differ = self.words[a[live] + at] ^ self.words[b[live] + at]
            equal = sum((differ >> np.uint64(8 * i) == 0).astype(np.int64) for i in range(8))
            shared[live] = np.minimum(at + equal, most[live])
            live = live[(equal == 8) & (shared[live] < most[live])]
        return shared

    def matching_statistics(self) -> np.ndarray:
        """For each place of the text, how far its suffix agrees with the one sorted before it.

        Only suffixes at run starts are compared.  Inside a run the match is
        the preceding place's without its first byte.
        """
        follows = self.run_starts[1:]
        reach = np.zeros(len(self.order), np.int64)
        reach[self.order[follows]] = self._common(self.order[follows], self.order[follows - 1]) + self.order[follows]
        return np.maximum(np.maximum.accumulate(reach) - np.arange(len(reach)), 0)

    def smallest_owner(self, owner: np.ndarray, length: int) -> np.ndarray:
        """For each place, the smallest owner of a string that holds the ``length`` bytes starting there."""
        first = np.flatnonzero(self.matching_statistics()[self.order] < length)
        smallest = np.minimum.reduceat(owner[self.order], first)
        out = np.empty(len(owner), owner.dtype)
        out[self.order] = np.repeat(smallest, np.diff(first, append=len(owner)))
        return out


def window_runs(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: hashes of anchor and string, number of the text, start and windows."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    n = len(data) - WINDOW + 1
    if n <= 0:
        return {}
    sums = running_sums(data)
    place = np.arange(len(data) - ANCHOR + 1)
    grams = passage_hashes(sums, place, place + ANCHOR)
    # The leftmost smallest hash, with its place in the low bits.
    least, width = (grams & ~_PLACE) | (place.astype(np.uint64) & _PLACE), 1
    while width < WINDOW - ANCHOR + 1:
        step = min(width, WINDOW - ANCHOR + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = least & _PLACE
    number = np.repeat(np.arange(len(texts)), sizes)[:n]
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (number[1:] != number[:-1]))))
    # Windows end where their text ends.
    windows = np.minimum(np.diff(new, append=n), (np.cumsum(sizes) - WINDOW)[number[new]] - new + 1)
    new, windows = new[windows > 0], windows[windows > 0]
    gram = new + ((anchor[new].astype(np.int64) - new) & int(_PLACE))
    low = lambda hashes, name: (hashes >> np.uint64(64 - 8 * RUNS[name])).astype(np.int64)
    return {
        "anchor": low(grams[gram], "anchor"), "string": low(passage_hashes(sums, new, new + windows + WINDOW - 1), "string"),
        "number": number[new], "start": new - (np.cumsum(sizes) - sizes)[number[new]], "windows": windows,
    }


def _deal(n_parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_chunks(batches, CHUNK_BYTES):
        if runs := window_runs(texts):
            for i, name in enumerate(("doc", "text")):
                runs[name] = ids.field(i).to_numpy(zero_copy_only=False)[runs["number"]]
            yield packed_rows(runs, RUNS, n_parts)


def _strings(runs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs by anchor, string and document; number their strings and name each one's first document."""
    order = np.lexsort((runs["doc"], runs["string"], runs["anchor"]))
    for name in RUNS:
        runs[name] = runs[name][order]
    new = np.concatenate(([True], (runs["string"][1:] != runs["string"][:-1]) | (runs["anchor"][1:] != runs["anchor"][:-1])))[: len(order)]
    return np.cumsum(new) - 1, runs["doc"][new]


def numbers(columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Columns of whole numbers as batches of rows."""
    yield from pa.table(columns).to_batches(100_000)


def span_code(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return text << 40 | start << 8 | size


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that an earlier document has too."""
    runs = unpacked(batches, RUNS)
    string, first_doc = _strings(runs)
    later = runs["doc"] > first_doc[string]
    spans = span_code(runs["text"], runs["start"], runs["windows"] + WINDOW - 1)
    yield from numbers({"doc": runs["doc"][later], "span": spans[later]})


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings, where they stand first, whose anchor other documents have in other strings."""
    runs = unpacked(batches, RUNS)
    string, first_doc = _strings(runs)
    anchor = np.cumsum(np.diff(runs["anchor"], prepend=-1) != 0) - 1
    begins = np.flatnonzero(np.diff(anchor, prepend=-1))
    if not len(begins):
        return
    owner = first_doc[string]
    several = np.minimum.reduceat(owner, begins) != np.maximum.reduceat(owner, begins)
    asked = several[anchor] & (runs["doc"] == owner)
    spans = span_code(runs["text"], runs["start"], runs["windows"] + WINDOW - 1)
    yield from numbers({"doc": runs["doc"][asked], "anchor": runs["anchor"][asked], "span": spans[asked]})


def _fetch(n_parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the strings asked for: doc, text number, text, anchors, spans."""
    for batch in batches:
        for a in range(0, batch.num_rows, 1000):
            doc, text, data, anchors, spans = batch.slice(a, 1000).columns
            size = np.diff(spans.offsets.to_numpy())
            code, texts = spans.flatten().to_numpy(), [t.as_buffer() for t in data]
            begins = np.cumsum([0, *map(len, texts)])
            strings = {"anchor": anchors.flatten().to_numpy(), "start": code >> 8 & 0xFFFFFFFF, "windows": (code & 255) - WINDOW + 1}
            strings |= {"doc": np.repeat(doc.to_numpy(), size), "text": np.repeat(text.to_numpy(), size)}
            strings["at"] = np.repeat(begins[:-1], size) + strings["start"]
            own = code >> 40 == strings["text"]
            if own.any():
                yield packed_rows({k: v[own] for k, v in strings.items()}, STRINGS, n_parts, np.frombuffer(b"".join(texts), np.uint8))


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of strings that an earlier document has in another string."""
    strings = unpacked(batches, STRINGS)
    size = strings["windows"] + WINDOW - 1
    at = np.cumsum(size) - size
    order = np.argsort(strings["anchor"], kind="stable")
    # Blocks of whole anchors.
    block = np.cumsum(size[order]) // INDEX_BYTES
    new = np.diff(strings["anchor"][order], prepend=-1) != 0
    block = np.maximum.accumulate(np.where(new, block, 0))
    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1)) if len(block) else []
    docs, codes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        own = order[a:b]
        text = np.full(int((size[own] + 1).sum()), END, np.uint8)
        put = np.cumsum(size[own] + 1) - size[own] - 1
        text[spread(put, size[own])] = strings["bytes"][spread(at[own], size[own])]
        owner = np.repeat(strings["doc"][own], size[own] + 1)
        index = RunLengthIndex(text)
        marked = (index.rest >= WINDOW) & (index.smallest_owner(owner, WINDOW) < owner)
        edge = np.diff(np.concatenate(([False], marked, [False])).astype(np.int8))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        string = np.searchsorted(put, start, side="right") - 1
        found = own[string]
        spans = span_code(strings["text"][found], strings["start"][found] + start - put[string], end - start + WINDOW - 1)
        docs.append(strings["doc"][found])
        codes.append(spans)
    yield from numbers({"doc": np.concatenate(docs), "span": np.concatenate(codes)})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each text and cut them out: doc, text number, text, spans."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])
    for batch in batches:
        for a in range(0, batch.num_rows, 500):
            rows = []
            for doc, number, text, codes in zip(*batch.slice(a, 500).columns, strict=True):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                removed = []
                if codes.is_valid:
                    code = np.sort(codes.values.to_numpy())
                    code = code[code >> 40 == number.as_py()]
                    start = code >> 8 & 0xFFFFFFFF
                    end = np.maximum.accumulate(start + (code & 255))
                    new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))[: len(code)]
                    removed = list(zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True)) if len(code) else []
                edges = [0, *(x for pair in removed for x in pair), len(text)]
                kept = b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"id": doc.as_py(), "n_bytes": len(text), "removed": [{"start": s, "end": e} for s, e in removed], "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, schema)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out of every text the passages of 50 bytes or more that an earlier document holds.

    ``key`` is an integer from 0; earlier means a smaller one.  A byte goes if it lies in a
    50-byte string that also starts in an earlier document's whole input text.
    Returns one row for each row of ``docs``: key, n_bytes, removed (array of
    start, end) and kept (the remaining bytes, which may part a character).
    Null, empty and shorter texts stay as they are, as do rows without a key;
    rows that repeat a key do not count as earlier than each other.
    """
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = lambda names: "part int, " + ", ".join(f"{name} binary" for name in names)
    number = F.coalesce(F.pmod(F.xxhash64(text), F.lit(65536)), F.lit(0))
    named = docs.select(F.col(key).cast("long").alias("doc"), number.alias("number"), F.col(text).cast("binary").alias("text"))
    # Both joins start from the same rows, so the texts are shuffled once.
    keyed = named.where("doc is not null")
    runs = keyed.select(F.struct("doc", "number").alias("id"), "text").mapInArrow(partial(_deal, n_parts), columns(RUNS))
    runs = runs.repartitionById(n_parts, F.col("part"))

    asked = runs.mapInArrow(_overlaps, "doc long, anchor long, span long").groupBy("doc").agg(F.collect_list(F.struct("anchor", "span")).alias("asked"))
    strings = keyed.join(asked, "doc").select("doc", "number", "text", "asked.anchor", "asked.span")
    strings = strings.mapInArrow(partial(_fetch, n_parts), columns([*STRINGS, "bytes"])).repartitionById(n_parts, F.col("part"))

    found = "doc long, span long"
    spans = runs.mapInArrow(_repeats, found).union(strings.mapInArrow(_matches, found)).groupBy("doc").agg(F.collect_list("span").alias("spans"))
    cut = keyed.join(spans, "doc", "left").select("doc", "number", "text", "spans")
    cut = cut.union(named.where("doc is null").withColumn("spans", F.lit(None).cast("array<long>")))
    schema = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return cut.mapInArrow(_without, schema).withColumnRenamed("id", key)


def document_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    cut = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
