"""Hashes of words and passages for whole batches of texts, in numpy.

A text is a polynomial over its bytes, modulo 2**64.  From the running sums of
its terms the hash of any passage follows in constant time, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C55
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# A-Z count as a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Texts are worked on in groups of about this many bytes, which bounds the memory of a task.
CHUNK_BYTES = 1 << 20

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1."""
    if len(_powers[base]) < n:
        terms = np.full(max(n, CHUNK_BYTES + CHUNK_BYTES // 4), base, np.uint64)
        terms[0] = 1
        _powers[base] = np.cumprod(terms, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def running_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums of the terms before each byte; one longer than ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def passage_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the passages from ``start`` up to ``end``; equal passages have equal hashes."""
    return mixed((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, letter case of A-Z aside, and the place of each text's first word.

    Words are separated by ASCII white space.  The second array is one longer
    than ``texts``, so text i has the words from ``first[i]`` up to ``first[i + 1]``.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    edges = np.diff(np.concatenate(([True], IS_SPACE[data], [True])).astype(np.int8))
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return passage_hashes(running_sums(data, LOWER_VALUES), start, end), np.searchsorted(start, offsets)


def text_chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and UTF-8 texts (null: empty) of a batch's first two columns, about ``chunk_bytes`` at a time."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]) if len(texts) else np.empty(0)
        part = np.cumsum(sizes) // chunk_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield ids.slice(a, b - a), [t or b"" for t in texts.slice(a, b - a).to_pylist()]
