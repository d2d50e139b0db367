"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a dozen shares and averages.  The model holds one lookup
table of scores for each of them and one for each of a few pairs.  Shallow trees,
boosted in turn feature by feature, fill the tables; to score a text is to add up
its bins' entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.hashing import text_chunks, word_hashes
from offerlens.llm.tables import read_table

FEATURES = (
    "log_words", "word_bytes", "distinct_words", "repeated_words", "distinct_lines", "words_per_line",
    "upper_case", "digits", "full_stops", "other_marks", "symbols", "bare_marks",
)
# Labelled rows that the fit reads; more would hardly change tables this small.
SAMPLE_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAF_ROWS, SMOOTHING = 120, 0.15, 5, 1.0
MIN_SCORE = 0.3

# Bytes by kind; UTF-8 bytes beyond ASCII count as letters.
_KINDS = np.zeros((5, 256))
for _row, _bytes in enumerate([range(65, 91), range(48, 58), b".", b",;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"]):
    _KINDS[_row, list(_bytes)] = 1
_IS_MARK = _KINDS[2:].any(axis=0)


def describe(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; all zero for a text without words."""
    rows = np.zeros((len(texts), len(FEATURES)))
    words, first = word_hashes(texts)
    for i, text in enumerate(texts):
        own = words[first[i] : first[i + 1]]
        if not len(own):
            continue
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        n_bytes, lines = counts.sum() - counts[[9, 10, 11, 12, 13, 32]].sum(), text.split(b"\n")
        shares = _KINDS @ counts / n_bytes
        bare = sum(text.count(b" " + mark + b" ") for mark in (b"|", b"-", b"*", b"#"))
        rows[i] = (
            np.log(len(own)), n_bytes / len(own), len(np.unique(own)) / len(own) ** 0.85, np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0,
            len(set(lines)) / len(lines), len(own) / len(lines), *shares, bare / len(own),
        )
    return rows


@dataclass
class AdditiveModel:
    """Lookup tables: ``scores[f]`` by bin of feature f, ``pair_scores[p]`` by bins of two features."""

    base: float
    edges: list[np.ndarray]
    scores: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_scores: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total = np.full(len(features), self.base)
        for f, edges in enumerate(self.edges):
            total += self.scores[f][np.searchsorted(edges, features[:, f], side="right")]
        for table, (f, g) in zip(self.pair_scores, self.pairs, strict=True):
            at = [np.searchsorted(self.pair_edges[x], features[:, x], side="right") for x in (f, g)]
            total += table[at[0], at[1]]
        return 1 / (1 + np.exp(-total))


def _gain(grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return grad**2 / (weight + SMOOTHING)


def _split(grad: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Best cut of a run of bins: its gain and the first bin on its right."""
    g, w, n = (np.cumsum(x)[:-1] for x in (grad, weight, rows))
    gains = _gain(g, w) + _gain(grad.sum() - g, weight.sum() - w) - _gain(grad.sum(), weight.sum())
    gains = np.where((n >= LEAF_ROWS) & (rows.sum() - n >= LEAF_ROWS), gains, 0)
    return (gains.max(), int(gains.argmax()) + 1) if len(gains) and gains.max() > 0 else (0.0, 0)


def _tree(grad: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores by bin of a tree with at most two cuts in a row."""
    _, cut = _split(grad, weight, rows)
    parts = [slice(0, cut), slice(cut, None)] if cut else [slice(None)]
    out = np.zeros(len(grad))
    for part in parts:
        _, inner = _split(grad[part], weight[part], rows[part])
        start = part.start or 0
        for piece in [slice(start, start + inner), slice(start + inner, part.stop)] if inner else [part]:
            out[piece] = grad[piece].sum() / (weight[piece].sum() + SMOOTHING)
    return out


def _pair_tree(grad: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """Scores of the best tree that cuts one feature, then each part by the other, and its gain."""
    best = (0.0, np.zeros_like(grad))
    for turned in (False, True):
        g, w, n = (x.T if turned else x for x in (grad, weight, rows))
        for cut in range(1, len(g)):
            gain, out = -_gain(g.sum(), w.sum()), np.zeros_like(g)
            for part in (slice(0, cut), slice(cut, None)):
                sums = [x[part].sum(axis=0) for x in (g, w, n)]
                _, inner = _split(*sums)
                for piece in [slice(0, inner), slice(inner, None)] if inner else [slice(None)]:
                    gs, ws = sums[0][piece].sum(), sums[1][piece].sum()
                    gain += _gain(gs, ws)
                    out[part, piece] = gs / (ws + SMOOTHING)
            if gain > best[0]:
                best = (gain, out.T if turned else out)
    return best


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit by cyclic boosting: in each round every feature, then every pair, adds a tree to its table.

    With no rows or one label only, every text scores the share of label 1 (0.5 without rows).
    """
    cuts = lambda bins: [np.unique(np.quantile(features[:, f], np.arange(1, bins) / bins)) if len(features) else np.empty(0) for f in range(len(FEATURES))]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts(BINS), np.zeros((len(FEATURES), BINS)), cuts(PAIR_BINS), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    bins = np.stack([np.searchsorted(e, features[:, f], side="right") for f, e in enumerate(model.edges)])
    coarse = np.stack([np.searchsorted(e, features[:, f], side="right") for f, e in enumerate(model.pair_edges)])
    total = np.full(len(labels), model.base)

    def sums(at: np.ndarray, size: int) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return [np.bincount(at, x, size) for x in (labels - p, p * (1 - p), np.ones(len(p)))]

    for _ in range(ROUNDS):
        for f in range(len(FEATURES)):
            step = RATE * _tree(*sums(bins[f], BINS))
            model.scores[f] += step
            total += step[bins[f]]

    square = lambda at: [x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(at, PAIR_BINS**2)]
    joint = {(f, g): coarse[f] * PAIR_BINS + coarse[g] for f in range(len(FEATURES)) for g in range(f)}
    model.pairs = sorted(joint, key=lambda p: -_pair_tree(*square(joint[p]))[0])[:PAIRS]
    model.pair_scores = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 4):
        for table, pair in zip(model.pair_scores, model.pairs, strict=True):
            step = RATE * _pair_tree(*square(joint[pair]))[1]
            table += step
            total += step.ravel()[joint[pair]]
    return model


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id; no label of these is learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents that are not held out, picked by a hash of the id.

    Of ids labelled twice the smaller label holds; null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull() & ~is_held_out(key)).groupBy(key).agg(F.min(label).alias("__label"))
    sample = known.orderBy(F.xxhash64(key), key).limit(sample_rows)
    # The sample is small by its parameter, so texts are picked where they lie.
    described = docs.select(key, text).join(F.broadcast(sample), key).select("__label", text).mapInArrow(_features, "label int, features array<double>").toPandas()
    features = np.stack(described["features"]) if len(described) else np.zeros((0, len(FEATURES)))
    order = np.lexsort((*features.T, described["label"]))
    return fit(features[order], described["label"].to_numpy(float)[order])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for labels, texts in text_chunks(batches):
        yield pa.RecordBatch.from_arrays([labels.cast(pa.int32()), pa.array(list(describe(texts)), pa.list_(pa.float64()))], ["label", "features"])


def with_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` (0 to 1, higher is better); null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [model.predict(describe([(t or "").encode() for t in texts[a : a + 500]])) for a in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([*found, np.empty(0)]))

    return docs.withColumn(name, score(text))


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = train_quality_model(docs, read_table(spark, source_dir, "labels"))
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return with_quality(docs.select("doc_id", "text"), model).select("doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted"))
