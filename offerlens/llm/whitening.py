"""Embedding whitening through a bidiagonal qd solver.

Blocks of centred rows are reduced by QR, task by task and then across tasks, until
one triangle R is left with the covariance of all rows.  Its size depends on the
number of dimensions alone.  Householder reflections make R bidiagonal, the dqds
recurrence finds its singular values to full relative accuracy, and twisted
factorisations give the directions that belong to them.  The covariance matrix
itself is never formed, so small variances keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.tables import read_table

EPS, TINY = np.finfo(float).eps, np.finfo(float).tiny
COMPONENTS = 32
# Partitions whose triangles one task joins.
FAN_IN = 32
# Singular values closer than this, relatively, get their directions together.
CLOSE = 1e-9
# Embedding entries count in steps of 1 / SCALE, moved by OFFSET; entries from LIMIT on are no numbers to it.
SCALE, OFFSET, LIMIT = 64, 1_000_000, 2.0**40


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, where r = U B V' with orthogonal U and V."""
    a, n = r.astype(float), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size > 0 else w

    for k in range(n):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step: the new q and e, and the running differences."""
    new_q, new_e, d = [], [], q[0] - shift
    ds = [d]
    for i, off in enumerate(e):
        new_q.append(d + off)
        if off == 0:
            new_e.append(0.0)
            d = q[i + 1] - shift
        else:
            t = q[i + 1] / new_q[-1]
            new_e.append(off * t)
            d = d * t - shift
        ds.append(d)
    return [*new_q, d], new_e, ds


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix by dqds, largest first."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, moved = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (moved + q[-1]):
            found.append(moved + max(q.pop(), 0.0))
            e = e[:-1]
            continue
        # Without a shift, the differences bound the smallest value from below.
        q, e, ds = _qd_step(q, e, 0.0)
        if min(ds) <= TINY:
            continue
        shift = (1 - 8 * EPS * len(q)) / sum(1 / d for d in ds)
        shifted = _qd_step(q, e, shift)
        if shift > EPS * moved and min(shifted[2]) >= 0:
            q, e, moved = *shifted[:2], moved + shift
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors, as columns, for well separated squared singular values of a bidiagonal matrix."""
    n, safe = len(diagonal), lambda x: np.where(np.abs(x) < TINY, TINY, x)
    d = safe(diagonal**2)
    down, up = np.zeros((n, len(values))), np.zeros((n, len(values)))
    s, p = np.zeros((n, len(values))), np.zeros((n, len(values)))
    # From the top and from the bottom; the twist is where both meet best.
    s[0] = -values
    for i in range(n - 1):
        pivot = safe(s[i] + d[i])
        down[i] = diagonal[i] * upper[i] / pivot
        s[i + 1] = upper[i] ** 2 * s[i] / pivot - values
    p[n - 1] = d[n - 1] - values
    for i in range(n - 2, -1, -1):
        pivot = safe(upper[i] ** 2 + p[i + 1])
        up[i] = diagonal[i] * upper[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - values
    twist = np.abs(s + p + values).argmin(axis=0)
    z, each = np.zeros((n, len(values))), np.arange(len(values))
    z[twist, each] = 1
    for i in range(n - 2, -1, -1):
        z[i] = np.where(i < twist, -down[i] * z[i + 1], z[i])
    for i in range(n - 1):
        z[i + 1] = np.where(i >= twist, -up[i] * z[i], z[i + 1])
    return z / np.linalg.norm(z, axis=0)


def right_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and its right singular vectors as columns."""
    diagonal, upper, v = bidiagonal(r)
    small = EPS * max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    # Where the upper diagonal vanishes, the matrix falls into parts of their own.
    ends = [*(np.flatnonzero(np.abs(upper) <= small) + 1), len(diagonal)]
    values, vectors, start = [], np.zeros_like(v), 0
    for end in ends:
        d, u = diagonal[start:end], upper[start : end - 1]
        own = squared_singular_values(d, u)
        z = _twisted(d, u, own)
        groups = np.split(np.arange(len(own)), np.flatnonzero(own[1:] < own[:-1] * (1 - CLOSE)) + 1)
        gram = np.diag(d**2 + np.append(0, u**2)) + np.diag(d[:-1] * u, 1) + np.diag(d[:-1] * u, -1)
        for group in (g for g in groups if len(g) > 1):
            # Inverse iteration on the space that such values share.
            shifted = gram - own[group].mean() * (1 + 8 * EPS) * np.eye(len(d))
            rest = np.delete(z, group, axis=1)
            block = np.random.default_rng(3).normal(size=(len(d), len(group)))
            for _ in range(3):
                block = np.linalg.solve(shifted, block)
                block = np.linalg.qr(block - rest @ (rest.T @ block))[0]
            z[:, group] = block
        vectors[start:end, start:end] = z
        values.append(own)
        start = end
    values = np.concatenate(values)
    order = np.argsort(-values, kind="stable")
    return values[order], v @ vectors[:, order]


@dataclass
class Whitening:
    """Means, as whole numbers and the fraction left, and directions that bring every variance to 1."""

    n: int
    sums: list[int]
    # One column for each component, and each component's variance.
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean; whole numbers lose no digit."""
        whole = np.array([s // self.n for s in self.sums], rows.dtype)
        return (rows - whole) - np.array([s % self.n / self.n for s in self.sums])

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _triangle(centre: Callable[[np.ndarray], np.ndarray] | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce rows to a triangle with the same sums of products."""
    r = None
    for batch in batches:
        if len(batch):
            rows = _matrix(batch.column(0))
            rows = centre(rows) if centre else rows
            r = np.linalg.qr(rows if r is None else np.concatenate([r, rows]), mode="r")
    if r is not None:
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["row"])


def column_sums(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all rows of the vectors that ``of`` makes of a block of rows; each task sends one."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [of(_matrix(batch.column(0))).sum(axis=0) for batch in batches if len(batch)]
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(sums, axis=0)])], ["sums"])

    parts = rows.mapInArrow(partial, f"sums array<{kind}>").select(F.posexplode("sums"))
    return [r[1] for r in sorted(parts.groupBy("pos").agg(F.sum("col")).collect())]


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``rows``: one column of arrays of whole numbers, of equal length, without nulls.

    Components come by falling variance.  Those without variance, beyond rounding, are left
    out.  None without rows.
    """
    n = rows.count()
    if not n:
        return None
    sums = column_sums(rows, lambda x: x, "long")
    model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    centre, parts = model.centred, int(parts)
    triangles = rows.mapInArrow(lambda b: _triangle(centre, b), "row array<double>")
    while parts > 1:
        parts = -(-parts // FAN_IN)
        triangles = triangles.repartition(parts).mapInArrow(lambda b: _triangle(None, b), "row array<double>")
    r = np.array([x[0] for x in triangles.collect()]).reshape(-1, len(sums))
    r = np.concatenate([r, np.zeros((len(sums) - len(r), len(sums)))])
    values, directions = right_directions(r)
    kept = np.flatnonzero(values > (len(sums) * EPS) ** 2 * values[0])[:components]
    return Whitening(n, sums, directions[:, kept], values[kept] / n, float((r**2).sum() / n))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened rows' covariance less the identity."""
    k = len(model.variances)

    def products(block: np.ndarray) -> np.ndarray:
        white = model.apply(block)
        return np.concatenate([white, (white[:, :, None] * white[:, None, :]).reshape(len(white), -1)], axis=1)

    found = np.array(column_sums(rows, products, "double")) / model.n
    mean, square = found[:k], found[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def deviations(model: Whitening, rows: np.ndarray) -> pa.Array:
    """Sums of (n * x - S)**2 of whole numbers, exact; null where a sum exceeds a long."""
    # Integers wrap round, so a sum that fits comes out right in the end.
    exact = ((rows * np.int64(model.n) - np.array(model.sums, np.int64)) ** 2).sum(axis=1)
    about = ((model.centred(rows) * model.n) ** 2).sum(axis=1)
    return pa.array(exact, mask=about > 2.0**63 * (1 - 1e-9))


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids and vectors of finite numbers, as whole steps: (id, steps).

    Only vectors of the most common length count, of equally common ones the longest.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT)) & (F.size("vector") > 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(usable)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = F.transform("vector", lambda x: F.floor(x * SCALE) + OFFSET)
    return rows.where(F.size("vector") == (length[0] if length else 0)).select("id", steps.alias("steps"))


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whiten embeddings: one row for each vector and component, by falling variance.

    Returns key, component (from 1), n (vectors in the fit, which are all that are usable),
    deviation (sum over dimensions of (n * x - S)**2, where x is an entry in steps and S
    its dimension's sum; null beyond a long), whitened, explained (the component's share of
    all variance) and identity_error (how far the whitened covariance is from the identity).
    Null or empty vectors, and vectors with nulls, NaN, infinite or huge (2**40) entries or of an
    unusual length take no part.  Equal vectors count each.  Without vectors, or
    where all are equal, there is no row.
    """
    rows = usable_vectors(vectors, key, vector)
    id_type = rows.schema["id"].dataType.simpleString()
    model = fit_whitening(rows.select("steps"), components)
    if model is None:
        return rows.sparkSession.createDataFrame([], f"{key} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column(1)) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), deviations(model, steps), pa.array(list(model.apply(steps)), pa.list_(pa.float64()))], ["id", "deviation", "white"])

    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    applied = rows.mapInArrow(apply, f"id {id_type}, deviation long, white array<double>").select("*", F.posexplode("white").alias("at", "whitened"))
    return applied.select(
        F.col("id").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(rows.select("steps"), model)).alias("identity_error"),
    )


def whitened_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components, each with variance 1."""
    return whitened(read_table(spark, source_dir, "embeddings"))
