"""Approximate nearest neighbours by inner product: robust-pruned directed graphs.

Vectors are dealt into shards, and each shard becomes a graph.  Greedy searches
propose neighbours for a vector; relaxed distance pruning keeps those that lead in
different directions.  A query runs a beam search in every shard's graph, and the
best of all shards are its neighbours.  All searches of a batch move in step, so
their distances are matrix products.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerlens.llm.tables import read_table, stage

SHARD_ROWS, QUERY_ROWS = 8192, 8192
# Neighbours kept for each vector, beam widths for building and searching, slack of the pruning.
DEGREE, BUILD_BEAM, SEARCH_BEAM, SLACK = 24, 32, 96, 1.2
# Vectors that enter the graph together, and rows of one matrix product.
STEP, BATCH = 2048, 512


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", x, x)


class NeighbourGraph:
    """Vectors with at most ``DEGREE`` neighbours each (-1: none) and the place where searches start.

    Inner products become distances in one more dimension, which brings all
    vectors to the length of the longest.
    """

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray | None = None):
        norms = _squares(vectors)
        extra = np.sqrt(np.maximum(norms.max() - norms, 0))
        self.points = np.concatenate([vectors, extra[:, None]], axis=1).astype(np.float32)
        self.points /= np.float32(np.sqrt(norms.max()))
        self.entry = int(_squares(self.points - self.points.mean(axis=0)).argmin())
        self.neighbours = self._build() if neighbours is None else neighbours

    def _build(self) -> np.ndarray:
        n, random = len(self.points), np.random.default_rng(11)
        self.neighbours = np.full((n, DEGREE), -1, np.int32)
        self.neighbours[:, : DEGREE // 2] = random.integers(0, n, (n, DEGREE // 2))
        for slack in (1.0, SLACK):
            order = random.permutation(n)
            for a in range(0, n, STEP):
                rows = order[a : a + STEP]
                new = []
                for part in np.array_split(rows, math.ceil(len(rows) / BATCH)):
                    found, _ = self.search(self.points[part], BUILD_BEAM)
                    new.append(self._prune(part, np.concatenate([found, self.neighbours[part]], axis=1), slack))
                self.neighbours[rows] = np.concatenate(new)
                self._link_back(rows, slack)
        return self.neighbours

    def _link_back(self, rows: np.ndarray, slack: float) -> None:
        """Offer each row to its neighbours as a neighbour of theirs."""
        to, back = self.neighbours[rows].ravel(), np.repeat(rows, DEGREE)
        order = np.argsort(to, kind="stable")
        to, back = to[order][np.searchsorted(to[order], 0) :], back[order][np.searchsorted(to[order], 0) :]
        if not len(to):
            return
        first = np.flatnonzero(np.diff(to, prepend=-1))
        rank = np.arange(len(to)) - np.repeat(first, np.diff(first, append=len(to)))
        for turn in range(0, rank.max() + 1, DEGREE):
            part = (rank >= turn) & (rank < turn + DEGREE)
            targets, at = np.unique(to[part], return_inverse=True)
            offers = np.full((len(targets), DEGREE), -1, np.int32)
            offers[at, rank[part] - turn] = back[part]
            for a in range(0, len(targets), BATCH):
                own = targets[a : a + BATCH]
                self.neighbours[own] = self._prune(own, np.concatenate([self.neighbours[own], offers[a : a + BATCH]], axis=1), slack)

    def _prune(self, rows: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
        """Keep the nearest candidate, drop those much nearer to it than to the row, and so on."""
        candidates = np.sort(np.where(candidates == rows[:, None], -1, candidates), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        points = self.points[candidates]
        far = np.where(candidates < 0, np.inf, _squares(points - self.points[rows][:, None]))
        own = _squares(points)
        between = own[:, :, None] + own[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        kept, each = np.full((len(rows), DEGREE), -1, np.int32), np.arange(len(rows))
        left = far.copy()
        for i in range(DEGREE):
            best = left.argmin(axis=1)
            alive = np.isfinite(left[each, best])
            if not alive.any():
                break
            kept[alive, i] = candidates[each, best][alive]
            left[(slack**2 * between[each, best] <= far) & alive[:, None]] = np.inf
            left[each, best] = np.inf
        return kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest points found for each query, nearest first (-1: none), and their distances."""
        each, expand = np.arange(len(queries))[:, None], 4
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, -1] = seen[:, self.entry] = True
        ids = np.full((len(queries), beam), -1, np.int32)
        far = np.full((len(queries), beam), np.inf, np.float32)
        done = np.ones((len(queries), beam), bool)
        ids[:, 0], far[:, 0], done[:, 0] = self.entry, _squares(self.points[self.entry] - queries), False
        while True:
            # The nearest points whose neighbours were not looked at; points are sorted by distance.
            turn = np.argsort(done, axis=1, kind="stable")[:, :expand]
            fresh = ~done[each, turn]
            if not fresh.any():
                return ids, far
            done[each, turn] = True
            near = np.where(fresh[:, :, None], self.neighbours[ids[each, turn]], -1).reshape(len(queries), -1)
            near = np.where(seen[each, near], -1, near)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[each, near] = True
            distance = np.full(near.shape, np.inf, np.float32)
            row, column = np.nonzero(near >= 0)
            distance[row, column] = _squares(self.points[near[row, column]] - queries[row])
            ids, far = np.concatenate([ids, near], axis=1), np.concatenate([far, distance], axis=1)
            done = np.concatenate([done, near < 0], axis=1)
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            ids, far, done = ids[each, order], far[each, order], done[each, order]


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([x.flatten().to_numpy() for x in lists.chunks]).reshape(len(lists), -1)


def _graph(table: pa.Table) -> pa.Table:
    """Add each vector's place in its shard and its neighbours' places."""
    neighbours = NeighbourGraph(_matrix(table["vector"]).astype(np.float64)).neighbours
    table = table.set_column(0, "ids", table["ids"].cast(pa.list_(pa.int64())))
    return table.append_column("at", pa.array(np.arange(len(table)), pa.int32())).append_column("neighbours", pa.array(list(neighbours), pa.list_(pa.int32())))


def _search(top: int, graph: pa.Table, queries: pa.Table) -> pa.Table:
    """The best ``top`` of one shard for each query, scored on the original vectors."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(graph) or not len(queries):
        return schema.empty_table()
    graph = graph.sort_by("at")
    vectors, members = _matrix(graph["vector"]).astype(np.float64), graph["ids"].combine_chunks()
    index = NeighbourGraph(vectors, _matrix(graph["neighbours"]))
    wanted, query_ids = _matrix(queries["vector"]).astype(np.float64), queries["query_id"].to_numpy()
    begins, member_ids = members.offsets.to_numpy(), members.values.to_numpy()
    parts = []
    for a in range(0, len(wanted), BATCH):
        batch = wanted[a : a + BATCH]
        unit = batch / np.sqrt(_squares(batch))[:, None]
        found, _ = index.search(np.concatenate([unit, np.zeros((len(unit), 1))], axis=1).astype(np.float32), SEARCH_BEAM)
        query, rank = np.nonzero(found >= 0)
        node = found[query, rank]
        score = np.einsum("nd,nd->n", vectors[node], batch[query])
        # Equal vectors are one node; each of their ids is a neighbour of its own.
        size = begins[node + 1] - begins[node]
        ends = np.cumsum(size)
        place = np.arange(ends[-1]) + np.repeat(begins[node] - (ends - size), size)
        query, ids, score = np.repeat(query, size), member_ids[place], np.repeat(score, size)
        other = ids != query_ids[a + query]
        query, ids, score = query[other], ids[other], score[other]
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        first = np.searchsorted(query, np.arange(len(batch)))
        best = np.arange(len(query)) - first[query] < top
        parts.append(pa.table([query_ids[a + query[best]], ids[best], score[best]], schema=schema))
    return pa.concat_tables(parts)


def nearest_neighbours(vectors: DataFrame, is_query: Column, top: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row the ``top`` other rows with the largest inner product.

    ``is_query`` picks the query rows.  Returns query_id, rank (from 1), vec_id and
    score, ties to the smaller id.  ``key`` is an integer.  Vectors that are null, empty or zero,
    or hold null, NaN or infinite parts, take no part; vectors of another length
    than the query's are no candidates.  Any number of equal vectors is one
    node of a graph: of these, the ``top`` + 1 smallest ids can be wanted.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    given = vectors.withColumn("__query", F.coalesce(is_query, F.lit(False)))
    rows = stage(given.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col("__query").alias("query")).where("id is not null").where(usable), "vectors")

    copies = Window.partitionBy("hash", "vector").orderBy("id")
    distinct = (
        rows.select("id", "vector", F.xxhash64("vector").alias("hash"))
        .distinct()
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= top + 1)
        .groupBy("hash", "vector")
        .agg(F.collect_list("id").alias("ids"))
    )
    n_shards, n_blocks = (max(1, math.ceil(n / size)) for n, size in zip(rows.agg(F.count("*"), F.count_if("query")).first(), (SHARD_ROWS, QUERY_ROWS), strict=True))
    place = {"length": F.size("vector"), "shard": F.pmod("hash", F.lit(n_shards)).cast("int")}
    schema = f"ids array<long>, vector {rows.schema['vector'].dataType.simpleString()}, length int, shard int"
    shards = distinct.withColumns(place).select("ids", "vector", "length", "shard")
    graphs = stage(shards.groupBy("length", "shard").applyInArrow(_graph, f"{schema}, at int, neighbours array<int>"), "graphs")

    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("query").select(F.col("id").alias("query_id"), "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block")).distinct()
    queries = queries.withColumn("shard", numbers(n_shards))
    sites = ["length", "shard", "block"]
    found = graphs.withColumn("block", numbers(n_blocks)).groupBy(*sites).cogroup(queries.groupBy(*sites)).applyInArrow(partial(_search, top), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
