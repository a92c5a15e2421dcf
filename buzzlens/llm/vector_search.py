"""Nearest vectors by inner product from hierarchical navigable small-world graphs.

The table is dealt into shards of bounded size.  Each shard gets a graph: every vector is on
layer 0 and each higher layer holds a random fraction of the one below, linked to its nearest
earlier and later members by a rule that prefers links in different directions.  A graph is kept
as flat arrays, one row a shard, in the shared folder.  Queries go to every shard in blocks, enter
at the top layer, walk down, and the shards' results are merged.  Scores are inner products of the
original vectors in double precision.

Equal vectors are one point of a graph, which keeps the smallest of their ids: copies neither crowd
out other vectors nor each other, and a query gets those that its ties call for.

Vectors that are null, zero or not finite take no part, and a vector meets only those of its own
length.  A query with fewer candidates than asked for gets all of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.llm.vectors import usable
from buzzlens.session import materialize, run_dir

DEGREE = 24
FANOUT = 16


@dataclass(frozen=True)
class Graph:
    """``members[k]`` are the rows on layer k, ``links[k]`` their neighbours' places in it or -1."""

    points: np.ndarray
    members: list[np.ndarray]
    links: list[np.ndarray]

    @staticmethod
    def build(vectors: np.ndarray, seed: int = 5) -> Graph:
        """Insert the vectors in their order; lengths become one more dimension.

        With that dimension all points are equally long, so the nearest points are those with
        the largest inner product.
        """
        square = (vectors.astype(float) ** 2).sum(1)
        points = np.column_stack([vectors, np.sqrt(square.max() - square)]).astype(np.float32)
        level = -np.log(np.random.default_rng(seed).random(len(points))) / math.log(FANOUT)
        members, links = [], []
        for k in range(int(level.max()) + 1):
            rows = np.flatnonzero(level >= k)
            if k and len(rows) < FANOUT:
                break
            members.append(rows)
            links.append(_connect(points[rows], DEGREE * (2 if k == 0 else 1)))
        return Graph(points, members, links)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Rows of up to ``width`` near points for each query; the number of points: none."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        top = self.members[-1]
        near = queries @ self.points[top].T
        rows = top[np.argsort(-near, axis=1, kind="stable")[:, :4]]
        for k in range(len(self.members) - 1, -1, -1):
            members = self.members[k]
            start = np.searchsorted(members, rows)
            found = _walk(self.points[members], self.links[k], queries, start, 8 if k else width)
            rows = np.append(members, len(self.points))[found]
            if k:
                rows = np.where(rows < len(self.points), rows, rows[:, :1])
        return rows


def _connect(points: np.ndarray, degree: int) -> np.ndarray:
    """Neighbour lists of one layer.

    Every point chooses among its nearest earlier points, as on insertion; a point then keeps the
    best of its own choices and of the later points that chose it.  The shard's size is
    bounded, so the nearest are computed outright, in blocks.
    """
    n, width = len(points), 2 * degree
    pairs = []
    for lo in range(0, n, 512):
        hi = min(n, lo + 512)
        near = points[lo:hi] @ points[:hi].T
        near[np.arange(hi) >= np.arange(lo, hi)[:, None]] = -np.inf
        few = min(width, hi)
        best = np.argpartition(-near, few - 1, axis=1)[:, :few]
        chosen = _spread(points, best, np.take_along_axis(near, best, 1), degree // 2)
        rows, _ = np.nonzero(chosen >= 0)
        pairs.append((rows + lo, chosen[chosen >= 0]))
    own, other = (np.concatenate(x) for x in zip(*pairs, strict=True))
    a, b = np.concatenate([own, other]), np.concatenate([other, own])
    near = np.einsum("ij,ij->i", points[a], points[b])
    order = np.lexsort((-near, a))
    a, b, near = a[order], b[order], near[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    within = place < width
    best, scores = np.zeros((n, width), np.int64), np.full((n, width), -np.inf, np.float32)
    best[a[within], place[within]], scores[a[within], place[within]] = b[within], near[within]
    return np.concatenate([_spread(points, best[lo:lo + 512], scores[lo:lo + 512], degree)
                           for lo in range(0, n, 512)])


def _spread(points: np.ndarray, best: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Of the candidates, those nearer to the point than to any one taken before, then the nearest."""
    order = np.argsort(-near, axis=1, kind="stable")
    best, near = np.take_along_axis(best, order, 1), np.take_along_axis(near, order, 1)
    real, around = np.isfinite(near), points[best]
    between = around @ around.transpose(0, 2, 1)
    taken = np.zeros(best.shape, bool)
    for c in range(best.shape[1]):
        closer = (taken[:, :c] & (between[:, c, :c] > near[:, c, None])).any(1)
        taken[:, c] = real[:, c] & ~closer
    rank = np.argsort(~taken * 2 + ~real, axis=1, kind="stable")[:, :degree]
    chosen = np.where(np.take_along_axis(real, rank, 1), np.take_along_axis(best, rank, 1), -1)
    return np.pad(chosen, ((0, 0), (0, degree - chosen.shape[1])), constant_values=-1)


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
          width: int) -> np.ndarray:
    """Best-first search of one layer for many queries at once.

    Each step opens the four best unopened points among the ``width`` best found so far,
    until a query has none left.
    """
    n, q = len(points), len(queries)
    padded, links = np.vstack([points, np.zeros(points.shape[1], np.float32)]), np.vstack(
        [links, np.full(links.shape[1], -1)])
    links = np.where(links < 0, n, links)
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True
    ids, near = np.full((q, width), n), np.full((q, width), -np.inf, np.float32)
    opened = np.ones((q, width), bool)
    left = np.arange(q)
    fresh = start
    while True:
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = n
        fresh[seen[left[:, None], fresh]] = n
        seen[left[:, None], fresh] = True
        scores = np.einsum("qd,qcd->qc", queries[left], padded[fresh], optimize=True)
        scores[fresh == n] = -np.inf
        ids_, near_ = np.hstack([ids[left], fresh]), np.hstack([near[left], scores])
        opened_ = np.hstack([opened[left], fresh == n])
        best = np.argpartition(-near_, width - 1, axis=1)[:, :width]
        ids[left], near[left], opened[left] = (
            np.take_along_axis(x, best, 1) for x in (ids_, near_, opened_))
        waiting = np.where(opened[left], -np.inf, near[left])
        few = min(4, width)
        at = np.argpartition(-waiting, few - 1, axis=1)[:, :few]
        live = np.isfinite(np.take_along_axis(waiting, at, 1))
        going = live.any(1)
        if not going.any():
            break
        left, at, live = left[going], at[going], live[going]
        opened[left[:, None], at] = True
        fresh = links[np.where(live, ids[left[:, None], at], n)].reshape(len(left), -1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1)


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Each different ``vector`` of ``rows`` with its ``most`` smallest ids, and the least as ``id``."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (rows.withColumn("place", place).where(F.col("place") <= most).groupBy("vector")
            .agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("copies")))


def build_index(vectors: DataFrame, folder: str, *, shard_rows: int = 16384) -> DataFrame:
    """One row a shard: ids, vectors and graph of its part of ``vectors``.

    ``vectors`` has the columns of ``distinct_vectors``; ``counts`` says how many ids each has.
    """
    shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["mixed", "id"])
        points = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        graph = Graph.build(points)
        return pd.DataFrame([{
            "size": key[0], "shard": key[1], "ids": np.concatenate(rows["copies"].to_list()).astype(np.int64).tobytes(),
            "counts": rows["copies"].map(len).to_numpy(np.int64).tobytes(),
            "vectors": points.tobytes(),
            "members": [x.astype(np.int32).tobytes() for x in graph.members],
            "links": [x.astype(np.int32).tobytes() for x in graph.links]}])

    dealt = vectors.select("id", "vector", "copies", F.size("vector").alias("size"),
                           F.xxhash64("id").alias("mixed"))
    return materialize(
        dealt.withColumn("shard", F.pmod("mixed", F.lit(shards)).cast("int"))
        .groupBy("size", "shard").applyInPandas(
            build, "size int, shard int, ids binary, counts binary, "
                   "vectors binary, members array<binary>, links array<binary>"), folder)


def search_index(index: DataFrame, queries: DataFrame, *, k: int, width: int,
                 block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query but itself, found with beams of ``width``."""
    blocks = max(1, math.ceil(queries.count() / block_rows))
    asked = (queries.select("id", "vector", F.size("vector").alias("size"),
                            F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
             .join(index.select(F.col("size").alias("length"), F.col("shard").alias("part")),
                   F.col("size") == F.col("length")))
    shared = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(shard):
            row = shard.iloc[0]
            ids = np.frombuffer(row["ids"], np.int64)
            counts = np.frombuffer(row["counts"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(counts), -1)
            members = [np.frombuffer(x, np.int32) for x in row["members"]]
            graph = Graph(np.column_stack([vectors, np.zeros(len(counts))]).astype(np.float32),
                          members, [np.frombuffer(x, np.int32).reshape(len(m), -1)
                                    for m, x in zip(members, row["links"], strict=True)])
            for lo in range(0, len(asked), 256):
                part = asked.iloc[lo:lo + 256]
                found.append(_nearest(
                    graph, ids, counts, vectors, part["id"].to_numpy(np.int64),
                    np.stack(part["vector"].to_numpy()).astype(float), k, width))
        return pd.concat(found)

    found = (asked.groupBy("length", "part", "block")
             .cogroup(shared.groupBy("size", "shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _nearest(graph: Graph, ids, counts, vectors, query_ids, queries, k: int,
             width: int) -> pd.DataFrame:
    rows = graph.search(queries, min(max(width, k + 1), len(counts)))
    at, column = np.nonzero(rows < len(counts))
    rows, first = rows[at, column], np.cumsum(counts) - counts
    scores = np.einsum("ij,ij->i", queries[at], vectors[rows])
    # one more than asked for, as the query itself may be the only copy of one
    at, rows, scores = _best(at, ids[first[rows]], scores, k + 1, rows)
    n = counts[rows]
    place = np.repeat(first[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
    at, scores, found = np.repeat(at, n), np.repeat(scores, n), ids[place]
    other = found != query_ids[at]
    at, found, scores = _best(at[other], found[other], scores[other], k, found[other])
    return pd.DataFrame({"query_id": query_ids[at], "vec_id": found, "score": scores})


def _best(at, ids, scores, most: int, values) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, value and score of each query's ``most`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, at))
    order = order[np.arange(len(at)) - np.searchsorted(at[order], at[order]) < most]
    return at[order], values[order], scores[order]


def nearest_vectors(table: DataFrame, queries: DataFrame, *, id: str = "vec_id",
                    vector: str = "embedding", k: int = 20, width: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id."""
    rows, asked = (x.where(usable(F.col(vector))).select(F.col(id).alias("id"),
                                                         F.col(vector).alias("vector"))
                   for x in (table, queries))
    folder = run_dir(table.sparkSession, "vector_search")
    distinct = materialize(distinct_vectors(rows, k + 1), f"{folder}/distinct")
    index = build_index(distinct, f"{folder}/index")
    return search_index(index, asked, k=k, width=width)
