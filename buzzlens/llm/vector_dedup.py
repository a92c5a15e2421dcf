"""Near-duplicate embeddings, found through lists of reference points.

Every vector is a member of the list of its nearest reference point (pivot).  The points nearer
to one pivot than to another lie on one side of a plane, so a vector further from that plane than
linked vectors are apart has no partner beyond it.  Each vector visits every list that this does
not rule out, so no link is missed.  Of two lists, only the members of the first visit the
second, so links are counted once.  Vectors meet only others of the same label and length.

Pivots lie apart from each other, so a dense group shares few lists.  Long lists are cut into parts
that meet in pairs, and no task holds a whole hot group.  All pairs of a dense group are compared, as
each may be a link.  Equal vectors are compared once.  Vectors that are null, zero or not
finite, or have no label, stay as they are and link with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.components import connected_components, merge_sets
from buzzlens.llm.vectors import usable
from buzzlens.session import materialize, run_dir

PART_ROWS = 2048
MOST_PIVOTS = 8192


def spread_pivots(vectors: list, least_cosine: float) -> np.ndarray:
    """The vectors, at length one, without those that a link's length or two part from an earlier one."""
    pivots = np.zeros((len(vectors), max(map(len, vectors), default=1)))
    closest, n = 2 * least_cosine ** 2 - 1, 0
    for vector in vectors:
        point = np.zeros(pivots.shape[1])
        point[:len(vector)] = vector
        point /= np.linalg.norm(point)
        if not (pivots[:n] @ point > closest).any():
            pivots[n] = point
            n += 1
    return pivots[:n]


def lists_of(vector: Column, pivots: np.ndarray, least_cosine: float) -> Column:
    """The number of the nearest pivot, then the larger numbers whose members may be linked.

    A vector of another length is held against the pivots' first components, or zeros beyond them.
    """
    # the sine of the widest angle between linked vectors
    reach = math.sqrt(1 - min(1.0, max(0.0, least_cosine)) ** 2)

    @F.pandas_udf("array<int>")
    def lists(vectors: pd.Series) -> pd.Series:
        found: list = [None] * len(vectors)
        sizes = vectors.map(len)
        for size in sizes.unique():
            at = np.flatnonzero(sizes == size)
            points = np.zeros((len(pivots), size))
            points[:, :pivots.shape[1]] = pivots[:, :size]
            square = (points ** 2).sum(1)
            for rows in np.split(at, range(256, len(at), 256)):
                part = np.stack(vectors.iloc[rows].to_numpy()).astype(float)
                near = part / np.linalg.norm(part, axis=1, keepdims=True) @ points.T
                home = near.argmax(1)
                apart = np.sqrt(np.maximum(
                    0, square[home, None] + square - 2 * points[home] @ points.T))
                visited = near.max(1, keepdims=True) - near <= reach * apart + 1e-6
                visited &= np.arange(len(points)) > home[:, None]
                for i, own, others in zip(rows, home, visited, strict=True):
                    found[i] = np.append(own, np.flatnonzero(others))
        return pd.Series(found)

    return lists(vector)


def link_vectors(vectors: DataFrame, folder: str, *, least_cosine: float) -> DataFrame:
    """Links among distinct vectors: ``id``, ``n_links`` and ``root``, one row for each part met.

    ``vectors`` has ``id``, ``kind`` (only equal kinds are compared), ``vector`` and ``copies``,
    the rows it stands for.  Within a part, linked vectors share the smallest ``root``.
    """
    root = math.isqrt(vectors.count())
    sample = vectors.orderBy(F.xxhash64("id")).select("vector").limit(
        min(MOST_PIVOTS, max(16, root))).collect()
    pivots = spread_pivots([r.vector for r in sample], least_cosine)
    # parts grow with the table, as a row of a dense group is sent once for every part
    part_rows = max(PART_ROWS, 4 * root)

    placed = materialize(vectors.withColumn("lists", lists_of(F.col("vector"), pivots, least_cosine)),
                         f"{folder}/placed")
    listed = placed.select("id", "kind", "vector", "copies", F.posexplode("lists")
                           .alias("place", "pivot"))
    member = F.col("place") == 0
    parts = (listed.groupBy("kind", "pivot").agg(*(
        F.ceil(F.count_if(x) / part_rows).cast("int").alias(name)
        for name, x in (("members", member), ("visitors", ~member)))).where("members > 0"))
    # parts of members come first; visitors do not meet each other
    mixed = F.xxhash64("id")
    own = F.when(member, F.pmod(mixed, "members")).otherwise(
        F.col("members") + F.pmod(mixed, "visitors")).cast("int")
    last = F.col("members") - 1 + F.when(member, F.col("visitors")).otherwise(0)
    met = (listed.join(parts, ["kind", "pivot"]).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
           .select("id", "vector", "copies", "kind", "pivot", "own",
                   F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows.sort_values(["own", "id"]), *key[2:], least_cosine)

    return met.groupBy("kind", "pivot", "low", "high").applyInPandas(
        compare, "id long, n_links long, root long")


def _compare(rows: pd.DataFrame, low: int, high: int, least_cosine: float) -> pd.DataFrame:
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy(float)
    links, root = np.zeros(len(ids)), np.arange(len(ids))
    cut = int((rows["own"] == low).sum()) if low < high else len(ids)
    if low < high and cut in (0, len(ids)):
        return pd.DataFrame({"id": ids[:0], "n_links": ids[:0], "root": ids[:0]})
    points = np.stack(rows["vector"].to_numpy()).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for lo in range(0, cut, 256):
        hi = min(cut, lo + 256)
        first = lo if low == high else cut
        near = points[lo:hi] @ points[first:].T >= least_cosine
        if low == high:
            near[:, :hi - lo] = np.triu(near[:, :hi - lo], 1)
        if not near.any():
            continue
        links[lo:hi] += near @ copies[first:]
        links[first:] += copies[lo:hi] @ near
        # one link of each row and column joins most sets, then the links between those left
        some, others = near.any(1), near.any(0)
        merge_sets(root, np.flatnonzero(some) + lo, near.argmax(1)[some] + first)
        merge_sets(root, near.argmax(0)[others] + lo, np.flatnonzero(others) + first)
        i, j = np.nonzero(near & (root[lo:hi, None] != root[first:]))
        merge_sets(root, i + lo, j + first)
    found = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[found], "n_links": links[found].astype(np.int64),
                         "root": ids[root[found]]})


def near_duplicate_vectors(table: DataFrame, *, id: str = "vec_id", vector: str = "embedding",
                           label: str = "label", least_cosine: float = 0.98) -> DataFrame:
    """For each row: ``id``, ``n_links``, ``component_id`` (smallest id linked) and ``kept``."""
    folder = run_dir(table.sparkSession, "vector_dedup")
    rows = table.select(F.col(id).alias("vec"), F.col(vector).alias("vector"),
                        F.struct(F.col(label).alias("label"), F.size(vector).alias("size"))
                        .alias("kind"))
    valid = rows.where(usable(F.col("vector")) & F.col("kind.label").isNotNull())
    distinct = materialize(valid.groupBy("kind", "vector").agg(
        F.min("vec").alias("id"), F.count("*").alias("copies")), f"{folder}/distinct")
    links = materialize(link_vectors(distinct, folder, least_cosine=least_cosine), f"{folder}/links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")),
                                  "vector_dedup")
    found = (distinct.join(counts, "id", "left")
             .join(groups, F.col("id") == groups.node, "left")
             .select("kind", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
                     .alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    own = F.coalesce("component_id", "vec")
    return rows.join(found, ["kind", "vector"], "left").select(
        F.col("vec").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), (own == F.col("vec")).alias("kept"))
