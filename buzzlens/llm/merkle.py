"""A manifest that proves any one document's part in a dataset by a few digests.

Each document is a leaf, the digest of its columns.  Each group of documents (a source) is a tree:
leaves in order, every three consecutive nodes hashed into one until one is left.  The groups' roots, in
order, make one more tree, whose root stands for the whole dataset.

The manifest stores what each digest above the leaves was made of: its children's digests.  A segment
holds the records of up to ``3 ** levels`` consecutive nodes and of all between them and the one digest
at its top.  So a task builds or walks a segment alone, and a large source is many segments.

A proof comes from the top.  A leaf's request starts at the root; the digits of its rank in base three say
which child to take at each level, and the other children are collected.  Requests for the same segment
travel as one as far as its top.  The segments' parts of the path, in reverse, lead from leaf to root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.session import materialize, run_dir

ARITY = 3
PROOF = "array<struct<place: int, siblings: array<string>>>"
_PROOF_TYPE = pa.list_(pa.struct({"place": pa.int32(), "siblings": pa.list_(pa.string())}))
_TOP = -1  # the tree of the groups' roots; other trees are named by their first leaf's number


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values as text: ``-`` for null, else the byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(
        F.array_join(F.slice(step["siblings"], 1, step["place"]), ""), digest,
        F.array_join(F.slice(step["siblings"], step["place"] + 1, ARITY), "")), 256))


def proof_digests(proof: Column) -> Column:
    """A proof's digests as one text, from leaf to root."""
    return F.array_join(F.flatten(F.transform(proof, lambda step: step["siblings"])), "")


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``number`` in the given order, from 0.

    Rows are dealt by ranges, numbered within each and moved on by the sizes of the ranges before.
    """
    parts = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
                        path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.join(starts, "part").withColumn("number", F.col("start") + within - 1).drop(
        "part", "start")


def _build(levels: int, key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Hash one segment's nodes up to its top, which is the tree's if nothing lies beside it."""
    digests, size = rows.sort_values("number")["digest"].tolist(), int(rows["size"].iloc[0])
    records = {}
    for _ in range(levels):
        if size == 1:
            break
        runs = [digests[i:i + ARITY] for i in range(0, len(digests), ARITY)]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(digests, runs, strict=True))
        size = -(-size // ARITY)
    return pd.DataFrame({"tree": key[0], "number": key[1], "size": size, "digest": digests,
                         "records": [list(records.items())]})


def _segment(levels: int) -> Column:
    return F.floor(F.col("number") / ARITY ** levels).alias("segment")


def build_trees(nodes: DataFrame, largest: int, levels: int,
                folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The segments of each round from the leaves up, and each tree's root.

    ``nodes`` has ``tree``, ``number``, ``size`` (nodes in the tree) and ``digest``.  ``largest`` is the
    size of the largest tree.
    """
    rounds, roots = [], nodes.where("size = 1").select("tree", "digest")
    while largest > 1:
        nodes = materialize(
            nodes.where("size > 1").select("tree", "number", "size", "digest")
            .groupBy("tree", _segment(levels)).applyInPandas(
                lambda key, rows: _build(levels, key, rows),
                "tree long, number long, size long, digest string, "
                "records array<struct<digest: string, children: array<string>>>"),
            f"{folder}/segments{len(rounds)}")
        rounds.append(nodes)
        roots = roots.unionAll(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // ARITY ** levels)
    return rounds, roots


def _path(digest: str, records: dict[str, list[str]], place: int, height: int) -> Iterator[dict]:
    """The steps from a segment's top to its node at ``place``, by the digits of that number."""
    for level in range(height - 1, -1, -1):
        digit, children = place // ARITY ** level % ARITY, records[digest]
        yield {"place": digit, "siblings": children[:digit] + children[digit + 1:]}
        digest = children[digit]


def _descend(requests: pa.Table, tops: pa.Table) -> pa.Table:
    """Requests for nodes of one segment, with the proof of each."""
    found = []
    if len(requests):
        top, = tops.to_pylist()
        records = {r["digest"]: r["children"] for r in top["records"]}
        height, node = 0, top["digest"]
        while node in records:
            height, node = height + 1, records[node][0]
        found = [[*_path(top["digest"], records, n % ARITY ** height, height)][::-1] + top["proof"]
                 for n in requests["number"].to_pylist()]
    return requests.drop_columns("segment").append_column("proof", pa.array(found, _PROOF_TYPE))


def add_proofs(nodes: DataFrame, rounds: list[DataFrame], roots: DataFrame, levels: int,
               folder: str) -> DataFrame:
    """``nodes`` with the ``proof`` of each, down from ``roots`` (``tree`` and ``proof``)."""
    above = None
    for k in range(len(rounds) - 1, -1, -1):
        tops = rounds[k].where("size = 1").join(roots.select("tree", "proof"), "tree")
        if above is not None:
            tops = tops.unionByName(rounds[k].where("size > 1").join(above, ["tree", "number"]))
        asked = nodes if k == 0 else rounds[k - 1].select("tree", "number", "size")
        asked = asked.where("size > 1")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema)
        above = asked.withColumn("segment", _segment(levels)).groupBy("tree", "segment").cogroup(
            tops.withColumnRenamed("number", "segment").groupBy("tree", "segment")).applyInArrow(
            _descend, f"{schema}, proof {PROOF}")
        if k:
            above = materialize(above.select("tree", "number", "proof"), f"{folder}/proofs{k}")
    alone = nodes.where("size = 1").join(roots.select("tree", "proof"), "tree")
    return alone if above is None else above.unionByName(alone)


def prove(docs: DataFrame, leaf: Column, id: str = "doc_id", group: str = "source", *,
          current: Column | None = None, levels: int = 6) -> DataFrame:
    """Write a manifest of ``docs`` and return each document's proof.

    ``leaf`` is a document's digest, ``current`` that of the copy to check (the same by default).
    Columns: ``id``, ``leaf``, ``current``, ``subroot`` (the group's root), ``root`` and ``proof``, an array
    of steps from leaf to root with the siblings and the place among them.  ``folded(current, proof)``
    is the root if the copy is unchanged.

    Groups are in byte order, with null first, and so are the ids in a group; rows that repeat an id
    are in the order of their digests.  An empty table has no root and gives no rows.
    """
    folder = run_dir(docs.sparkSession, "manifest")
    leaves = _numbered(docs.select(
        F.col(id).alias("id"), F.col(group).alias("group"), leaf.alias("digest"),
        (leaf if current is None else current).alias("current")), ["group", "id", "digest"],
        f"{folder}/leaves")
    leaves = materialize(leaves, f"{folder}/numbered")
    trees = leaves.groupBy(F.col("group").alias("name")).agg(
        F.min("number").alias("tree"), F.count("*").alias("size"))
    nodes = leaves.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "id", "digest", "current", "tree", "size", (F.col("number") - F.col("tree")).alias("number"))
    n_trees, largest = trees.agg(F.count("*"), F.max("size")).first()
    rounds, roots = build_trees(nodes, largest or 0, levels, f"{folder}/groups")

    roots = _numbered(roots, ["tree"], f"{folder}/roots").select(
        F.col("tree").alias("of"), "digest", "number", F.lit(_TOP).cast("long").alias("tree"),
        F.lit(n_trees).alias("size"))
    top_rounds, top = build_trees(roots, n_trees, levels, f"{folder}/top")
    top = materialize(top.withColumn("proof", F.array().cast(PROOF)), f"{folder}/root")
    subroots = materialize(add_proofs(roots, top_rounds, top, levels, f"{folder}/top").join(
        top.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("of").alias("tree"), "proof", F.col("digest").alias("subroot"), "root"),
        f"{folder}/subroots")
    return add_proofs(nodes, rounds, subroots, levels, f"{folder}/groups").join(
        subroots.drop("proof"), "tree").select(
        F.col("id").alias(id), F.col("digest").alias("leaf"), "current", "subroot", "root", "proof")
