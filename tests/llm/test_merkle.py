"""The manifest against trees built in one process.  All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from buzzlens.llm import merkle

SCHEMA = "doc_id long, text string, source string, number int, tree string, proof string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(i, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))


def tree(nodes):
    """Root, and each node's siblings as (before, after) from the bottom up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[(run[:k], run[k + 1:]), *path] for run, path in zip(runs, above, strict=True)
                  for k in range(len(run))]


def plain(rows):
    groups = {}
    for i, text, source, *_ in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, leaf(i, text), i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[s])]) for s in names]
    root, top = tree([t[0] for t in trees])
    return sorted(((x[3], x[2], subroot, root, [
        (len(a), a + b) for a, b in path + rest]) for s, (subroot, paths), rest in
        zip(names, trees, top, strict=True) for x, path in zip(sorted(groups[s]), paths, strict=True)),
        key=str)


@pytest.mark.parametrize("levels", [2, 6])
def test_proofs_equal_trees_built_at_once(spark, levels):
    sizes = {None: 10, "": 1, "é": 9, "z": 82, "Z": 2, "a": 28, **{f"s{i}": 1 for i in range(9)}}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 1009, f"text {i}\n", s, 1, "x", "y") for i, s in enumerate(sources)]
    rows += [(5000, None, "z", 1, "x", "y"), (5001, "", "z", None, None, None),
             (None, "no id", "z", 1, "x", "y"), *[(5002, "again", "z", 1, "x", "y")] * 12]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = merkle.prove(docs, merkle.leaf_digest(F.col("doc_id"), F.col("text")), levels=levels,
                          current=merkle.leaf_digest(F.col("doc_id"), F.rtrim(F.replace(
                              "text", F.lit("\n"), F.lit("")))))
    found = proofs.withColumn("same", merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")) \
        .withColumn("intact", merkle.folded(F.col("current"), F.col("proof")) == F.col("root")).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [(s.place, s.siblings) for s in r.proof])
                   for r in found), key=str) == plain(rows)
    assert all(r.same and r.intact == (r.doc_id is None or r.doc_id >= 5000) for r in found)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "one", None, 1, "x", "y")], SCHEMA)
    digests = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    row, = merkle.prove(docs, digests).collect()
    assert row.leaf == row.subroot == row.root == leaf(1, "one") and row.proof == []
    assert merkle.prove(docs.limit(0), digests).collect() == []
