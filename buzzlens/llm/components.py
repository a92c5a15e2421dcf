"""Connected components, within one task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.session import materialize, run_dir


def merge_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair of items in ``root``, which maps an item to its set's least."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return
        left, right = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(root, right, left)
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for each node of a link.

    ``links`` has two long columns, ``a`` and ``b``.  Each round lets every node follow its
    least neighbour, in an order that changes from round to round, and keeps the links between
    those followed.  So at least a constant share of nodes goes in each round, even along a chain
    or around a hub, and the number of rounds grows with the logarithm of the table.  Each round's
    tables are written to the shared folder, which keeps plans short and survives lost executors.
    """
    folder, spark = run_dir(links.sparkSession, job), links.sparkSession
    links = materialize(links.select("a", "b").where("a != b").distinct(), f"{folder}/links0")
    ends = F.explode(F.array("a", "b")).alias("node")
    found = links.select(ends).distinct().withColumn("top", F.col("node"))
    k = 0
    while not links.isEmpty():
        k += 1
        # flipping the same bits of all ids changes their order and can be undone
        mask = F.lit((0x9E3779B97F4A7C15 * k) % (1 << 62))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        follows = both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("least"))
        follows = materialize(follows.select(
            F.col("a").alias("at"),
            F.least("least", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("to")),
            f"{folder}/follows{k}")
        left, right = (follows.select(F.col("at").alias(end), F.col("to").alias(f"{end}_to"))
                       for end in ("a", "b"))
        found = materialize(
            found.join(follows, found.top == follows["at"], "left")
            .select("node", F.coalesce("to", "top").alias("top")), f"{folder}/found{k}")
        links = materialize(
            links.join(left, "a").join(right, "b").where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(), f"{folder}/links{k}")
    if not k:
        return spark.createDataFrame([], "node long, component long")
    least = found.groupBy("top").agg(F.min("node").alias("component"))
    return found.join(least, "top").select("node", "component")
