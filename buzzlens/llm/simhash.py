"""Near-duplicate texts by 64-bit SimHash fingerprints.

A fingerprint's bit is set when more than half of the text's shingles have it set in their hash,
so texts that share most shingles differ in few bits.  Documents whose fingerprints differ
in at most ``max_bits`` bits are linked, and linked documents form a group.

Links are found by joining the binary trie of all distinct fingerprints with itself.  A
pair of nodes that already differs in too many bits is dropped with everything below it.
Spark makes the first levels: each node at a depth that follows the number of fingerprints
meets the nodes within the budget, one task a pair.  Below, a task walks its pair of subtrees.

A null or empty text, or one of white space only, has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.llm.components import connected_components, merge_sets
from buzzlens.llm.text import encoded
from buzzlens.session import materialize, run_dir

SEED = 42
SUBTREE = 1 << 14
_FRONTIER = 1 << 18


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of the words' shingles, with A to Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) \
        if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.uint32)
    return int("".join("1" if 2 * n > len(hashes) else "0" for n in counts), 2)


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a long; its 64 bits are the two's complement."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle) for t in encoded(texts)), np.uint64,
                            len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprint(text.cast("binary"))


def linked_fingerprints(ordered: np.ndarray, pairs: tuple[np.ndarray, ...], depth: int,
                        max_bits: int) -> np.ndarray:
    """Walk pairs of trie nodes down from ``depth`` and return each fingerprint's least relation.

    ``ordered`` holds distinct fingerprints in order, so a node is a range of it.  ``pairs``
    are five arrays: first and last of the one node, first and last of the other, bits that
    differ above.  The result joins the items that are linked, directly or through others.
    """
    root = np.arange(len(ordered))
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs[0]) > _FRONTIER:
            stack += [(depth, tuple(x[part] for x in pairs))
                      for part in (slice(_FRONTIER, None), slice(_FRONTIER))]
            continue
        a, a_end, b, b_end, bits = pairs
        few = ((a_end - a) * (b_end - b) <= 16) | (depth == 64)
        _link(ordered, root, *(x[few] for x in (a, a_end, b, b_end)), max_bits)
        a, a_end, b, b_end, bits = (x[~few] for x in pairs)
        if not len(a):
            continue
        shift = np.uint64(63 - depth)
        cut = [np.clip(np.searchsorted(ordered, ((ordered[x] >> shift) | np.uint64(1)) << shift),
                       x, end) for x, end in ((a, a_end), (b, b_end))]
        below = [(a, cut[0], b, cut[1], bits), (cut[0], a_end, cut[1], b_end, bits),
                 (a, cut[0], cut[1], b_end, bits + 1), (cut[0], a_end, b, cut[1], bits + 1)]
        twice = np.append(np.zeros(3 * len(a), bool), a == b)  # a node with itself: one order
        joined = [np.concatenate(x) for x in zip(*below, strict=True)]
        keep = (joined[0] < joined[1]) & (joined[2] < joined[3]) & (joined[4] <= max_bits) & ~twice
        stack.append((depth + 1, tuple(x[keep] for x in joined)))
    return root


def _link(ordered, root, a, a_end, b, b_end, max_bits: int) -> None:
    """Compare all fingerprints of nodes that hold few."""
    sizes = (a_end - a) * (b_end - b)
    for lo in range(0, len(sizes), _FRONTIER):
        part = slice(lo, lo + _FRONTIER)
        n, width = sizes[part], np.repeat((b_end - b)[part], sizes[part])
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        left, right = np.repeat(a[part], n) + k // width, np.repeat(b[part], n) + k % width
        near = np.bitwise_count(ordered[left] ^ ordered[right]) <= max_bits
        merge_sets(root, left[near], right[near])


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_bits`` of each other.

    Of the links within a pair of subtrees only as many are returned as keep its groups together,
    at most one for each fingerprint.
    """
    depth = max(3, math.ceil(math.log2(max(1, fingerprints.count()) / SUBTREE)))
    masks = [sum(1 << k for k in bits) for n in range(max_bits + 1)
             for bits in combinations(range(depth), n)]
    top = F.shiftrightunsigned("fingerprint", 64 - depth)
    seen = (fingerprints.select("fingerprint", top.alias("node"), F.explode(
                F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask"))
            .select("fingerprint", F.least("node", F.col("node").bitwiseXOR(F.col("mask")))
                    .alias("low"),
                    F.greatest("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("high")))

    def walk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        ordered = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        n, cut = len(ordered), np.searchsorted(ordered, np.uint64(high << (64 - depth)))
        start = (0, n, 0, n, 0) if low == high else (0, cut, cut, n, (low ^ high).bit_count())
        pair = tuple(np.array([x]) for x in start)
        root = linked_fingerprints(ordered, pair if low == high or 0 < cut < n
                                   else tuple(x[:0] for x in pair), depth, max_bits)
        other = np.flatnonzero(root != np.arange(n))
        signed = ordered.view(np.int64)
        return pd.DataFrame({"a": signed[root[other]], "b": signed[other]})

    return seen.groupBy("low", "high").applyInPandas(walk, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", *,
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component_id``, the group's smallest id."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    found = materialize(docs.select(F.col(id).alias("id"), simhash(F.col(text), shingle)
                                    .alias("fingerprint")), f"{folder}/fingerprints")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("id").alias("least")),
                           f"{folder}/distinct")
    groups = connected_components(link_fingerprints(distinct, max_bits), "simhash")
    groups = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
