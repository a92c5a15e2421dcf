"""Removal of passages that occur earlier in the corpus.

Every run of ``length`` consecutive words of a document is a window.  A word goes when a window
that covers it has the same words as one that starts earlier: in a document with a smaller id, or
further up in the same one.

Two passes find these windows without sending them all over the network.

1. A count-min sketch bounds how often each window occurs.  Each block of documents
   counts its windows in one very wide row of cells and sends the cells that it touched, about two
   bytes a window.  The merged counts are never too low, so a window alone in its cell
   occurs once and is done with.
2. The other windows are grouped exactly, by 128 bits of hash.  A block sends each different
   window once, so one that a third of all documents hold adds one entry a block.

The sketch is as wide as the corpus is long and is merged in segments; no task and no broadcast
holds all of it.  Null and empty texts have no words and stay as they are.  Rows that repeat an id are
taken in the order of their texts, and rows without one before all others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzlens.llm import text as words

SEGMENT_CELLS = 1 << 26
CELLS_PER_BYTE = 4
_NO_ID = -(1 << 63)


def _packed(ordered: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, in two bytes each if they fit."""
    steps = np.diff(ordered, prepend=0)
    small = not len(steps) or steps.max() < 1 << 16
    return (b"2" if small else b"8") + steps.astype("<u2" if small else "<u8").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "<u2" if data[:1] == b"2" else "<u8", offset=1),
                     dtype=np.int64)


def _in_order(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(["id", "text"], na_position="first", kind="stable")


def _windows(texts: list[bytes], length: int, seeds: tuple[int, ...]):
    """Document, first word (counted through all texts) and hashes of each window."""
    found, seen = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * len(seeds)], 0
    for lo, hi in words.chunks(texts):
        buf, offsets = words.joined(texts[lo:hi])
        starts, ends = words.word_bounds(buf)
        doc = np.searchsorted(offsets, starts, side="right") - 1
        first = np.flatnonzero(doc[:max(0, len(doc) - length + 1)] == doc[length - 1:])
        found.append((doc[first] + lo, first + seen, *(
            words.range_hashes(words.word_hashes(buf, starts, ends, seed), first, first + length,
                               seed) for seed in seeds)))
        seen += len(starts)
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _by_cell(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique((hashes % np.uint64(cells)).astype(np.int64), return_inverse=True,
                     return_counts=True)


def remove_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id", *, length: int = 20,
                   block_bytes: int = 4 << 20, others: Sequence[str] = (),
                   copies_alike: bool = False) -> DataFrame:
    """``id``, ``text`` without the repeated words, ``n_words`` before, ``n_removed`` and ``version``,
    the XXH64 hash of the text before.

    What is left of a text keeps its own white space.  The string columns ``others`` go along with
    their rows, which saves joining the texts again.  With ``copies_alike``, rows with the same id
    and text all get what the first of them keeps.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cells = max(1 << 16, CELLS_PER_BYTE * size)
    segments = max(8, math.ceil(cells / SEGMENT_CELLS))
    width = math.ceil(cells / segments)
    block = F.pmod(F.xxhash64(id), F.lit(max(8, math.ceil(size / block_bytes)))).cast("int")
    # pandas would turn ids beside a null into floating-point numbers
    blocks = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("id"),
                         F.col(text).cast("binary").alias("text"), F.xxhash64(text).alias("version"),
                         *(F.col(c).cast("string").alias(f"other{i}") for i, c in enumerate(others)),
                         block.alias("block")).groupBy("block")

    def sketch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        *_, hashes = _windows(words.encoded(_in_order(rows)["text"]), length, (1,))
        touched, _, counts = _by_cell(hashes, cells)
        cuts = np.searchsorted(touched, np.arange(segments + 1) * width)
        return pd.DataFrame([
            {"segment": k, "block": key[0], "cells": _packed(touched[a:b] - k * width),
             "twice": np.packbits(counts[a:b] > 1).tobytes()}
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b],
            columns=["segment", "block", "cells", "twice"])

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.uint8)  # 2 stands for any larger count
        parts = [_unpacked(x) for x in rows["cells"]]
        for at, twice in zip(parts, rows["twice"], strict=True):
            more = np.unpackbits(np.frombuffer(twice, np.uint8), count=len(at))
            total[at] = np.minimum(total[at] + more + 1, 2)
        return pd.DataFrame({"block": rows["block"], "segment": key[0],
                             "repeated": [np.packbits(total[at] > 1).tobytes() for at in parts]})

    def send(rows: pd.DataFrame, estimates: pd.DataFrame) -> pd.DataFrame:
        rows = _in_order(rows)
        doc, first, hashes, check = _windows(words.encoded(rows["text"]), length, (1, 2))
        touched, cell, _ = _by_cell(hashes, cells)
        cuts = np.searchsorted(touched, np.arange(segments + 1) * width)
        often = np.zeros(len(touched), bool)
        for k, bits in zip(estimates["segment"], estimates["repeated"], strict=True):
            often[cuts[k]:cuts[k + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8),
                                                       count=cuts[k + 1] - cuts[k])
        often = often[cell]
        doc, first, hashes, check = (x[often] for x in (doc, first, hashes, check))
        order = np.lexsort((check, hashes))
        same = np.zeros(len(order), bool)
        same[1:] = ((hashes[order][1:] == hashes[order][:-1])
                    & (check[order][1:] == check[order][:-1]))
        again = np.zeros(len(order), bool)
        again[order] = same
        ids, part = rows["id"].to_numpy(), (hashes >> np.uint64(32)) % np.uint64(segments)
        part[again] = segments  # known to be repeats; any task may pass them on
        order = np.argsort(part, kind="stable")
        found = []
        for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(at):
                docs_, n = np.unique(doc[at], return_counts=True)
                known = again[at[0]]
                found.append({
                    "segment": int(part[at[0]]) if not known else int(rows["block"].iloc[0]) % segments,
                    "block": rows["block"].iloc[0], "known": known, "first": _packed(first[at]),
                    "hashes": b"" if known else hashes[at].tobytes(),
                    "checks": b"" if known else check[at].tobytes(),
                    "ids": b"" if known else ids[docs_].tobytes(),
                    "counts": b"" if known else n.astype(np.int32).tobytes()})
        return pd.DataFrame(found, columns=["segment", "block", "known", "first", "hashes",
                                            "checks", "ids", "counts"])

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        known, rows = rows[rows["known"]], rows[~rows["known"]]
        hashes, checks, ids, counts = (
            np.frombuffer(b"".join(rows[name]), kind) for name, kind in
            (("hashes", np.uint64), ("checks", np.uint64), ("ids", np.int64), ("counts", np.int32)))
        order = np.lexsort((np.repeat(ids, counts), checks, hashes))
        later = np.zeros(len(order), bool)
        later[order[1:]] = ((hashes[order][1:] == hashes[order][:-1])
                            & (checks[order][1:] == checks[order][:-1]))
        sizes = rows["hashes"].map(len).to_numpy(np.int64) // 8
        kept = [_packed(_unpacked(first)[x]) for first, x in zip(
            rows["first"], np.split(later, np.cumsum(sizes)[:-1]), strict=True)] if len(rows) else []
        return pd.concat([known[["block", "first"]],
                          pd.DataFrame({"block": rows["block"], "first": kept})])

    def cut(rows: pd.DataFrame, repeats: pd.DataFrame) -> pd.DataFrame:
        rows = _in_order(rows)
        texts = words.encoded(rows["text"])
        first = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, repeats["first"])])
        found = _without(rows, texts, np.sort(first), length)
        if copies_alike and len(rows):
            same = (rows[["id", "version"]] == rows[["id", "version"]].shift()).all(axis=1)
            firsts = np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))
            found = found.iloc[firsts]
        for name in carried:
            found[name] = rows[name].to_numpy()
        return found

    carried = [f"other{i}" for i in range(len(others))]
    estimates = blocks.applyInPandas(
        sketch, "segment int, block int, cells binary, twice binary").groupBy("segment") \
        .applyInPandas(merge, "block int, segment int, repeated binary")
    repeats = blocks.cogroup(estimates.groupBy("block")).applyInPandas(
        send, "segment int, block int, known boolean, first binary, hashes binary, checks binary, "
              "ids binary, counts binary").groupBy("segment") \
        .applyInPandas(group, "block int, first binary")
    return (blocks.cogroup(repeats.groupBy("block"))
            .applyInPandas(cut, ", ".join(["id long, text binary, version long, n_words long, n_removed long",
                                           *(f"{name} string" for name in carried)]))
            .select(F.nullif(F.col("id"), F.lit(_NO_ID)).alias(id),
                    F.col("text").cast("string").alias(text), "n_words", "n_removed", "version",
                    *(F.col(name).alias(c) for name, c in zip(carried, others, strict=True))))


def _without(rows: pd.DataFrame, texts: list[bytes], first: np.ndarray,
             length: int) -> pd.DataFrame:
    """Cut the words that the windows starting at ``first`` cover."""
    kept, n_words, n_removed = list(rows["text"]), [], []
    seen = 0
    for lo, hi in words.chunks(texts):
        buf, offsets = words.joined(texts[lo:hi])
        starts, ends = words.word_bounds(buf)
        here = first[np.searchsorted(first, seen):np.searchsorted(first, seen + len(starts))] - seen
        seen += len(starts)
        steps = np.bincount(here, minlength=len(starts) + 1)
        steps -= np.bincount(here + length, minlength=len(starts) + 1)[:len(steps)]
        gone = np.cumsum(steps[:len(starts)]) > 0
        bounds = np.searchsorted(starts, np.append(offsets, len(buf)))
        total = np.concatenate(([0], np.cumsum(gone)))
        n_words += np.diff(bounds).tolist()
        removed = np.diff(total[bounds])
        n_removed += removed.tolist()
        for i in np.flatnonzero(removed):
            a, b = bounds[i], bounds[i + 1]
            edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)) + a
            # from the first word that goes to the next that stays, white space between included
            places = np.append(starts[a:b], offsets[i] + 1 + len(texts[lo + i])) - offsets[i] - 1
            cuts = [0, *places[edges - a], None]
            kept[lo + i] = b"".join(texts[lo + i][x:y] for x, y in
                                    zip(cuts[::2], cuts[1::2], strict=True)).rstrip()
    return pd.DataFrame({"id": rows["id"], "text": kept, "version": rows["version"],
                         "n_words": n_words, "n_removed": n_removed})
