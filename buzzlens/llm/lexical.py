"""Ranks documents for many short texts at once by the terms that they share.

A term is a run of letters and digits of ASCII and any characters beyond it, with A to Z in lower case.
The terms of all items make one Aho-Corasick automaton, each term guarded by a space on both sides so
that it never matches inside a longer one.  One scan over the texts with that automaton counts how often
each term occurs; no index of the documents is built.  A term's number leads to the items that hold it.

Scores follow BM25 in whole numbers, so they do not depend on how rows are dealt.  With N documents that
have terms, L terms in all of them, and a term in df documents, its weight is
``floor(1000 ln((2N + 2) / (2df + 1)))``.  A document of n terms that holds it tf times adds the weight
times ``10^9 tf div (1000 tf + 12 m)``, where ``m = 75 + 25nN div L``.

Items are dealt into batches by the size of their texts, so what is sent to the executors has a bound;
more items mean more scans, not larger ones.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzlens.llm.text import encoded
from buzzlens.session import materialize, run_dir

BATCH_BYTES = 8 << 20
_CELLS = 1 << 21
_TERM = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
              for b in range(256))


def spaced_terms(text: bytes) -> bytes:
    """The text with spaces for everything that is not part of a term."""
    return b" " + text.translate(_TERM) + b" "


def ranked(item: np.ndarray, doc: np.ndarray, score: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest scores of each item, ties to the smaller id, and their ranks."""
    order = np.lexsort((doc, -score, item))
    starts = np.flatnonzero(np.diff(item[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k], rank[rank < k]


@dataclass(frozen=True)
class ItemTerms:
    """The terms of a batch of items, with the items that hold each and how often."""

    ids: list[int]
    terms: list[str]
    bounds: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> ItemTerms:
        held: dict[int, Counter] = {}
        for id, text in rows:
            found = spaced_terms(encoded([text])[0]).decode("latin-1").split(" ")
            held.setdefault(id, Counter()).update(filter(None, found))
        ids = sorted(id for id, terms in held.items() if terms)
        places = sorted((term, i, n) for i, id in enumerate(ids) for term, n in held[id].items())
        terms = sorted({term for term, *_ in places})
        number = {term: k for k, term in enumerate(terms)}
        of_term = np.array([number[term] for term, *_ in places], np.int64)
        return ItemTerms(ids, terms, np.searchsorted(of_term, np.arange(len(terms) + 1)),
                         np.array([i for _, i, _ in places], np.int64),
                         np.array([n for *_, n in places], np.int64))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            found.add_word(f" {term} ", k)
        found.make_automaton()
        return found


def count_terms(docs: DataFrame, items: ItemTerms) -> DataFrame:
    """``id``, ``n`` (terms in the text), and ``terms`` and ``counts`` of the items' terms in it.

    Expects the columns ``id`` and ``text``.  Documents without terms are left out.
    """
    automaton = items.automaton()

    def scan(batches):
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                spaced = spaced_terms(text.as_py() or b"")
                found = Counter(map(itemgetter(1), automaton.iter(spaced.decode("latin-1"))))
                sizes.append(len(spaced.split()))
                terms.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
                counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(counts, pa.binary())], ["id", "n", "terms", "counts"])

    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "id long, n long, terms binary, counts binary").where("n > 0")


def term_weights(counted: DataFrame, n_docs: int, n_terms: int) -> np.ndarray:
    """The weight of each of the items' terms, from all documents that hold it."""
    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch["terms"]:
                total[np.frombuffer(terms.as_py(), np.int32)] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    df = dict(counted.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(
        F.sum("df")).collect())
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(k, 0) + 1)))
                     for k in range(n_terms)], np.int64)


def best_documents(counted: DataFrame, items: ItemTerms, weights: np.ndarray, n_docs: int,
                   all_terms: int, k: int) -> DataFrame:
    """``item``, ``doc`` and ``score`` of each partition's ``k`` best documents for each item."""
    shares = items.repeats * np.repeat(weights, np.diff(items.bounds))
    step, ids = max(1, _CELLS // len(items.ids)), np.array(items.ids)

    def scores(ns, terms, counts) -> np.ndarray:
        row = np.repeat(np.arange(len(ns)), [len(t) for t in terms])
        term, tf = np.concatenate(terms), np.concatenate(counts).astype(np.int64)
        m = 75 + (25 * ns * n_docs) // all_terms
        gain = (10 ** 9 * tf) // (1000 * tf + 12 * m[row])
        sizes = items.bounds[term + 1] - items.bounds[term]
        at = np.repeat(items.bounds[term + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        total = np.zeros((len(ns), len(ids)), np.int64)
        np.add.at(total.ravel(), np.repeat(row, sizes) * len(ids) + items.items[at],
                  np.repeat(gain, sizes) * shares[at])
        return total

    def rank(batches):
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(ids), np.int64)  # what a document must reach to be among the best
        for batch in batches:
            docs, ns = (batch[name].to_numpy() for name in ("id", "n"))
            terms, counts = ([np.frombuffer(x.as_py(), np.int32) for x in batch[name]]
                             for name in ("terms", "counts"))
            for lo in range(0, len(docs), step):
                part = slice(lo, lo + step)
                total = scores(ns[part], terms[part], counts[part])
                row, item = np.nonzero(total >= least)
                best = [np.concatenate(x) for x in zip(
                    best, (item, docs[part][row], total[row, item]), strict=True)]
                keep, place = ranked(*best, k)
                best = [x[keep] for x in best]
                least[best[0][place == k - 1]] = best[2][place == k - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[best[0]], *best[1:])],
                                         ["item", "doc", "score"])

    return counted.where("id is not null").mapInArrow(rank, "item long, doc long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, text: str = "text", id: str = "doc_id",
                   item_text: str = "text", item_id: str = "item_id", *, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``id`` and ``score`` of each item's ``k`` best documents.

    Only scores above 0 count; ties go to the smaller id.  Rows that repeat an item's id are one item.
    Items without an id or terms have no ranking.  Documents without an id count towards the weights but
    are not ranked; rows that repeat an id are ranked one by one.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lexical")
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")) \
        .where("id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches, found = math.ceil(size / BATCH_BYTES), []
    for b in range(n_batches):
        batch = ItemTerms.of(items.where(F.pmod(F.xxhash64("id"), F.lit(n_batches)) == b).collect())
        if not batch.ids:
            continue
        counted = materialize(count_terms(docs, batch), f"{folder}/counts{b}")
        n_docs, all_terms = counted.agg(F.count("*"), F.sum("n")).first()
        if n_docs:
            weights = term_weights(counted, n_docs, len(batch.terms))
            found.append(best_documents(counted, batch, weights, n_docs, all_terms, k))
    best = spark.createDataFrame([], "item long, doc long, score long")
    for part in found:
        best = best.unionAll(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_id), "rank", F.col("doc").alias(id), "score")
