"""Toxicity from the nearest labelled examples.

A text's terms are its lower-cased words and the first characters of longer ones, so that inflected forms share
a term.  Every term of a bounded sample of labelled examples is indexed.  Terms are weighted by TF-IDF,
with document frequencies counted over the whole corpus, and by how well they tell the examples' classes
apart; those that do not keep a small weight, so an exact copy of any example has cosine 1 with it.
A text's exact nearest examples vote, each weighted by its cosine, and a logistic
curve fitted on the examples' own leave-one-out votes turns the vote into a probability.

The examples lie in an inverted index whose posting lists are cut into blocks of examples.
Each term keeps its largest weight in every block, which bounds the cosine of any example there,
so blocks that cannot hold one of the nearest examples are skipped without changing the result.

Nulls, empty texts and texts without any of the terms have no neighbours and get the
score of a vote of zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.llm import text as words

STEM = 5
BLOCK = 64
# Share of the examples from which on a term's weights are kept for all of them, not as a list.
COMMON = 0.2
# Weight of terms that say nothing about the class, and the evidence that gives half of the full weight.
LEAST_WEIGHT, HALF_WEIGHT = 0.01, 50
_SIGNS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_counts(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term (a hash) and number of occurrences, sorted by text and term."""
    plain = words.encoded([t.lower() if isinstance(t, str) else t for t in texts])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for lo, hi in words.chunks(plain):
        buf, offsets = words.joined([t.translate(_SIGNS) for t in plain[lo:hi]])
        starts, ends = words.word_bounds(buf)
        long = ends > starts + STEM
        starts, ends = (np.concatenate([starts, starts[long]]),
                        np.concatenate([ends, starts[long] + STEM]))
        terms = words.word_hashes(buf, starts, ends, 1)
        rows = np.searchsorted(offsets, starts, side="right") - 1 + lo
        order = np.lexsort((terms, rows))
        rows, terms = rows[order], terms[order]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))
                               [:len(rows)])
        found.append((rows[first], terms[first], np.diff(first, append=len(rows))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass(frozen=True)
class TermWeights:
    """The examples' terms in order, and the weight of each and of any other term."""

    terms: np.ndarray
    weights: np.ndarray
    other: float

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The place of each term, -1 for one that no example has."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def vectors(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, place and weight of the known terms; with the others a row's vector has length one."""
        at = self.find(terms)
        values = (1 + np.log(counts)) * np.where(at < 0, self.other, np.append(self.weights, 0)[at])
        length = np.sqrt(np.bincount(rows, values ** 2, size))
        known = at >= 0
        return rows[known], at[known], values[known] / length[rows[known]]


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the size of each range."""
    sizes = ends - starts
    places = np.repeat(ends - np.cumsum(sizes), sizes)
    places += np.arange(len(places))
    return places, sizes


class BlockMaxIndex:
    """Posting lists over sparse vectors, with the largest weight of each term in each block.

    The few terms that many vectors have are rows of a table instead, and add exactly to the bounds.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int,
                 n_terms: int) -> None:
        self.size, self.n_blocks = size, max(1, -(-size // BLOCK))
        held = np.bincount(terms, minlength=n_terms)
        common = np.flatnonzero(held >= max(BLOCK, COMMON * size))
        self.place = np.full(n_terms, -1)
        self.place[common] = np.arange(len(common))
        at = self.place[terms]
        self.common = np.zeros((len(common), self.n_blocks * BLOCK))
        self.common[at[at >= 0], rows[at >= 0]] = weights[at >= 0]
        rows, terms, weights = rows[at < 0], terms[at < 0], weights[at < 0]
        order = np.lexsort((rows, terms))
        self.rows, self.weights = rows[order].astype(np.intp), weights[order].astype(np.float64)
        lists = terms[order].astype(np.int64) * self.n_blocks + self.rows // BLOCK
        # a list for each term and block that has it
        starts = np.flatnonzero(np.diff(lists, prepend=-1))
        self.starts, self.ends = starts, np.append(starts[1:], len(lists))
        self.blocks = (lists[starts] % self.n_blocks).astype(np.intp)
        self.highest = np.maximum.reduceat(self.weights, starts) if len(starts) else np.zeros(0)
        self.of_term = np.searchsorted(lists[starts], np.arange(n_terms + 1) * self.n_blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int,
                leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosines above 0, ties to the first."""
        place = self.place[terms]
        known = self.common.take(place[place >= 0], 0)
        known *= weights[place >= 0, None]
        known = known.sum(0).reshape(-1, BLOCK)
        lists, sizes = _spread(self.of_term[terms], self.of_term[terms + 1])
        share = np.repeat(weights, sizes)
        bound = known.max(1) + np.bincount(self.blocks.take(lists), share * self.highest.take(lists), self.n_blocks)
        order = np.argsort(-bound, kind="stable")
        first = max(1, 2 * k // BLOCK)
        scores = self._score(lists, share, order[:first], known)
        scores[leave_out:leave_out + 1 if leave_out >= 0 else 0] = 0
        least = np.partition(scores, -k)[-k] if self.size > k else 0
        rest = order[first:]
        scores += self._score(lists, share, rest[bound[rest] >= max(least - 1e-12, 1e-300)], known)
        scores[leave_out:leave_out + 1 if leave_out >= 0 else 0] = 0
        best = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if self.size > k \
            else np.arange(self.size)
        best = best[np.argsort(-scores[best], kind="stable")][:k]
        best = best[scores[best] > 0]
        return best, scores[best]

    def _score(self, lists: np.ndarray, share: np.ndarray, blocks: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Cosines of the examples in ``blocks``, 0 for all others."""
        chosen = np.zeros(self.n_blocks, bool)
        chosen[blocks] = True
        scores = np.where(chosen[:, None], known, 0).ravel()[:self.size]
        chosen = np.flatnonzero(chosen.take(self.blocks.take(lists)))
        lists, share = lists.take(chosen), share.take(chosen)
        # neighbouring lists with one share, as a term's blocks mostly are, are read as one
        edges = np.ones(len(lists) + 1, bool)
        edges[1:-1] = (lists[1:] != lists[:-1] + 1) | (share[1:] != share[:-1])
        edges = np.flatnonzero(edges if len(lists) else edges[:0])
        first, last = edges[:-1], edges[1:] - 1
        at, sizes = _spread(self.starts[lists[first]], self.ends[lists[last]])
        weights = self.weights.take(at)
        weights *= np.repeat(share[first], sizes)
        return scores + np.bincount(self.rows.take(at), weights, self.size)


@dataclass(frozen=True)
class ToxicityModel:
    weights: TermWeights
    index: BlockMaxIndex
    labels: np.ndarray
    ids: np.ndarray
    neighbours: int
    slope: float
    offset: float

    def vote(self, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1):
        """Share of toxic examples among the nearest, by cosine, shrunk to 0 if all are far."""
        best, near = self.index.nearest(terms, weights, self.neighbours, leave_out)
        return float(near @ self.labels[best] / (near.sum() + 0.1)), best, near

    def score(self, texts) -> pd.DataFrame:
        """Score, and the ids and cosines of the examples that it rests on."""
        rows, terms, weights = self.weights.vectors(*term_counts(texts), len(texts))
        cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
        votes, ids, near = np.zeros(len(texts)), [[]] * len(texts), [[]] * len(texts)
        for i in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[i], cuts[i + 1])
            votes[i], best, cosines = self.vote(terms[part], weights[part])
            ids[i], near[i] = self.ids[best].tolist(), cosines.tolist()
        return pd.DataFrame({"score": 1 / (1 + np.exp(-(self.slope * votes + self.offset))),
                             "examples": ids, "cosines": near})


def fit_toxicity(corpus: DataFrame, examples: DataFrame, text: str = "text", label: str = "label",
                 id: str = "doc_id", *, max_rows: int = 1500, neighbours: int = 15,
                 toxic_share: float = 0.1) -> ToxicityModel:
    """Index examples, at most ``max_rows`` of either class (1: toxic).

    ``toxic_share`` is the share of toxic texts to expect, for calibration, as the sample has
    equally many of both.  Document frequencies come from every row of ``corpus``.  Rows with a
    null label are left out; without examples of both classes every text scores the share of toxic ones.
    """
    def terms_in(batches):
        for batch in batches:
            rows, terms, counts = term_counts(batch["text"])
            cuts = np.searchsorted(rows, np.arange(1, len(batch)))
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"]} | {
                name: [x.tobytes() for x in np.split(values, cuts)]
                for name, values in (("terms", terms), ("counts", counts))})

    # texts are reduced to their terms before any limit brings them together
    bags = examples.where(F.col(label).isin(0, 1)).select(
        F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.col(label).cast("int")
        .alias("label")).mapInPandas(terms_in, "id long, label int, terms binary, counts binary")
    found = [row for y in (0, 1) for row in bags.where(F.col("label") == y).limit(max_rows).collect()]
    found.sort(key=lambda r: (r.id is None, r.id, r.label, bytes(r.terms)))
    labels = np.array([r.label for r in found], float)
    each = [np.frombuffer(r.terms, np.uint64) for r in found]
    rows = np.repeat(np.arange(len(found)), [len(t) for t in each])
    hashes = np.concatenate([np.zeros(0, np.uint64), *each])
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r.counts, np.int64) for r in found)])
    terms, places = np.unique(hashes, return_inverse=True)
    idf, rarest = _idf(corpus.select(F.col(text).alias("text")), terms)
    weights = TermWeights(terms, idf * _telling(places, labels[rows], labels, len(terms)),
                          rarest * LEAST_WEIGHT)

    rows, places, values = weights.vectors(rows, hashes, counts, len(found))
    index = BlockMaxIndex(rows, places, values, len(found), len(terms))
    model = ToxicityModel(weights, index, labels, np.array([r.id or 0 for r in found], np.int64),
                          neighbours, 0, 0)
    cuts = np.searchsorted(rows, np.arange(len(found) + 1))
    votes = np.array([model.vote(places[a:b], values[a:b], i)[0] if b > a else 0.0
                      for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])
    slope, offset = _logistic(votes, labels, toxic_share)
    return ToxicityModel(weights, index, labels, model.ids, neighbours, slope, offset)


def _telling(places: np.ndarray, label_of: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """How well each term tells the classes apart, from ``LEAST_WEIGHT`` to little over 1.

    The evidence is the log-likelihood ratio of the term's presence in both classes.
    """
    having = np.stack([np.bincount(places[label_of == y], minlength=size) for y in (0, 1)])
    all_ = np.array([[(labels == 0).sum()], [(labels == 1).sum()]])
    evidence = np.zeros(size)
    for part in (having, all_ - having):
        even = np.maximum(part.sum(0) * all_ / max(1, len(labels)), 1e-9)
        evidence += 2 * np.where(part > 0, part * np.log(np.maximum(part, 1e-9) / even), 0).sum(0)
    return LEAST_WEIGHT + evidence / (evidence + HALF_WEIGHT)


def _idf(corpus: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse document frequencies over every text, and that of a term found nowhere."""
    known = TermWeights(terms, np.zeros(0), 0)

    def count(batches):
        total, seen = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for texts in words.slices(batch["text"]):
                at = known.find(term_counts(texts)[1])
                total += np.bincount(at[at >= 0], minlength=len(terms))
            seen += len(batch)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": np.append(held, -1), "n": np.append(total[held], seen)})

    found = corpus.mapInPandas(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(terms) + 1)
    counts[found["term"].to_numpy(np.int64)] = found["n"]
    idf = np.log((1 + counts[-1]) / (1 + counts))
    return idf[:-1], float(np.log(1 + counts[-1]))


def _logistic(votes: np.ndarray, labels: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Slope and offset of the probability of label 1, with classes weighing as they occur."""
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return 0.0, float(np.log(share / (1 - share)))
    x = np.stack([votes, np.ones(len(votes))], 1)
    weight = np.where(labels == 1, toxic_share / labels.sum(),
                      (1 - toxic_share) / (len(labels) - labels.sum()))
    # The votes part the classes almost fully; a stronger pull to zero would flatten the curve.
    beta, ridge = np.zeros(2), 1e-5 * np.eye(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge,
                                x.T @ (weight * (p - labels)) + ridge @ beta)
    return float(beta[0]), float(beta[1])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Struct of score (0 to 1), and the ids and cosines of the nearest examples."""
    @F.pandas_udf("score double, examples array<long>, cosines array<double>")
    def score(batches: pd.Series) -> pd.DataFrame:
        return pd.concat([model.score(texts) for texts in words.slices(batches)], ignore_index=True)

    return score(text)
