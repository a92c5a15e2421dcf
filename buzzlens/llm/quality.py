"""Text quality from supervised subword embeddings.

Every word and every short run of characters inside a word is hashed to a bucket that
has a learned vector.  A document is the average of its vectors, and a softmax layer
turns that average into the probability of each class.  The vectors and the layer are
trained together by stochastic gradient descent on a bounded sample of labelled rows.

Nulls and empty texts have no features and score the share of good rows in the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzlens.llm import text as words

BUCKET_BITS = 18
GRAM_SIZES = (3, 5)
DIMENSIONS = 12


@dataclass(frozen=True)
class QualityModel:
    """Each bucket's share in the difference of the two classes' inputs to the softmax.

    The average and the layer are both linear, so ``vectors @ layer`` is all that scoring needs.
    """

    pull: np.ndarray
    prior: float

    def scores(self, texts) -> np.ndarray:
        """Probability of class 1 for each text."""
        texts = words.encoded(texts)
        margins = np.zeros(len(texts))
        for lo, hi in words.chunks(texts):
            buf, offsets = words.joined(texts[lo:hi])
            total, count = np.zeros(hi - lo), np.zeros(hi - lo)
            for at, buckets in _features(buf, offsets):
                cut = np.searchsorted(at, np.append(offsets, len(buf)))
                running = np.concatenate(([0.0], np.cumsum(self.pull[buckets], dtype=np.float64)))
                total += np.diff(running[cut])
                count += np.diff(cut)
            margins[lo:hi] = total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(margins + self.prior, -30, 30)))


def _features(buf: np.ndarray, offsets: np.ndarray):
    """Positions and buckets of the words, then of the character runs of each size.

    A word that repeats the one before it is a feature of its own, whatever the word.
    """
    starts, ends = words.word_bounds(buf)
    buckets = words.word_hashes(buf, starts, ends, 1) >> np.uint64(64 - BUCKET_BITS)
    again = np.append(False, buckets[1:] == buckets[:-1])[:len(buckets)]
    first = np.searchsorted(starts, offsets)
    again[first[first < len(again)]] = False
    yield starts, np.where(again, np.uint64(0), buckets)
    for n in GRAM_SIZES:
        buckets, inside = words.gram_buckets(buf, n, BUCKET_BITS)
        at = np.flatnonzero(inside)
        yield at, buckets[at]


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    buckets = np.concatenate([b for _, b in _features(*words.joined([text]))])
    found, counts = np.unique(buckets.astype(np.int32), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


def fit_quality(examples: DataFrame, text: str = "text", label: str = "label", *,
                max_rows: int = 4000, epochs: int = 6, rate: float = 0.5,
                seed: int = 7) -> QualityModel:
    """Train on at most ``max_rows`` labelled rows (0 or 1; null labels are left out).

    The executors reduce each text to its buckets, at most ``2 ** BUCKET_BITS`` of
    them, so what reaches the driver is bounded whatever the texts' lengths.  Without
    examples every text scores one half.
    """
    def bags(batches):
        for batch in batches:
            found = [_bag(t) for t in words.encoded(batch["text"])]
            yield pd.DataFrame({"label": batch["label"], "buckets": [b.tobytes() for b, _ in found],
                                "weights": [w.tobytes() for _, w in found]})

    rows = (examples.where(F.col(label).isin(0, 1))
            .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
            # texts are reduced to their buckets before the limit brings them together
            .mapInPandas(bags, "label int, buckets binary, weights binary").limit(max_rows).collect())
    data = sorted((r.label, bytes(r.buckets), bytes(r.weights)) for r in rows)
    data = [(y, np.frombuffer(b, np.int32), np.frombuffer(w, np.float32)) for y, b, w in data]
    return _descend(data, epochs, rate, seed)


def _descend(data, epochs: int, rate: float, seed: int) -> QualityModel:
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    good = (sum(y for y, _, _ in data) + 1) / (len(data) + 2)
    bias = np.log(np.array([1 - good, good], np.float32))
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for k in draw.permutation(len(data)):
            y, buckets, weights = data[k]
            if not len(buckets):
                continue
            mean = weights @ vectors[buckets]
            out = np.exp((z := mean @ layer + bias) - z.max())
            error = out / out.sum()
            error[y] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            # a document's vectors share its gradient by weight; scaled to the heaviest
            # so that long documents teach as much as short ones
            vectors[buckets] -= np.outer(weights * (step / weights.max()), back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is good, as a column over whole texts."""
    @F.pandas_udf("double")
    def score(batches: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.scores(texts) for texts in words.slices(batches)]))

    return score(text)
