"""Term ranking against scores computed document by document.  All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from buzzlens.llm import lexical

DOCS = "doc_id long, text string, id long, n string, item_id int"
ITEMS = "item_id long, text string, doc_id string"


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def plain(docs, items, k):
    counts = [(i, terms(t)) for i, t, *_ in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found, wanted = [], {}
    for item, text, *_ in items:
        wanted.setdefault(item, Counter()).update(terms(text))
    for item, held in wanted.items():
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n // total
            scores.append((-sum(
                q * math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, q in held.items() if c[t]), i))
        best = sorted(x for x in scores if x[0] and x[1] is not None)[:k]
        found += [(item, r, i, -s) for r, (s, i) in enumerate(best, 1) if item is not None]
    return sorted(found)


@pytest.mark.parametrize("batch_bytes", [1 << 20, 40])
def test_ranks_equal_plain_scores(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(lexical, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(lexical, "_CELLS", 64)
    draw = random.Random(5)
    names = ["Éa", "ab", "abc", "b", "b2", "ß", "a_b", "x-y", "日本", "don't"]
    texts = [" ".join(draw.choices(names, k=draw.randint(1, 9))) for _ in range(60)]
    texts += [None, "", " \n", "...", "ab " * 5000, "AB,ab;abc\x00b", "ab ab", "ab ab"]
    docs = [(i, t, 1, "x", 2) for i, t in enumerate(texts)] + [(None, "ab only", 1, "x", 2)]
    items = [(1, "ab abc ab", "x"), (2, "nowhere", "x"), (3, None, "x"), (4, "", "x"),
             (5, "b 日本 éa Éa", "x"), (1, "ß", "x"), (None, "ab", "x"), (-7, "don't", "x")]
    found = lexical.rank_documents(spark.createDataFrame(docs, DOCS).repartition(3),
                                   spark.createDataFrame(items, ITEMS), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(docs, items, 7)


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "...", 1, "x", 2)], DOCS)
    items = spark.createDataFrame([(1, "ab", "x")], ITEMS)
    for a, b in ((docs, items), (docs.limit(0), items), (docs, items.limit(0))):
        assert lexical.rank_documents(a, b).collect() == []
