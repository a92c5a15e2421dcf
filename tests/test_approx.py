"""Approximate jobs stay inside their error bounds against brute force."""

import math

import pytest

from buzzlens.plans import related
from buzzlens.plans import sql as reference_sql
from compare import duckdb_rows


def _exact_related(tables):
    sql = "SELECT keyword, word, count(*) AS c FROM " + reference_sql._expand("/*RELATED_WORDS*/") + " r GROUP BY 1, 2"
    _, rows = duckdb_rows(tables, sql)
    counts = {}
    for k, w, c in rows:
        counts.setdefault(k, {})[w] = c
    return counts


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_related_words_within_five_percent(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    exact = {k: len(v) for k, v in _exact_related(tables).items()}
    got = {r["keyword"]: r["distinct_words"] for r in related.approx_distinct_related_words(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_related_words_error_bound(spark, data_dir, dataset):
    tables = f"{data_dir}/{dataset}"
    exact = _exact_related(tables)
    got = {}
    for r in related.approx_top_related_words(spark, tables).collect():
        got.setdefault(r["keyword"], {})[r["word"]] = r["est"]
    for k, counts in exact.items():
        total = sum(counts.values())
        rows = got.get(k, {})
        assert len(rows) <= 20
        for w, est in rows.items():
            assert counts[w] <= est <= counts[w] + 0.001 * total
        twentieth = sorted(counts.values(), reverse=True)[:20][-1]
        for w, c in counts.items():
            if c > twentieth + 0.001 * total:
                assert w in rows


def _rank_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]
