"""Embedding operators against brute force over made-up vectors."""

import numpy as np
import pytest

from buzzlens.llm.components import connected_components
from buzzlens.llm.vector_dedup import near_duplicate_vectors
from buzzlens.llm.vector_search import nearest_vectors

VECTORS = "vec_id long, embedding array<float>, label int, kind string"
ODD = [(900, None, 1, ""), (901, [0.0] * 16, 1, ""), (902, [float("nan")] * 16, 1, ""),
       (903, [None] * 16, 1, ""), (904, [1.0, 2.0], 1, ""), (905, [], 1, ""), (906, [1.0] * 16, None, ""),
       (907, [float("inf")] + [1.0] * 15, 1, "")]


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(300, 16))
    near = points[:60] + draw.normal(size=(60, 16)) * 0.04
    copies = np.repeat(points[:1], 20, axis=0)
    rows = [(i, x.astype(np.float32).tolist(), i % 2, "") for i, x in
            enumerate(np.concatenate([points, near, copies]))]
    return spark.createDataFrame(rows + ODD, VECTORS).repartition(3)


def whole(rows):
    found = [r for r in rows if r.vec_id < 900]
    return found, np.array([r.embedding for r in found], float)


def test_linked_vectors_equal_all_pairs(table):
    rows, points = whole(table.orderBy("vec_id").collect())
    labels, ids = np.array([r.label for r in rows]), np.array([r.vec_id for r in rows])
    points /= np.linalg.norm(points, axis=1)[:, None]
    linked = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    group = ids.copy()
    for _ in range(20):
        group = np.where(linked, group, 10_000).min(1)
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows) + len(ODD)
    assert [got[i].n_links for i in ids] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in ids] == group.tolist()
    assert all((got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == (0, r[0], True) for r in ODD)


def test_dense_group_of_different_vectors_is_linked_whole(spark):
    draw = np.random.default_rng(8)
    points = draw.normal(size=(6000, 64))
    points[:3000] = points[0] + draw.normal(size=(3000, 64)) * 0.14
    points = points.astype(np.float32)
    table = spark.createDataFrame([(i, x.tolist(), 1, "") for i, x in enumerate(points)], VECTORS)
    points = points / np.linalg.norm(points.astype(float), axis=1)[:, None]
    linked = (points @ points.T >= 0.98).sum(1) - 1
    assert 1000 < linked[:3000].mean() < 2900
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert [got[i].n_links for i in range(6000)] == linked.tolist()
    assert {got[i].component_id for i in np.flatnonzero(linked)} == {0}


def test_search_recall_and_order(table):
    got = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, width=64).collect()
    rows, points = whole(table.collect())
    at = {r.vec_id: k for k, r in enumerate(rows)}
    points = np.vstack([points, np.ones(16)])
    at[906] = len(rows)
    ids, hits = np.array(list(at)), 0
    for query in (i for i in at if i % 20 == 0):
        scores = points @ points[at[query]]
        scores[at[query]] = -np.inf
        best = set(ids[np.lexsort((ids, -scores))[:10]].tolist())
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert found == sorted(found, key=lambda r: (-r.score, r.vec_id))
        assert [r.score for r in found] == pytest.approx([scores[at[r.vec_id]] for r in found])
        hits += len(best & {r.vec_id for r in found})
    assert hits >= 0.9 * 10 * len({r.query_id for r in got})


def test_copies_are_found_by_smallest_id_and_hide_nothing(spark):
    points = np.random.default_rng(9).normal(size=(900, 8)).astype(np.float32)
    points[100:700] = points[0]
    table = spark.createDataFrame([(i, x.tolist(), 0, "") for i, x in enumerate(points)], VECTORS)
    got = nearest_vectors(table, table.where("vec_id in (0, 103, 650, 800)"), k=10, width=32).collect()
    points = points.astype(float)
    for query in (0, 103, 650, 800):
        scores = (points @ points[query]).round(9)
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_few_candidates_are_all_found(spark):
    rows = [(i, [float(i), 1.0], 0, "") for i in range(5)]
    got = nearest_vectors(*[spark.createDataFrame(rows, VECTORS)] * 2, k=20).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(i, j) for i in range(5) for j in range(5) if i != j]


def test_components_of_chains_hubs_and_nothing(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 300)]
    links = spark.createDataFrame(chain + hub + [(5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "test").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(200, 300)}
    assert connected_components(links.limit(0), "test").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert near_duplicate_vectors(none).count() == 0
    assert nearest_vectors(none, none).count() == 0
