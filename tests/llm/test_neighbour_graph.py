"""Graph search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from layerhouse.llm import neighbour_graph
from layerhouse.llm.neighbour_graph import GraphSettings, nearest_neighbours


def _recall(spark, vectors, k=20, **settings):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k, settings=GraphSettings(**settings)).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact = np.asarray(vectors, np.float32).astype(float)
    hits = 0
    assert len(got) == -(-len(vectors) // 20)
    for q, found in got.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        assert sorted(found) == list(range(1, k + 1))
        assert [found[r][1] for r in range(1, k + 1)] == pytest.approx([scores[found[r][0]] for r in range(1, k + 1)])
        hits += len({i for i, _ in found.values()} & set(np.argsort(-scores, kind="stable")[:k].tolist()))
    return hits / k / len(got)


@pytest.mark.parametrize("lengths", ["unit", "varied"])
def test_recall_in_random_vectors(spark, lengths):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "varied":
        vectors *= rng.uniform(0.5, 2, size=(6000, 1))
    assert _recall(spark, vectors, cell_rows=400) >= 0.9


def test_the_effort_grows_until_the_neighbours_are_found(spark):
    vectors = np.random.default_rng(4).normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert _recall(spark, vectors, cell_rows=200, neighbours=16, beam=50, hops=3) >= 0.9


def test_odd_rows_and_many_copies(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.0]) for i in range(100, 160)] + [(0, [1.0, 0.0]), (20, [0.6, 0.8]), (None, [1.0, 1.0]), (21, None), (22, [0.0, 0.0])]
    rows += [(23, [nan, 1.0]), (24, [math.inf, 1.0]), (25, [None, 1.0]), (26, []), (27, [1.0, 1.0, 1.0]), (40, [0.0, 1.0]), (40, [0.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[0] == [100, 101, 102] and got[120] == [0, 100, 101]
    assert got[20] == [40, 0, 100] and got[40] == [20, 0, 100]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def test_a_look_returns_the_best_finds_only():
    rng = np.random.default_rng(5)
    near = np.hstack([rng.normal(size=(50, 4)), np.ones((50, 1))]).astype(neighbour_graph.PACKED)
    query = np.array([1, 0, 0, 0, 1], neighbour_graph.PACKED)
    columns = {"query": [7], "packed": [query.tobytes()], "worst": [-9.0], "near": [list(range(50))], "vectors": [[v.tobytes() for v in near]]}
    (found,) = neighbour_graph._look([pa.RecordBatch.from_pydict(columns)], most=5)
    assert found["ids"].to_pylist() == [np.argsort(-near[:, 0].astype(float), kind="stable")[:5].tolist()]


def test_queries_are_merged_in_groups_that_shrink_with_their_beam(spark, monkeypatch):
    groups = []

    def spy(rows, count, most, *at_once, merge=neighbour_graph._by_node):
        groups.append((most, *at_once))
        return merge(rows, count, most, *at_once)

    monkeypatch.setattr(neighbour_graph, "_by_node", spy)
    vectors = np.random.default_rng(6).normal(size=(200, 8))
    _recall(spark, vectors, k=5, beam=100)
    searches = [g for g in groups if g[0] >= 200]
    assert searches and all(most * at_once <= 2 * neighbour_graph.LOOKS_AT_ONCE for most, at_once in searches)


def test_a_join_returns_a_few_lists_per_node_in_tables_of_any_size(spark, monkeypatch):
    lists = []

    def spy(rows, count, *rest, merge=neighbour_graph._by_node):
        lists.append(rows.count() / count)
        return merge(rows, count, *rest)

    monkeypatch.setattr(neighbour_graph, "_by_node", spy)
    settings = GraphSettings()
    for size in (3000, 12000):
        vectors = np.random.default_rng(7).normal(size=(size, 16))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        packed = np.hstack([vectors, np.ones((size, 1))]).astype(neighbour_graph.PACKED)
        points = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(packed)], "node long, packed binary")
        assert neighbour_graph.build_graph(points, settings=settings).count() == size
    assert max(lists) <= 1 + settings.visits
