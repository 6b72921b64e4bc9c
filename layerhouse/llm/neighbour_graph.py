"""Nearest neighbours by inner product, over a graph of neighbour lists.

The lists start empty and improve in rounds of joins.  As in NN-descent, nodes that share a near
node are compared, as they are likely to be neighbours; here the nodes they share are landmarks,
picked anew for each round.  Every node sends its vector to the few landmarks nearest to it, so
what a round sends and finds grows with the number of nodes.  Queries then search the graph greedily: they look at the
neighbours of the best nodes found so far and keep the best of all.  Both go on until they
find hardly anything better, so the effort follows the table.

Lists hold neighbours by direction, which lead anywhere in few steps; a search ranks what it
sees by the inner product.  Equal vectors are one node, so any number of copies costs no more
than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.llm.staging import stored

PACKED = np.float16
GROUP_ROWS = 50_000
NODES_AT_ONCE = 4000  # whose lists are merged together
LOOKS_AT_ONCE = 25_000  # of queries whose finds are merged together
SCORES_AT_ONCE = 4_000_000  # of nodes against landmarks
LISTS = "node long, packed binary, ids array<long>, scores array<float>"


class GraphSettings(NamedTuple):
    """``neighbours`` per node.  In each round of joins a node meets others at the ``visits``
    landmarks nearest to it, in cells of about ``cell_rows`` nodes.  A search looks around its
    best ``beam`` nodes ``hops`` times, then around twice as many each time.  Joins end when
    at most the share ``settled_lists`` of all neighbours is new, a search when at most
    ``settled`` of its best are."""

    neighbours: int = 32
    visits: int = 4
    cell_rows: int = 1600
    beam: int = 256
    hops: int = 4
    settled_lists: float = 0.1
    settled: float = 0.05


def _unpack(packed) -> np.ndarray:
    """Rows of a direction and, as the last component, a length."""
    data = np.frombuffer(b"".join(packed), PACKED).astype(np.float32)
    return data.reshape(len(packed), -1)


def _lists(node: np.ndarray, other: np.ndarray, score: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node its best distinct partners: nodes, start of each list, partners, scores."""
    order = np.lexsort((other, node))
    node, other, score = node[order], other[order], score[order]
    new = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (other[1:] != other[:-1]))[: len(node)])
    node, other, score = node[new], other[new], score[new]
    order = np.lexsort((other, -score, node))
    node, other, score = node[order], other[order], score[order]
    starts = np.flatnonzero(np.append(True, node[1:] != node[:-1])[: len(node)])
    place = np.arange(len(node)) - np.repeat(starts, np.diff(np.append(starts, len(node))))
    kept = place < most
    return node[starts], np.flatnonzero(place[kept] == 0), other[kept], score[kept]


def _frame(lists: tuple[np.ndarray, ...], packed: dict[int, bytes] | None = None) -> pd.DataFrame:
    nodes, starts, others, scores = lists
    return pd.DataFrame({
        "node": nodes,
        "packed": [packed.get(n) if packed else None for n in nodes.tolist()],
        "ids": np.split(others, starts[1:]) if len(nodes) else [],
        "scores": np.split(scores.astype(np.float32), starts[1:]) if len(nodes) else [],
    })


def _within_cell(cell: pd.DataFrame, most: int) -> pd.DataFrame:
    """Compare all nodes of one cell; report partners better than a node's worst neighbour."""
    nodes, worst, vectors = cell["node"].to_numpy(), cell["worst"].to_numpy(), _unpack(cell["packed"])[:, :-1]
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    count = min(most, len(nodes) - 1)
    best = np.argpartition(-scores, max(count - 1, 0), axis=1)[:, :count]
    value = np.take_along_axis(scores, best, 1)
    member, place = np.nonzero(value > worst[:, None])
    return _frame(_lists(nodes[member], nodes[best[member, place]], value[member, place], most))


def _merge(part: pd.DataFrame, most: int) -> pd.DataFrame:
    """Best distinct neighbours of each node over all its rows."""
    lengths = part["ids"].map(len).to_numpy()
    if not lengths.sum():
        return part[part["packed"].notna()]
    own = part[part["packed"].notna()]
    packed = dict(zip(own["node"].tolist(), own["packed"]))
    found = _lists(np.repeat(part["node"].to_numpy(), lengths), np.concatenate(part["ids"].to_list()), np.concatenate(part["scores"].to_list()), most)
    merged = _frame(found, packed)
    return pd.concat([merged, own[~own["node"].isin(merged["node"])]])


def _by_node(rows: DataFrame, count: int, most: int, at_once: int = NODES_AT_ONCE) -> DataFrame:
    """Merge the lists of each of ``count`` nodes, about ``at_once`` nodes at a time."""
    task = F.pmod(F.xxhash64("node"), F.lit(count // at_once + 1))
    return rows.groupBy(task).applyInPandas(lambda part: _merge(part.iloc[:, -4:], most), LISTS)


def _meet(graph: DataFrame, landmarks: np.ndarray, turn: int, settings: GraphSettings) -> DataFrame:
    """Compare the nodes that share one of their nearest ``landmarks``; a list per node and landmark."""
    visits = min(settings.visits, len(landmarks))

    @F.arrow_udf("array<long>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = max(1, SCORES_AT_ONCE // len(landmarks))
        for packed in batches:
            vectors, found = _unpack(packed.to_pylist())[:, :-1], []
            for at in range(0, len(vectors), step):
                far = -(vectors[at : at + step] @ landmarks.T)
                found.extend(np.argpartition(far, visits - 1, axis=1)[:, :visits])
            yield pa.array(found, pa.list_(pa.int64()))

    full = F.size("scores") >= settings.neighbours
    worst = F.when(full, F.element_at("scores", -1)).otherwise(F.lit(-2.0)).cast("float").alias("worst")
    placed = stored(graph.select("node", "packed", worst, F.explode(nearest("packed")).alias("cell")), "graph-cells")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (1.5 * settings.cell_rows)).alias("parts"))
    return (
        placed.join(F.broadcast(parts), "cell")
        .withColumn("part", F.pmod(F.xxhash64("node", F.lit(turn)), F.col("parts")))
        .groupBy("cell", "part")
        .applyInPandas(lambda cell: _within_cell(cell, settings.neighbours), LISTS)
    )


def build_graph(points: DataFrame, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Neighbour lists of all ``points`` (``node``, ``packed``: distinct vectors)."""
    count = points.count()
    cells = math.ceil(count * settings.visits / settings.cell_rows) if count > settings.cell_rows else 1
    empty = F.array()
    graph = stored(points.select("node", "packed", empty.cast("array<bigint>").alias("ids"), empty.cast("array<float>").alias("scores")), "graph")
    turn, improving = 0, count > 0
    while improving:
        turn += 1
        picked = graph.orderBy(F.xxhash64("node", F.lit(turn)), "node").limit(cells).select("packed").collect()
        better = _meet(graph, _unpack([row.packed for row in picked])[:, :-1], turn, settings)
        before = graph.select("node", F.col("ids").alias("old"))
        graph = stored(_by_node(graph.union(better), count, settings.neighbours), "graph")
        new = graph.join(before, "node").agg(F.sum(F.size(F.array_except("ids", "old")))).first()[0]
        improving = cells > 1 and new > settings.settled_lists * settings.neighbours * count
    return graph


def _look(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Scores of a node's neighbours for a query, the best ``most`` above the query's worst."""
    for batch in batches:
        if not batch.num_rows:
            continue
        query, packed, worst, ids, vectors = (batch.column(i) for i in range(5))
        lengths = ids.value_lengths().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), lengths)
        against, out = _unpack(packed.to_pylist())[:, :-1], []
        values = vectors.flatten()
        for at in range(0, len(row), GROUP_ROWS):
            part = slice(at, at + GROUP_ROWS)
            near = _unpack(values[part].to_pylist())
            out.append(np.einsum("ij,ij->i", near[:, :-1], against[row[part]]) * near[:, -1])
        scores = np.concatenate(out) if out else np.empty(0, np.float32)
        kept = scores > worst.to_numpy()[row]
        frame = _lists(query.to_numpy()[row[kept]], ids.flatten().to_numpy()[kept], scores[kept], most)
        nodes, starts, others, found = frame
        offsets = pa.array(np.append(starts, len(others)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(nodes),
                pa.nulls(len(nodes), pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(others)),
                pa.ListArray.from_arrays(offsets, pa.array(found.astype(np.float32))),
            ],
            ["node", "packed", "ids", "scores"],
        )


def search_graph(graph: DataFrame, queries: DataFrame, wanted: int, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Best nodes for each query (``query``, ``packed``, and ``start``, a node to begin at).

    A query is done when looking around more nodes leaves its ``wanted`` best as they are.
    """
    count = queries.count()
    near = graph.select("node", F.explode("ids").alias("id")).join(graph.select(F.col("node").alias("id"), "packed"), "id")
    near = near.groupBy("node").agg(F.collect_list(F.struct("id", "packed")).alias("near"))
    near = stored(near.select(F.col("node").alias("at"), F.col("near.id").alias("near"), F.col("near.packed").alias("vectors")), "graph-near")
    infinite = F.array(F.lit(float("inf")).cast("float"))
    going = queries.select(F.col("query").alias("node"), "packed", F.array("start").alias("ids"), infinite.alias("scores"))
    going = stored(going.withColumn("next", F.col("ids")), "graph-best")
    done = going.select("node", "ids", "scores").limit(0)
    beam, hop = settings.beam, 0
    while not going.isEmpty():
        hop += 1
        worst = F.when(F.size("ids") >= beam, F.element_at("scores", -1)).otherwise(F.lit(-2.0)).cast("float").alias("worst")
        looking = going.select("node", "packed", worst, F.explode("next").alias("at"))
        found = looking.join(near, "at").select("node", "packed", "worst", "near", "vectors").mapInArrow(partial(_look, most=2 * beam), LISTS)
        best = _by_node(going.drop("next").union(found), count, 2 * beam, max(1, LOOKS_AT_ONCE // beam))
        before = going.select(F.col("node").alias("of"), F.slice("ids", 1, beam).alias("old"))
        beam *= 2 if hop >= settings.hops else 1
        best = best.join(before, F.col("node") == F.col("of")).select(
            "node",
            "packed",
            "ids",
            "scores",
            F.array_except(F.slice("ids", 1, beam), "old").alias("next"),
            F.size(F.array_except(F.slice("ids", 1, wanted), F.slice("old", 1, wanted))).alias("better"),
        )
        best = stored(best, "graph-best")
        ended = (F.size("next") == 0) | (F.lit(hop >= settings.hops) & (F.col("better") <= settings.settled * wanted))
        done = done.union(best.where(ended).select("node", "ids", "scores"))
        going = best.where(~ended).drop("better")
    return done.withColumnRenamed("node", "query")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id.  Rows without an id, and vectors that are
    null, zero, of another length than most, or hold null or non-finite components take no
    part.  Rows with the same id and vector count once.  Candidates come from the graph
    search, whose recall the settings govern; scores are exact.
    """
    own = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    valid = own.where(f"id is not null and norm > 0 and norm < double('infinity')")
    shape = valid.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("norm").alias("longest"))
    shape = shape.orderBy(F.desc("n"), "size").first()
    dimension, longest = (shape.size, shape.longest) if shape else (0, 1.0)
    valid = stored(valid.where(F.size("vector") == dimension).distinct(), "vectors")

    @F.arrow_udf("binary")
    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for arrays, scales in batches:
            data = arrays.flatten().to_numpy().reshape(len(arrays), -1)
            norms = np.linalg.norm(data, axis=1, keepdims=True)
            rows = np.hstack([data / norms, norms / scales.to_numpy()[:, None]]).astype(PACKED)
            yield pa.array([row.tobytes() for row in rows], pa.binary())

    copies = Window.partitionBy("vector").orderBy("id")
    members = valid.select("id", "vector").withColumn("place", F.row_number().over(copies)).where(F.col("place") <= k + 1)
    members = stored(members.withColumn("node", F.min("id").over(Window.partitionBy("vector"))), "vector-members")
    nodes = members.where("place = 1").select("node", "vector")
    graph = build_graph(nodes.select("node", pack("vector", F.lit(longest)).alias("packed")), settings)

    asked = stored(valid.where("asks").select("id", "vector", "norm").join(nodes, "vector"), "vector-queries")
    queries = asked.select(F.col("id").alias("query"), pack("vector", "norm").alias("packed"), F.col("node").alias("start"))
    found = search_graph(graph, queries, k, settings)
    candidates = found.select("query", F.explode(F.slice("ids", 1, 2 * k + 10)).alias("node")).join(
        members.select("node", "id", F.col("vector").alias("other")), "node"
    )
    product = F.aggregate(F.zip_with("vector", "other", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    scored = (
        candidates.join(asked.select(F.col("id").alias("query"), "vector"), "query")
        .where("id != query")
        .select(F.col("query").alias("query_id"), F.col("id").alias("vec_id"), product.alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
