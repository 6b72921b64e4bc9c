"""Rank documents for many queries at once by the words they share.

Queries of one set ask for many of the same terms.  Pairs of terms that several queries hold
are replaced by a node of their own, again and again, so that nodes of nodes stand for ever
larger shared sets.  A task reads its documents in blocks, computes every term's part of the
score for the block, adds up each shared node once, and then each query's few remaining
parts, which gives the scores of all queries from a graph of common sums.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from layerhouse.llm.staging import stored

QUERIES_AT_ONCE = 1000  # more queries take further passes over the documents
BLOCK_CELLS = 1 << 22  # cells of a task's table of partial sums, 8 bytes each
MINED_TERMS = 100  # a query's most frequent shared terms; sums of its other terms aren't shared

_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The text's runs of letters, digits and characters beyond ASCII, A to Z in lower case."""
    return text.encode().translate(_CLEAN).split() if text else []


class Plan(NamedTuple):
    """A graph of sums: ``terms`` are (term, times in the query), the first rows of a table;
    each node adds two earlier rows, and each query adds the rows that ``sums`` lists."""

    vocabulary: dict[bytes, int]
    terms: list[tuple[int, int]]
    nodes: list[tuple[int, int]]
    sums: list[list[int]]


def share_terms(queries: list[set[int]], rows: int) -> tuple[list[tuple[int, int]], list[set[int]]]:
    """Replace pairs that several queries hold by nodes, the most frequent pair first.

    Nodes are numbered from ``rows`` on.  Returns the nodes and what is left of each query.
    """
    left = [set(query) for query in queries]
    asked = Counter(row for query in queries for row in query)
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for q, query in enumerate(queries):
        frequent = sorted((row for row in query if asked[row] > 1), key=lambda row: (-asked[row], row))[:MINED_TERMS]
        for pair in combinations(sorted(frequent), 2):
            holders[pair].add(q)
    heap = [(-len(held), pair) for pair, held in holders.items() if len(held) > 1]
    heapify(heap)
    nodes: list[tuple[int, int]] = []
    while heap:
        count, pair = heappop(heap)
        held = {q for q in holders[pair] if left[q].issuperset(pair)}
        if len(held) < 2:
            continue
        if len(held) < -count:  # other nodes have taken some of its terms
            heappush(heap, (-len(held), pair))
            continue
        node = rows + len(nodes)
        nodes.append(pair)
        for q in held:
            left[q].difference_update(pair)
            for row in left[q]:
                if asked[row] > 1:
                    holders[row, node].add(q)
            left[q].add(node)
        asked[node] = len(held)
        near = {row for q in held for row in left[q]}
        for row in near:
            if len(held := holders.get((row, node), ())) > 1:
                heappush(heap, (-len(held), (row, node)))
    return nodes, left


def make_plan(texts: Iterable[str | None]) -> Plan:
    counted = [Counter(terms_of(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for counts in counted for term in counts))}
    rows = {pair: i for i, pair in enumerate(dict.fromkeys((vocabulary[t], n) for counts in counted for t, n in counts.items()))}
    queries = [{rows[vocabulary[t], n] for t, n in counts.items()} for counts in counted]
    nodes, left = share_terms(queries, len(rows))
    return Plan(vocabulary, list(rows), nodes, [sorted(query) for query in left])


class _Best:
    """The ``k`` highest scores of one query so far, ties by smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.k else 1
        found = np.flatnonzero(scores >= least)
        if len(found):
            scores, ids = np.concatenate([self.scores, scores[found]]), np.concatenate([self.ids, ids[found]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


def _scored(batches: Iterator[pa.RecordBatch], plan: Plan, weights: np.ndarray, documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for every query."""
    rows = len(plan.terms)
    term, times = np.array(plan.terms, np.int64).reshape(-1, 2).T
    width = max(16, BLOCK_CELLS // (rows + len(plan.nodes) + 1))
    best = [_Best(k) for _ in plan.sums]
    table = np.zeros((rows + len(plan.nodes), width), np.int64)
    part = np.zeros((len(plan.vocabulary), width), np.int64)
    for batch in batches:
        for first in range(0, batch.num_rows, width):
            block = batch.slice(first, width)
            ids, size, found, often = (column.flatten() if pa.types.is_list(column.type) else column for column in block.columns)
            ids, size, found, often = (column.to_numpy(zero_copy_only=False) for column in (ids, size, found, often))
            place = np.repeat(np.arange(len(ids)), block.column(2).value_lengths().to_numpy(zero_copy_only=False))
            length = 100 - 75 + 75 * size * documents // words
            part[:] = 0
            part[found, place] = weights[found] * (1_000_000_000 * often // (1000 * often + 8 * length[place]))
            np.multiply(part[term], times[:, None], out=table[:rows])
            for node, (a, b) in enumerate(plan.nodes, rows):
                np.add(table[a], table[b], out=table[node])
            for own, query in zip(plan.sums, best):
                if own:
                    query.add(table[own, : len(ids)].sum(axis=0), ids)
    found = [(q, int(i), int(s)) for q, query in enumerate(best) for i, s in zip(query.ids, query.scores)]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], ["query", "doc_id", "score"])


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of every text with terms, and how often it holds those of the vocabulary."""
    for batch in batches:
        ids, sizes, found, often = [], [], [], []
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            terms = terms_of(text.as_py())
            if terms:
                counts = Counter(map(vocabulary.get, terms))
                counts.pop(None, None)
                ids.append(doc_id.as_py())
                sizes.append(len(terms))
                found.append(np.fromiter(counts, np.int64, len(counts)))
                often.append(np.fromiter(counts.values(), np.int64, len(counts)))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip((ids, sizes, found, often), kinds)], ["doc_id", "size", "terms", "times"])


def _rank(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The best documents (``doc_id``, ``score``, ``rank``) of each text, named by its number in ``query``."""
    spark = documents.sparkSession
    plan = make_plan(texts)
    shared = spark.sparkContext.broadcast(plan)
    counted = stored(
        documents.mapInArrow(lambda batches: _counted(batches, shared.value.vocabulary), "doc_id long, size long, terms array<long>, times array<long>"),
        "query-terms",
    )
    count, words = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    weights = np.full(len(plan.vocabulary), math.floor(1000 * math.log(2 * count + 2)), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term asked for
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1)))
    scored = counted.where("doc_id IS NOT NULL").mapInArrow(
        lambda batches: _scored(batches, shared.value, weights, count, words, k), "query long, doc_id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", query_id: str = "item_id"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    ``queries`` has ``query_id`` and ``text``.  Returns the query's id, ``rank`` (from 1),
    ``doc_id`` and ``score``; equal scores rank by ascending id.  Scores are whole numbers,
    a term frequency weighting that saturates and allows for the document's length, so that
    runs agree exactly.  Whole texts count.  Queries without a term that a document holds
    have no rows.  Documents without an id count in the statistics only.  Repeated queries
    are each answered.
    """
    spark = documents.sparkSession
    bare = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    out = StructType([queries.schema[query_id], StructField("rank", LongType()), StructField("doc_id", LongType()), StructField("score", LongType())])
    found = [spark.createDataFrame([], out)]
    for part in batched(queries.select(query_id, "text").toLocalIterator(), QUERIES_AT_ONCE):
        names = spark.createDataFrame([(q, row[0]) for q, row in enumerate(part)], StructType([StructField("query", LongType()), queries.schema[query_id]]))
        found.append(_rank(bare, [row[1] for row in part], k).join(F.broadcast(names), "query").select(out.names))
    return reduce(DataFrame.union, found).withColumn("rank", F.col("rank").cast("int"))
