"""Ranked search against scores computed one document at a time."""

import math
import os
import random
import re
from collections import Counter

import pytest

from layerhouse.llm import lexical_search
from layerhouse.llm.lexical_search import make_plan, search
from layerhouse.llm.queries import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def _expected(documents, queries, k=10):
    counts = {i: _terms(t) for i, t in documents}
    counts = {i: c for i, c in counts.items() if c}
    n, words = len(counts), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in counts.items():
            m = 100 - 75 + 75 * c.total() * n // words
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, times in _terms(text).items()
                if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("at_once", [1000, 7])
def test_ranks_equal_plain_scores(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["Été", "ABC", "x-y", "\x00", "🙂"]
    documents = [(i, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.choice([1, 5, 40, 900])))) for i in range(200)]
    documents += [(i, documents[3][1]) for i in range(200, 230)] + [(300, None), (301, ""), (302, " -\n")]  # ties and texts without terms
    passage = " ".join(rng.choices(words, k=30))
    queries = [(q, passage[rng.randrange(40) :] + " " + " ".join(rng.choices(words, k=5))) for q in range(20)]
    queries += [(20, documents[3][1]), (21, None), (22, "nowhere"), (23, "w1 w1 w1 w2")]
    table = spark.createDataFrame([(*d, 0, 0) for d in documents], "doc_id long, text string, score int, query int").repartition(5)
    assert _rows(search(table, spark.createDataFrame(queries, "item_id int, text string"))) == _expected(documents, queries)


def test_shared_terms_are_added_up_once():
    plan = make_plan(["a b c d e", "a b c d f", "a b c d g", "h"])
    assert len(plan.nodes) == 3 and [len(own) for own in plan.sums] == [2, 2, 2, 1]
    for text, own in zip(["a b c d e", "a b c d f", "a b c d g", "h"], plan.sums):
        rows = list(own)
        while any(row >= len(plan.terms) for row in rows):
            rows = [r for row in rows for r in ([row] if row < len(plan.terms) else plan.nodes[row - len(plan.terms)])]
        names = {i: term.decode() for term, i in plan.vocabulary.items()}
        assert sorted(names[plan.terms[row][0]] for row in rows) == text.split()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a")], none.schema)
    assert search(none, one).collect() == search(one, none).collect() == []


def test_odd_documents_for_all_items(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents, items = (
        [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert _rows(ranked_documents(spark, folder)) == _expected(documents, items)
