"""The weighted context tree against its plain recursive definition."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerhouse.llm import context_tree
from layerhouse.llm.context_tree import Lookup, log_gamma, score_texts


def _decisions(text, depth):
    """(context, decided bits, bit) for every bit of the text's bytes and its end."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for at in range(depth, len(data)):
        bits = f"{data[at]:08b}"
        for k in range(8):
            yield data[at - depth : at], bits[:k], int(bits[k])


def _expected(training, texts, depth):
    counts = defaultdict(lambda: [0, 0])
    for text in training:
        for context, node, bit in _decisions(text, depth):
            for length in range(depth + 1):
                counts[context[depth - length :], node][bit] += 1
    longer = defaultdict(set)
    for context, node in counts:
        if context:
            longer[context[1:], node].add((context, node))

    def estimate(a, b):
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    known = {}

    def weighted(key):
        if key not in known:
            own = estimate(*counts[key]) if key in counts else 0.0
            rest = sum(weighted(k) for k in longer[key])
            known[key] = own if len(key[0]) == depth else np.logaddexp(own, rest) - math.log(2)
        return known[key]

    def chance(context, node, bit, length=0):
        key = (context[depth - length :], node)
        a, b = counts[key] if key in counts else (0, 0)
        own = ((a, b)[bit] + 0.5) / (a + b + 1)
        if length == depth:
            return own
        weight = math.exp(estimate(a, b) - math.log(2) - weighted(key))
        return weight * own + (1 - weight) * chance(context, node, bit, length + 1)

    return [sum(math.log10(chance(*d)) for d in _decisions(text, depth)) for text in texts]


@pytest.mark.parametrize("frequent, depth", [(1 << 20, 3), (4, 2)])
def test_scores_equal_the_definition(spark, monkeypatch, frequent, depth):
    monkeypatch.setattr(context_tree, "FREQUENT", frequent)  # few frequent keys send the others through the join
    texts = ["the cat sat", "the hat", "", None, "The cat the cat", "ébène", "zzz new words", "the cat sat"]
    rows = [(i, t, i not in (1, 6), "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, text string, training boolean, scored string")
    got = {r.id: r.scored for r in score_texts(table, F.col("training"), depth=depth).collect()}
    training = [t for i, t in enumerate(texts) if i not in (1, 6)]
    words = Counter(w for t in training for w in [*(t or "").lower().split(), "\n"])
    tokens = sum(words.values())
    for i, score in enumerate(_expected(training, texts, depth)):
        own = [*(texts[i] or "").lower().split(), "\n"]
        assert got[i].score == pytest.approx(score)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), tokens)
        assert got[i].n_known == sum(w in words for w in own)
        assert got[i].unigram_score == pytest.approx(sum(math.log10((words[w] + 1) / (tokens + len(words) + 1)) for w in own))


def test_held_out_documents_score_better_than_by_single_words(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    scored = score_texts(documents, F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2")
    total = scored.agg(F.sum("scored.score").alias("tree"), F.sum("scored.unigram_score").alias("words")).first()
    assert total.tree > total.words


def test_tables_without_rows_or_training_texts(spark):
    schema = "text string"
    assert score_texts(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    row = score_texts(spark.createDataFrame([("ab",)], schema), F.lit(False)).first().scored
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score == pytest.approx(-24 * math.log10(2))


def test_helpers():
    x = np.array([0.5, 1, 1.5, 3, 7.9, 8, 20, 1e6])
    assert log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], abs=1e-10)
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert (Lookup(keys[:4000], np.arange(4000.0))(keys[:4000]) == np.arange(4000)).all()
    assert np.isnan(Lookup(keys[:4000], np.arange(4000.0))(keys[4000:])).all()
