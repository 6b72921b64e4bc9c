"""The n-gram join against a plain comparison of all pairs."""

import random

import numpy as np
import pytest

from layerhouse.llm import ngram_join
from layerhouse.llm.ngram_join import gram_sets, join_similar, meeting_keys, rare_first, size_windows
from layerhouse.llm.text_arrays import text_blocks
import pyarrow as pa


def _grams(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if len(words) < n:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(n))))


def _expected(rows, n, percent):
    sets = {i: _grams(t, n) for i, t in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            a, b = sets[x], sets[y]
            if x < y and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(x), find(y)))
                group[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _texts(seed):
    """Invented texts: unrelated ones, near copies of every size, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [None, "", " \n\t", "One", "one", "one two", "One  TWO", "É é", "a b c", "a b c d e f"]
    for size in (3, 8, 12, 25, 60, 200, 700):
        for _ in range(6):
            base = [rng.choice(vocabulary) for _ in range(size)]
            for changes in (0, 0, 1, 2, 3, size // 50, size // 25):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    rows = _texts(n)
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(table, n=n, percent=percent).collect()}
    assert got == _expected(rows, n, percent)


def test_a_cluster_of_many_tiles_gives_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr("layerhouse.llm.ngram_join.TILE_ROWS", 10)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(80)]
    rows = []
    for i in range(70):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(80)] = f"x{rng.randrange(9)}"
        rows.append((i, " ".join(copy)))
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), n=3, percent=90)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _expected(rows, 3, 90)


def test_an_empty_table_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    assert join_similar(spark.createDataFrame([], schema)).collect() == []
    got = join_similar(spark.createDataFrame([(None, "a b"), (4, "a b"), (7, "a b"), (7, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (4, 4), (7, 4), (7, 4)]


def test_linked_sets_always_meet():
    """Linked sets share one of their first n-grams and a window of sizes, whatever the order."""
    rng = np.random.default_rng(3)
    linked = 0
    for size in (10, 12, 19, 20, 40, 100, 399):
        for _ in range(30):
            words = [f"a{k}" for k in rng.integers(0, 10**6, size + 2)]
            other = words[: len(words) - size // 12] if rng.random() < 0.5 else [*words, *(f"b{k}" for k in range(size // 10))]
            texts = [" ".join(words), " ".join(other)]
            sets = gram_sets(next(text_blocks(pa.array(texts))), 3)
            first, second = (set(sets.values[sets.bounds[i] : sets.bounds[i + 1]]) for i in (0, 1))
            if first != second and 100 * len(first & second) >= 90 * len(first | second):
                linked += 1
                keys, of = rare_first(sets, 90, rng.integers(0, 5, 1 << 10))
                assert set(keys[of == 0]) & set(keys[of == 1])
                assert set(size_windows(sets, 90)[0]) & set(size_windows(sets, 90)[1])
    assert linked > 50


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_linked_sets_share_a_key_and_others_seldom_do(n, percent):
    """Unrelated texts that quote the same common phrases stay apart."""
    rng = np.random.default_rng(n)
    phrases = [" ".join(f"p{i}w{k}" for k in range(8)) for i in range(60)]
    linked, met, pairs = 0, 0, 0
    for size in (10, 14, 25, 60, 150, 600):
        texts = []
        for i in range(30):
            words = [f"a{k}" for k in rng.integers(0, 10**6, size)]
            for at in range(20, size - 8, 40):
                words[at : at + 8] = phrases[rng.integers(60)].split()
            texts += [" ".join(words), " ".join(words[: size - size * rng.integers(0, 101 - percent) // 100])]
        sets = gram_sets(next(text_blocks(pa.array(texts))), n)
        keys, of, _ = meeting_keys(sets, percent, np.zeros(1, np.int64))
        held = [set(keys[of == i].tolist()) for i in range(len(texts))]
        grams = [set(sets.values[a:b].tolist()) for a, b in zip(sets.bounds, sets.bounds[1:])]
        for i in range(len(texts)):
            for j in range(i):
                if 100 * len(grams[i] & grams[j]) >= percent * len(grams[i] | grams[j]):
                    linked += 1
                    assert held[i] & held[j]
                elif i // 2 != j // 2:
                    pairs += 1
                    met += bool(held[i] & held[j])
    assert linked > 100
    assert met < pairs / 500


def test_texts_with_common_phrases_are_not_compared_in_full(spark, monkeypatch):
    """Invented texts that quote one phrase stay apart from each other; only real copies are read again."""
    rng = random.Random(8)
    phrase = [f"p{k}" for k in range(25)]
    rows = []
    for i in range(300):
        words = [f"x{rng.randrange(10**6)}" for _ in range(20)]
        rows.append((i, " ".join([*words, *phrase])))
    rows += [(300 + i, f"{rows[i][1]} end") for i in range(5)]
    compared = []

    def spy(table, name, store=ngram_join.stored):
        written = store(table, name)
        if name == "gram-members":
            compared.append(written.count())
        return written

    monkeypatch.setattr(ngram_join, "stored", spy)
    got = join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == _expected(rows, 5, 80)
    assert compared == [10]
