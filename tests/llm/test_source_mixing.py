"""Targets against step-by-step resharing, and the words that the mix takes against the targets."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from layerhouse.llm.source_mixing import length_odds, mix_sources


def _targets(sizes, share=1.5, most=2, weights=(3, 1, 2)):
    """Share out by weight, cap, and reshare the excess until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, target = share * sum(sizes.values()), set(), {}
    while True:
        free = [s for s in names if s not in full]
        rest = left - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[f] for f in free) for s in names}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("case", ["given", "small"])
def test_sources_meet_their_targets(spark, data_root, case):
    if case == "given":
        documents = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", "source")
    else:
        rng = random.Random(8)
        rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 30, 400])), rng.choice(["b", "B", "é", None, "z", "b"])) for i in range(400)]
        rows += [(1000, None, "empty"), (1001, "a b", "tiny")]
        documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rows = mix_sources(documents.withColumn("mix", F.lit(1))).collect()
    assert len(rows) == documents.count()
    sizes, taken = {}, {}
    for r in rows:
        assert r.mix.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.mix.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.mix.size
        taken[r.source] = taken.get(r.source, 0) + r.mix.size * r.mix.copies
    expected = _targets(sizes)
    for r in rows:
        assert r.mix.source_size == sizes[r.source]
        assert r.mix.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= max(30, 0.01 * target), (source, taken[source], target)


def test_reruns_agree_and_seeds_differ(spark):
    rows = spark.range(300).selectExpr("id as doc_id", "repeat('w ', cast(id % 7 as int)) as text", "cast(id % 3 as string) source")
    draw = lambda seed: [r.mix.copies for r in mix_sources(rows.repartition(3 + seed), seed=seed // 2).orderBy("doc_id").collect()]
    assert draw(0) == draw(1) != draw(2)


def test_documents_with_better_odds_are_taken_more_often(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "'a b' as text", "'s' as source", "id % 2 as good")
    mixed = mix_sources(rows, total_share=0.5, odds_ratio=F.col("good") * 8 + 1)
    taken = {r.good: r.n for r in mixed.groupBy("good").agg(F.sum("mix.copies").alias("n")).collect()}
    assert taken[0] + taken[1] == 2000 and taken[1] > 2 * taken[0] > 0


def test_the_sample_is_the_plain_pareto_ranking(spark):
    """With texts of one word each, a source's sample is the documents of lowest random odds over inclusion odds."""
    rows = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(pow(10, id % 5) AS int)) AS text", "cast(id % 2 AS string) AS source")
    drawn = rows.withColumn("u", (F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id"), 12) + 0.5) / 2.0**52)
    mixed = mix_sources(drawn, total_share=0.4, odds_ratio=length_odds(F.col("text"))).collect()
    for source in ("0", "1"):
        own = [r for r in mixed if r.source == source]
        share = own[0].mix.target / len(own)
        odds = lambda r: share / (1 - share) * (1 + math.log10(1 + len(r.text)))
        ranked = sorted(own, key=lambda r: r.u / (1 - r.u) / odds(r))
        wanted = {r.doc_id for r in ranked[: int(own[0].mix.target)]}
        assert {r.doc_id for r in own if r.mix.copies} == wanted and 0 < len(wanted) < len(own)


def test_an_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
