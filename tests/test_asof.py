"""As-of joins against a plain search over small tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from layerhouse.operators.asof import asof_join


@pytest.mark.parametrize("same_time", [True, False])
def test_finds_the_last_row_in_time(spark, scratch_dir, same_time):
    rng = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b", None, "only left"]
    moments = [*range(300), None]
    left = [(rng.choice(keys), rng.choice(moments), n % 50) for n in range(1500)]
    right = [(k, t, rng.choice([None, 1, 2, 3])) for k, t, _ in left[:150] if k != "only left"]
    got = asof_join(
        spark.createDataFrame(left, "k string, t int, value int"),  # a column named like an inner one
        spark.createDataFrame(right, "k string, t int, v int"),
        "k", "t", ["t", "v"], "found", os.path.join(scratch_dir, "points"), same_time, partitions=12,
    )
    wanted = Counter()
    for key, time, n in left:
        before = [(t, v) for k, t, v in right if None not in (key, time, t) and k == key and (t < time or (same_time and t == time))]
        best = max(before, key=lambda p: (p[0], p[1] is not None, p[1] or 0), default=None)
        wanted[key, time, n, best] += 1
    assert Counter((r.k, r.t, r.value, r.found and tuple(r.found)) for r in got.collect()) == wanted
    # The key with most rows is spread over most ranges.
    points = spark.read.parquet(os.path.join(scratch_dir, "points"))
    assert points.where("key = 'hot'").select("part").distinct().count() >= 4


def test_empty_tables(spark, scratch_dir):
    some = spark.createDataFrame([("a", 1)], "k string, t int")
    none = some.where("false")
    assert asof_join(some, none, "k", "t", ["t"], "found", f"{scratch_dir}/1").collect() == [("a", 1, None)]
    assert asof_join(none, some, "k", "t", ["t"], "found", f"{scratch_dir}/2").collect() == []
