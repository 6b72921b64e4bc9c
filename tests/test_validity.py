"""The skew-safe next-start computation equals the plain window, however keys are spread."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from layerhouse.operators.validity import next_start, with_next_start
from layerhouse.sources.tables import read_table

SCHEMA = "k STRING, s TIMESTAMP_NTZ, i BIGINT, v STRING"


def _compare(df, partitions):
    naive = df.withColumn("n", next_start("k", "s", ("i",)))
    safe = with_next_start(df, "k", "s", "n", ("i",), partitions=partitions)
    assert naive.exceptAll(safe).count() == 0
    assert safe.exceptAll(naive).count() == 0
    assert safe.count() == df.count()


def _rows(seed, n, hot_share):
    rnd = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for j in range(n):
        hot = rnd.random() < hot_share
        key = None if hot else rnd.choice(["A", "B", "C", "D", None, "A "])
        start = None if rnd.random() < 0.05 else base + dt.timedelta(hours=rnd.randint(0, 300))
        rows.append((key, start, rnd.randint(0, 40), f"v{j}"))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8, 17, None])
def test_hot_null_key_split_across_partitions(spark, partitions):
    # Made-up versions: a third of them share the NULL key.
    df = spark.createDataFrame(_rows(7, 600, 0.34), SCHEMA)
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    saved = spark.conf.get(advisory)
    spark.conf.set(advisory, "2k")  # many small adaptive partitions when none is fixed
    try:
        _compare(df, partitions)
    finally:
        spark.conf.set(advisory, saved)


def test_single_key_and_identical_rows(spark):
    rows = [("K", dt.datetime(2021, 1, 1), 1, "same")] * 50 + [("K", dt.datetime(2021, 1, 2), 2, "later")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = with_next_start(df, "k", "s", "n", ("i",), partitions=6)
    nexts = sorted((r.n is None, r.n) for r in out.collect())
    assert nexts.count((False, dt.datetime(2021, 1, 1))) == 49
    assert nexts.count((False, dt.datetime(2021, 1, 2))) == 1
    assert nexts.count((True, None)) == 1


def test_product_table(spark, data_root):
    for folder in ("odd", "sf0.01"):
        prd = read_table(spark, os.path.join(data_root, folder), "crm_prd_info").select(
            F.col("prd_key").alias("k"), F.col("prd_start_dt").alias("s"), F.col("prd_id").alias("i"), F.col("prd_nm").alias("v")
        )
        _compare(prd, 5)
