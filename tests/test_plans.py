"""Physical plan shape: no Python in the hot path, shuffles only where a job groups,
pruned scans and pushed-down filters."""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import re

import pytest

from layerhouse.plans import queries


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(text: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\s*\nInput.*\nArguments: (\w+)", text, flags=re.M)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


READ_ONLY_JOBS = [
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, folder, name):
    text = plan(getattr(queries, name)(spark, folder))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", text)


@pytest.mark.parametrize(
    "name", ["silver_sales", "silver_demographics", "silver_locations", "silver_categories", "check_order_date_keys"]
)
def test_row_level_jobs_do_not_shuffle(spark, folder, name):
    assert exchanges(plan(getattr(queries, name)(spark, folder))) == []


def test_customers_shuffle_once_after_partial_aggregation(spark, folder):
    text = plan(queries.silver_customers(spark, folder))
    assert exchanges(text) == ["hashpartitioning"]
    assert "partial_max" in text
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_products_range_partition_then_balanced_shuffle(spark, folder):
    text = plan(queries.silver_products(spark, folder))
    assert exchanges(text) == ["rangepartitioning", "hashpartitioning"]
    assert "BroadcastExchange" not in text and "SinglePartition" not in text
    scan = re.search(r"ReadSchema: (.*)", text).group(1)
    assert "prd_end_dt" not in scan


def test_checks_read_only_the_columns_they_need(spark, folder):
    text = plan(queries.check_order_date_keys(spark, folder))
    assert re.search(r"ReadSchema: struct<sls_order_dt:int>", text)
    text = plan(queries.check_sales_product_orphans(spark, folder))
    assert "rangepartitioning" not in text  # product codes come straight from the bronze keys


def test_orphan_checks_are_plain_anti_joins(spark, folder):
    text = plan(queries.check_sales_customer_orphans(spark, folder))
    assert "LeftAnti" in text
    assert "BroadcastNestedLoopJoin" not in text  # never a null-aware NOT IN


def test_anti_join_splits_a_hot_child_key(spark):
    from pyspark.sql import functions as F

    from layerhouse.operators.checks import find_orphans

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up keys: a third of the child rows share one key that no parent has.
        ids = spark.range(30000)
        child = ids.select(
            F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 997).cast("string"))).alias("k"),
            "id",
        )
        parent = spark.range(500).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("p"))
        out = find_orphans(child, "k", parent, "p")
        assert out.count() == 10000 + sum(1 for i in range(30000) if i % 3 and i % 997 >= 500)
        out.collect()
        final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
