"""Gold tables keep the grain of their silver sources."""

from __future__ import annotations

import os
import re

import pytest

from layerhouse.plans import queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_grain(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    fact = queries.gold_fact_sales(spark, path)
    assert fact.count() == queries.silver_sales(spark, path).count()
    customers = queries.gold_dim_customers(spark, path)
    assert customers.count() == queries.silver_customers(spark, path).count()
    assert customers.select("customer_id").distinct().count() == customers.count()
    products = queries.gold_dim_products(spark, path)
    current = queries.silver_products(spark, path).where("prd_end_dt IS NULL")
    assert products.count() == current.select("cat_id", "prd_key").distinct().count()
    assert set(r.gender for r in customers.select("gender").distinct().collect()) <= {"Female", "Male", "n/a"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_add_up(spark, data_root, folder):
    from pyspark.sql import functions as F

    path = os.path.join(data_root, folder)
    fact = queries.gold_fact_sales(spark, path)
    lifetime = queries.gold_customer_lifetime(spark, path)
    assert lifetime.count() == lifetime.select("customer_id").distinct().count()
    assert lifetime.where("first_order_month > last_order_month").count() == 0
    dated_known = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    assert lifetime.agg(F.sum("order_lines")).first()[0] == dated_known.count()

    performance = queries.gold_product_performance(spark, path)
    shares = performance.groupBy("order_month", "category_id").agg(
        F.sum("category_share").alias("total"), F.sum("sales_amount").alias("amount")
    )
    assert shares.where("amount != 0 AND abs(total - 1) > 1e-4").count() == 0
    monthly = queries.gold_sales_by_month(spark, path)
    assert performance.agg(F.sum("sales_amount")).first()[0] == monthly.agg(F.sum("sales_amount")).first()[0]


def test_known_values_beat_unknown_ones(spark):
    from layerhouse.plans import gold

    customers = spark.createDataFrame(
        [(1, "K1", "A", "B", "Single", "n/a", None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gender string, cst_create_date date",
    )
    demographics = spark.sql("SELECT 'K1' cid, date'1990-01-01' bdate, 'n/a' gen UNION ALL SELECT 'K1 ', NULL, 'Female'")
    locations = spark.sql("SELECT 'K1' cid, 'n/a' cntry UNION ALL SELECT 'K1', 'Germany'")
    row = gold.dim_customers(customers, demographics, locations).first()
    assert (str(row.birthdate), row.gender, row.country) == ("1990-01-01", "Female", "Germany")


def test_each_product_has_one_current_version(spark):
    from layerhouse.plans import gold

    products = spark.sql(
        """SELECT * FROM VALUES (1, 'C', 'P', 'old', 1, 'Road', date'2020-01-01', date'2020-12-31'), (2, 'C', 'P', 'new', 1, 'Road', date'2021-01-01', NULL),
        (3, 'C', 'P', 'undated', 1, 'Road', NULL, NULL) t(prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt)"""
    )
    categories = spark.createDataFrame([("C", "Bikes", "Road", "Yes")], "id string, cat string, subcat string, maintenance string")
    assert [(r.product_id, r.category) for r in gold.dim_products(products, categories).collect()] == [(2, "Bikes")]


def test_a_hot_product_code_is_split(spark):
    from pyspark.sql import functions as F

    from layerhouse.plans import gold

    sales = spark.range(0, 60000, 1, 6).select(
        F.col("id").cast("string").alias("sls_ord_num"), F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("P"), F.col("id") % 500)).alias("sls_prd_key"),
        F.col("id").alias("sls_cust_id"), *(F.lit("2024-01-01").cast("date").alias(f"sls_{d}_dt") for d in ("order", "ship", "due")),
        *(F.lit(1).alias(f"sls_{m}") for m in ("sales", "quantity", "price")),
    )
    products = spark.range(500).select(F.col("id").alias("prd_id"), F.lit("C").alias("cat_id"), F.when(F.col("id") == 1, "HOT").otherwise(F.concat(F.lit("P"), "id")).alias("prd_key"), F.lit("2020-01-01").cast("date").alias("prd_start_dt"))
    customers = spark.range(60000).select(F.col("id").alias("cst_id"))
    own = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in own}
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        fact = gold.fact_sales(sales, products, customers)
        matched = fact.where("product_number = 'HOT'")
        assert len(fact.collect()) == 60000
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
        assert matched.where("product_id = 1").count() == 40000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("report, counted", [("gold_customer_lifetime", "order_number"), ("gold_sales_by_month", "customer_id")])
def test_distinct_counts_hold_one_partition_at_a_time(spark, data_root, report, counted):
    """Lines are dealt by what is counted before they are grouped, and not once more after that."""
    plan = getattr(queries, report)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*)\), (\w+)", plan)
    assert [why for keys, why in dealt if f"{counted}#" in keys] == ["REPARTITION_BY_COL"]
