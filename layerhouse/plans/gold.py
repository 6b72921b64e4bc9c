"""Gold layer: customer and product dimensions and the sales fact, built from silver.

* ``dim_customers`` – one row per silver customer, enriched with the ERP birthdate, the ERP
  gender where the CRM has none, and the country.
* ``dim_products`` – the current version of every product with its category.
* ``fact_sales`` – every silver sales line with the product version valid on its order date
  and the customer's id.

The ERP tables may repeat a customer id and the category table an id; each is reduced to one
row per key before joining (an aggregate, so a repeated key never multiplies dimension or
fact rows).  Keys are compared without trailing spaces.

All lookups are plain equi-joins: adaptive execution broadcasts a small side and splits the
partitions of a best-selling product or a heavy buyer.

Product versions are given fact-validity intervals per *product code*: a code that moved
between categories has versions under two raw keys, and ordering all of them by start date
makes the intervals of one code disjoint, so every sales line matches at most one version
and the fact needs no deduplication after the join.  That join is an equi-join on the code
plus a date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.codes import UNKNOWN
from layerhouse.functions.keys import match_key
from layerhouse.operators.validity import with_next_start


def _one_per_key(df: DataFrame, key: str, *values: str) -> DataFrame:
    """One row per trailing-space-insensitive ``key``: the greatest (``values``...) tuple."""
    return df.groupBy(match_key(key).alias("_key")).agg(F.max(F.struct(*values)).alias("_v")).select(
        "_key", *[F.col(f"_v.{v}").alias(v) for v in values]
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per silver customer with ERP birthdate, gender fallback and country.

    Of an ERP id's rows the latest birthdate counts, and a known gender or country before
    ``n/a`` (of several known ones the greatest).  The CRM gender wins unless it is ``n/a``;
    then the ERP gender is used.
    """

    def known(column: str) -> Column:
        return F.max(F.when(F.col(column) != UNKNOWN, F.col(column))).alias(column)

    demo = demographics.groupBy(match_key("cid").alias("_key")).agg(F.max("bdate").alias("bdate"), known("gen"))
    loc = locations.groupBy(match_key("cid").alias("_loc_key")).agg(known("cntry"))
    c = customers.withColumn("_ckey", match_key("cst_key"))
    joined = c.join(demo, F.col("_ckey") == F.col("_key"), "left").join(loc, F.col("_ckey") == F.col("_loc_key"), "left")
    crm_gender = F.col("cst_gender")
    gender = F.when(crm_gender != UNKNOWN, F.initcap(crm_gender)).otherwise(F.coalesce(F.col("gen"), F.lit(UNKNOWN)))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.coalesce(F.col("cntry"), F.lit(UNKNOWN)).alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The current version of every product (category and code), with its category.

    That is the version with open validity that starts last; of versions starting on one day
    the one with the greatest id, and one without a start only if there is no other.
    """
    version = F.struct("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line")
    last = products.where(F.col("prd_end_dt").isNull()).groupBy("cat_id", "prd_key").agg(F.max(version).alias("_v"))
    cats = _one_per_key(categories, "id", "cat", "subcat", "maintenance")
    p = last.select("cat_id", "prd_key", "_v.*").withColumn("_ckey", match_key("cat_id"))
    return p.join(cats, F.col("_ckey") == F.col("_key"), "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def fact_validity(products: DataFrame) -> DataFrame:
    """Per product code: (code, ``prd_id``, ``cat_id``, ``valid_from``, ``valid_to``), disjoint.

    Versions of one code (across raw keys) are ordered by start date, then ``prd_id``; each
    is valid until the day before the next one starts.  Versions starting on the same day
    leave all but the last with an empty interval.  Versions without a start never match.
    """
    versions = products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()).select(
        match_key("prd_key").alias("_code"), "prd_id", "cat_id", F.col("prd_start_dt").alias("valid_from")
    )
    nexts = with_next_start(versions, "_code", "valid_from", "_next", ("prd_id",))
    return nexts.select("_code", "prd_id", "cat_id", "valid_from", F.date_sub(F.col("_next"), 1).alias("valid_to"))


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver sales line with the product version valid on its order date.

    Lines keep their repeats; a line whose product or customer is unknown keeps NULL keys.
    ``category_id`` is the category of the matched version, so history is kept when a
    product moves between categories.
    """
    validity = fact_validity(products).withColumnRenamed("_code", "_version_code")
    s = sales.withColumn("_code", match_key("sls_prd_key"))
    order = F.col("sls_order_dt")
    on_date = (order >= F.col("valid_from")) & (F.col("valid_to").isNull() | (order <= F.col("valid_to")))
    with_product = s.join(validity, (F.col("_code") == F.col("_version_code")) & on_date, "left")
    known = customers.select(F.col("cst_id").alias("_cst_id"))
    with_customer = with_product.join(known, F.col("sls_cust_id") == F.col("_cst_id"), "left")
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("prd_id").alias("product_id"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("cat_id").alias("category_id"),
        F.col("_cst_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def sales_by_month(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly totals per category: sales amount, quantity, order lines and distinct customers.

    Lines without an order date are left out; lines without a matched product count under a
    NULL category.  The distinct customer count is exact.  Lines are dealt by customer first,
    so that a task only holds the customers of one partition, whose size Spark limits.
    """
    cats = _one_per_key(categories, "id", "cat")
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .select(F.trunc("order_date", "month").alias("order_month"), "category_id", "customer_id", "sales_amount", "quantity")
        .repartition("order_month", "category_id", "customer_id")
        .groupBy("order_month", "category_id")
        .agg(
            F.sum("sales_amount").alias("sales_amount"),
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    m = monthly.withColumn("_ckey", match_key("category_id"))
    return m.join(cats, m["_ckey"] == cats["_key"], "left").select(
        "order_month",
        "category_id",
        F.col("cat").alias("category"),
        F.col("sales_amount").cast("long").alias("sales_amount"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("order_lines").cast("long").alias("order_lines"),
        F.col("customers").cast("long").alias("customers"),
    )


def customer_lifetime(fact: DataFrame) -> DataFrame:
    """Per known customer: first and last order month, distinct orders, order lines and
    total sales amount, from the lines that have an order date.

    The distinct order count is exact.  Lines are dealt by customer and order first, so a heavy
    buyer does not reach one task whole, and a task only holds the orders of one partition,
    whose size Spark limits.
    """
    lines = fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    lines = lines.select("customer_id", "order_number", "order_date", "sales_amount").repartition("customer_id", "order_number")
    return lines.groupBy("customer_id").agg(
        F.trunc(F.min("order_date"), "month").alias("first_order_month"),
        F.trunc(F.max("order_date"), "month").alias("last_order_month"),
        F.count_distinct("order_number").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("order_lines"),
        F.sum("sales_amount").cast("long").alias("sales_amount"),
    )


def product_performance(fact: DataFrame) -> DataFrame:
    """Per order month, category and product code: sales amount, quantity and the
    product's share of its category's monthly sales amount (NULL when that total is 0).

    The lines are pre-aggregated to one row per (month, category, code) first, so the
    window that totals each category-month only sees one row per product.
    """
    per_product = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"),
            F.col("category_id"),
            F.col("product_number"),
        )
        .agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    )
    category_total = F.sum("sales_amount").over(Window.partitionBy("order_month", "category_id"))
    return per_product.select(
        "order_month",
        "category_id",
        "product_number",
        F.col("sales_amount").cast("long").alias("sales_amount"),
        F.col("quantity").cast("long").alias("quantity"),
        F.round(F.col("sales_amount") / F.nullif(category_total, F.lit(0)), 6).alias("category_share"),
    )
