"""Read-only jobs over one data folder: silver transforms, checks, profiles and previews.

Each function takes the session and the folder holding the bronze tables
(``<folder>/<table>.parquet``) and returns a lazy ``DataFrame``; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.functions.keys import match_key
from layerhouse.operators.checks import find_orphans
from layerhouse.operators.comparison import one_edit_apart, row_differences
from layerhouse.operators.dedup import drop_null_keys
from layerhouse.operators.profiles import approx_column_profile, distinct_values, distinct_values_by_column
from layerhouse.plans import gold, quality
from layerhouse.plans import silver as transforms
from layerhouse.plans.clock import as_of, run_ts
from layerhouse.plans.warehouse import new_version, work_root
from layerhouse.schemas import BRONZE_SCHEMAS, FEEDS_BY_TABLE, TABLE_ORDER
from layerhouse.sources.feeds import REJECTED, TARGET, ingest_feed, read_feed_lines, route_lines
from layerhouse.sources.tables import read_table


def _bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------------------------ silver


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, cleansed row per CRM customer id."""
    return transforms.silver_customers(_bronze(spark, data_dir, "crm_cust_info"), run_ts(spark))


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM product versions with category id, product code, line label and validity end."""
    return transforms.silver_products(_bronze(spark, data_dir, "crm_prd_info"), run_ts(spark))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM order lines with real dates and repaired sales and price."""
    return transforms.silver_sales(_bronze(spark, data_dir, "crm_sales_details"), run_ts(spark))


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP demographics: prefix stripped, future birthdates nulled, gender standardised."""
    return transforms.silver_demographics(_bronze(spark, data_dir, "erp_cust_az12"), run_ts(spark), as_of(spark))


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP locations: hyphen-free ids, country names."""
    return transforms.silver_locations(_bronze(spark, data_dir, "erp_loc_a101"), run_ts(spark))


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP categories copied unchanged and stamped."""
    return transforms.silver_categories(_bronze(spark, data_dir, "erp_px_cat_g1v2"), run_ts(spark))


# ------------------------------------------------------------------------------ ingest


def _ingest(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ingest_feed(read_feed_lines(spark, data_dir), FEEDS_BY_TABLE[table])


def ingest_cust_info_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted line of the CRM customer extract files."""
    return _ingest(spark, data_dir, "crm_cust_info")


def ingest_prd_info_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted line of the CRM product extract files."""
    return _ingest(spark, data_dir, "crm_prd_info")


def ingest_sales_details_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted line of the CRM sales extract files."""
    return _ingest(spark, data_dir, "crm_sales_details")


def ingest_cust_az12_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted line of the ERP demographics extract files."""
    return _ingest(spark, data_dir, "erp_cust_az12")


def ingest_loc_a101_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted line of the ERP location extract files."""
    return _ingest(spark, data_dir, "erp_loc_a101")


def ingest_px_cat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every accepted line of the ERP category extract files."""
    return _ingest(spark, data_dir, "erp_px_cat_g1v2")


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line of the six feeds that the typed load rejects, with the reason."""
    routed = route_lines(read_feed_lines(spark, data_dir))
    return routed.where(F.col(TARGET) == REJECTED).select("file_name", "line_no", "line", "reason")


# ------------------------------------------------------------------------------ checks


def check_customer_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze customer ids that repeat or are NULL, with their row counts."""
    return quality.customer_key_duplicates(_bronze(spark, data_dir, "crm_cust_info"))


def check_product_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze product version ids that repeat or are NULL, with their row counts."""
    return quality.product_key_duplicates(_bronze(spark, data_dir, "crm_prd_info"))


def check_silver_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customer ids that repeat or are NULL (empty when deduplication worked)."""
    return quality.customer_key_duplicates(silver_customers(spark, data_dir)).select(
        "cst_id", "row_count"
    )


def check_silver_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver product version ids that repeat or are NULL (ids are copied row for row)."""
    return quality.product_key_duplicates(transforms.product_attributes(_bronze(spark, data_dir, "crm_prd_info")))


def check_location_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location customer ids, hyphens removed, that match no silver customer key."""
    return quality.location_orphans(_bronze(spark, data_dir, "erp_loc_a101"), silver_customers(spark, data_dir))


def check_demographics_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic customer ids, prefix removed, that match no silver customer key."""
    return quality.demographics_orphans(_bronze(spark, data_dir, "erp_cust_az12"), silver_customers(spark, data_dir))


def _silver_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.product_keys(_bronze(spark, data_dir, "crm_prd_info"))


def check_unused_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category ids that no silver product uses."""
    return quality.unused_categories(_bronze(spark, data_dir, "erp_px_cat_g1v2"), _silver_product_keys(spark, data_dir))


def check_sales_customer_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines whose customer id matches no silver customer."""
    customers = transforms.customer_ids(_bronze(spark, data_dir, "crm_cust_info"))
    return quality.sales_customer_orphans(_bronze(spark, data_dir, "crm_sales_details"), customers)


def check_sales_product_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines whose product key matches no silver product code."""
    return quality.sales_product_orphans(_bronze(spark, data_dir, "crm_sales_details"), _silver_product_keys(spark, data_dir))


def check_product_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver product versions whose derived validity ends before it starts."""
    return quality.product_validity(silver_products(spark, data_dir))


def check_firstname_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze first names with leading or trailing spaces."""
    return quality.firstname_whitespace(_bronze(spark, data_dir, "crm_cust_info"))


def check_product_name_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze product names with leading or trailing spaces."""
    return quality.product_name_whitespace(_bronze(spark, data_dir, "crm_prd_info"))


def check_silver_firstname_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver first names with leading or trailing spaces (empty when trimming worked)."""
    return quality.firstname_whitespace(silver_customers(spark, data_dir))


def check_negative_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product costs that are negative or missing."""
    return quality.negative_costs(_bronze(spark, data_dir, "crm_prd_info"))


def check_order_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed integer order-date keys (0 shown as NULL)."""
    return quality.order_date_keys(_bronze(spark, data_dir, "crm_sales_details"))


def check_order_date_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines ordered after they shipped or fell due, on the raw keys."""
    return quality.order_date_sequence(_bronze(spark, data_dir, "crm_sales_details"))


def check_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bronze sales lines whose measures disagree or are missing or not positive."""
    return quality.sales_consistency(_bronze(spark, data_dir, "crm_sales_details"))


def check_silver_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct silver measure triples still failing after repair."""
    return quality.silver_sales_consistency(silver_sales(spark, data_dir))


def check_birthdate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birthdates before 1924-01-01 or after the run's clock."""
    return quality.birthdate_range(_bronze(spark, data_dir, "erp_cust_az12"), as_of(spark))


def check_silver_future_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver demographic rows with a birthdate in the future (empty when cleansing worked)."""
    return quality.silver_future_birthdates(silver_demographics(spark, data_dir), as_of(spark))


# ---------------------------------------------------------------------------- profiles


def profile_customer_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw CRM gender code."""
    return distinct_values(_bronze(spark, data_dir, "crm_cust_info"), "cst_gender")


def profile_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw product line code."""
    return distinct_values(_bronze(spark, data_dir, "crm_prd_info"), "prd_line")


def profile_erp_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw ERP gender value."""
    return distinct_values(_bronze(spark, data_dir, "erp_cust_az12"), "gen")


def profile_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw country value."""
    return distinct_values(_bronze(spark, data_dir, "erp_loc_a101"), "cntry")


def profile_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category and maintenance values of the category table, from one scan."""
    return distinct_values_by_column(_bronze(spark, data_dir, "erp_px_cat_g1v2"), ["cat", "maintenance"])


def profile_silver_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values left in the standardised silver columns (product line, gender, country)."""
    products = transforms.product_attributes(_bronze(spark, data_dir, "crm_prd_info"))
    parts = [
        distinct_values_by_column(products, ["prd_line"]),
        distinct_values_by_column(silver_demographics(spark, data_dir), ["gen"]),
        distinct_values_by_column(silver_locations(spark, data_dir), ["cntry"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values and exact NULL count of every string column of the six
    bronze tables; one aggregate (one scan) per table."""
    out = None
    for name in TABLE_ORDER:
        part = approx_column_profile(_bronze(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------- previews


def preview_sales_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct before-and-after sales and price values of the failing bronze lines."""
    return quality.preview_sales_repair(_bronze(spark, data_dir, "crm_sales_details"))


def preview_customer_key_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each demographic row's customer id before and after prefix removal."""
    return quality.preview_customer_key_cleanup(_bronze(spark, data_dir, "erp_cust_az12"))


def preview_country_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned location ids with raw and mapped country values."""
    return quality.preview_country_mapping(_bronze(spark, data_dir, "erp_loc_a101"))


# -------------------------------------------------------------------------------- gold


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: silver customers with ERP birthdate, gender fallback and country."""
    return gold.dim_customers(
        silver_customers(spark, data_dir), silver_demographics(spark, data_dir), silver_locations(spark, data_dir)
    )


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: the current version of every product with its category."""
    return gold.dim_products(silver_products(spark, data_dir), silver_categories(spark, data_dir))


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: silver sales lines with the product version valid on the order date."""
    products = transforms.product_attributes(_bronze(spark, data_dir, "crm_prd_info"))
    return gold.fact_sales(silver_sales(spark, data_dir), products, silver_customers(spark, data_dir))


def gold_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales amount, quantity, order lines and distinct customers per category."""
    return gold.sales_by_month(gold_fact_sales(spark, data_dir), _bronze(spark, data_dir, "erp_px_cat_g1v2"))


def gold_customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order month, orders, order lines and total sales."""
    return gold.customer_lifetime(gold_fact_sales(spark, data_dir))


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, category and product code: sales, quantity and share of the category."""
    return gold.product_performance(gold_fact_sales(spark, data_dir))


# ---------------------------------------------------------------------------- reports

#: First month that the bundled extract's demand is forecast for.
FORECAST_START = dt.date(2025, 1, 1)


def _sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.cleanse_sales(_bronze(spark, data_dir, "crm_sales_details"))


# -------------------------------------------------------------------------- discovery


def _as_text(table: str) -> list[Column]:
    """The values of a bronze table's columns as text."""
    return [F.col(name).cast("string") for name in BRONZE_SCHEMAS[table].fieldNames()]


def compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivery in ``feed_lines`` would change in the six bronze tables.

    One row per table and row whose number of copies changes; the delivery is read once.
    """
    delivered = route_lines(read_feed_lines(spark, data_dir)).where(F.col(TARGET).isin(*TABLE_ORDER))
    values = F.coalesce(*(F.when(F.col(TARGET) == table, F.array(*_as_text(table))) for table in TABLE_ORDER))
    held = [_bronze(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.array(*_as_text(t)).alias("row_values")) for t in TABLE_ORDER]
    changes = row_differences(reduce(DataFrame.union, held), delivered.select(F.col(TARGET).alias("table_name"), values.alias("row_values")))
    return changes.select("table_name", "change", "row_values", "copies")


def suggest_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys that one typing error apart would explain an ERP id without a customer."""
    customers = _bronze(spark, data_dir, "crm_cust_info").where("cst_id IS NOT NULL")
    keys = customers.select(match_key("cst_key", fold_case=True).alias("cst_key")).where("cst_key IS NOT NULL").distinct()
    cleaned = {"erp_cust_az12": transforms.clean_customer_id("cid"), "erp_loc_a101": transforms.clean_location_id("cid")}
    ids = [_bronze(spark, data_dir, t).select(F.lit(t).alias("table_name"), match_key(c, fold_case=True).alias("cid")) for t, c in cleaned.items()]
    orphans = find_orphans(ids[0].union(ids[1]).where("cid IS NOT NULL").distinct(), "cid", keys, "cst_key")
    pairs = one_edit_apart(orphans.select("cid"), keys)
    candidates = pairs.join(pairs.groupBy("cid").agg(F.count("*").alias("candidates")), "cid")
    return orphans.join(candidates, "cid", "left").select("table_name", "cid", "cst_key", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
