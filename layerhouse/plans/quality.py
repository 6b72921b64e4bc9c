"""The named quality checks of both layers and the two quality reports.

Row-level rules are defined once, as predicates, and used both to list offending rows and
to count them, so a report's count always equals the row count of its check.  The reports
fuse the checks of each table into as few scans as possible: one grouped aggregate per
table for key and row-level checks, and anti joins for the referential checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import (
    as_timestamp,
    date_key_malformed,
    repaired_price,
    repaired_sales,
    sales_inconsistent,
    standardize_country,
)
from layerhouse.operators.checks import find_orphans, key_duplicates, untrimmed
from layerhouse.plans.silver import clean_customer_id, clean_location_id

Clock = str | dt.datetime | dt.date

#: Birthdates before this day are implausible.
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)

SALES_COLUMNS = [
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]
MEASURES = ("sls_sales", "sls_quantity", "sls_price")


# ---------------------------------------------------------------------------- predicates


def negative_cost(cost: Column) -> Column:
    return (cost < 0) | cost.isNull()


def ordered_late(later: tuple[str, ...] = ("sls_ship_dt", "sls_due_dt")) -> Column:
    """Ordered after any of the ``later`` date keys (shipping and due date by default),
    comparing the raw integers; a comparison with NULL is not a violation."""
    order = F.col("sls_order_dt")
    cond = None
    for c in later:
        cond = (order > F.col(c)) if cond is None else cond | (order > F.col(c))
    return F.coalesce(cond, F.lit(False))


def inconsistent_sales() -> Column:
    return sales_inconsistent(*MEASURES)


def implausible_birthdate(as_of: Clock) -> Column:
    bdate = F.col("bdate")
    return (bdate < F.lit(OLDEST_BIRTHDATE)) | (bdate.cast("timestamp_ntz") > as_timestamp(as_of))


def future_birthdate(as_of: Clock) -> Column:
    return F.col("bdate").cast("timestamp_ntz") > as_timestamp(as_of)


# ----------------------------------------------------------------------- bronze checks


def customer_key_duplicates(customers: DataFrame) -> DataFrame:
    return key_duplicates(customers, "cst_id")


def product_key_duplicates(products: DataFrame) -> DataFrame:
    return key_duplicates(products, "prd_id")


def firstname_whitespace(customers: DataFrame, sides: str = "both") -> DataFrame:
    return customers.where(untrimmed("cst_firstname", sides)).select("cst_firstname")


def product_name_whitespace(products: DataFrame, sides: str = "both") -> DataFrame:
    return products.where(untrimmed("prd_nm", sides)).select("prd_nm")


def negative_costs(products: DataFrame) -> DataFrame:
    return products.where(negative_cost(F.col("prd_cost"))).select("prd_cost")


def order_date_keys(sales: DataFrame) -> DataFrame:
    """Malformed order-date keys, 0 shown as NULL."""
    return sales.where(date_key_malformed("sls_order_dt")).select(
        F.nullif(F.col("sls_order_dt"), F.lit(0)).alias("sls_order_dt")
    )


def order_date_sequence(sales: DataFrame, later: tuple[str, ...] = ("sls_ship_dt", "sls_due_dt")) -> DataFrame:
    """Sales lines ordered after one of the ``later`` dates, all columns."""
    return sales.where(ordered_late(later)).select(*SALES_COLUMNS)


def sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct failing sales lines, all columns."""
    return sales.where(inconsistent_sales()).select(*SALES_COLUMNS).distinct()


def birthdate_range(demographics: DataFrame, as_of: Clock) -> DataFrame:
    return demographics.where(implausible_birthdate(as_of)).select("bdate")


def location_orphans(locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Location ids (hyphens removed) matching no silver customer key."""
    child = locations.select(clean_location_id("cid").alias("cid"))
    return find_orphans(child, "cid", silver_customers, "cst_key")


def demographics_orphans(demographics: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Demographic ids (prefix removed) matching no silver customer key."""
    child = demographics.select(clean_customer_id("cid").alias("cid"))
    return find_orphans(child, "cid", silver_customers, "cst_key")


def unused_categories(categories: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Category ids that no silver product uses (``silver_products`` needs only ``cat_id``)."""
    return find_orphans(categories.select("id"), "id", silver_products, "cat_id")


def sales_customer_orphans(sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Sales lines whose customer id matches no silver customer (only ``cst_id`` is read;
    see ``silver.customer_ids``)."""
    child = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    keys = silver_customers.select("cst_id").where(F.col("cst_id").isNotNull())
    probe = child.where(F.col("sls_cust_id").isNotNull())
    return probe.join(keys, probe["sls_cust_id"] == keys["cst_id"], "left_anti")


def sales_product_orphans(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Sales lines whose product key matches no silver product code (only ``prd_key`` is read)."""
    return find_orphans(sales.select("sls_ord_num", "sls_prd_key"), "sls_prd_key", silver_products, "prd_key")


def product_validity(silver_products: DataFrame) -> DataFrame:
    """Silver product versions whose validity ends before it starts."""
    return silver_products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


# ----------------------------------------------------------------------- silver checks


def silver_sales_consistency(silver_sales: DataFrame) -> DataFrame:
    """Distinct (sales, price, quantity) triples still failing after repair."""
    return silver_sales.where(inconsistent_sales()).select("sls_sales", "sls_price", "sls_quantity").distinct()


def silver_future_birthdates(silver_demographics: DataFrame, as_of: Clock) -> DataFrame:
    return silver_demographics.where(future_birthdate(as_of))


# ----------------------------------------------------------------------------- reports


def _report_rows(agg: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into report rows; ``checks`` = (check, table, column)."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(check).alias("check_name"),
                    F.lit(table).alias("table_name"),
                    F.coalesce(F.col(col), F.lit(0)).cast("long").alias("violations"),
                )
                for check, table, col in checks
            ]
        )
    )
    return agg.select(stacked.alias("r")).select("r.*").withColumn("passed", F.col("violations") == 0)


def _keyed_counts(df: DataFrame, key: str, flag: Column, flag_name: str) -> DataFrame:
    """One pass: number of duplicated-or-NULL keys and number of rows where ``flag`` holds."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(flag).alias("_f"))
    return per_key.agg(
        F.count_if((F.col("_n") > 1) | F.col(key).isNull()).alias("key_duplicates"),
        F.sum("_f").alias(flag_name),
    )


def bronze_quality_report(
    bronze: dict[str, DataFrame],
    silver_customers: DataFrame,
    silver_products: DataFrame,
    as_of: Clock,
) -> DataFrame:
    """Violation counts of every pre-cleansing check, one row per check.

    ``silver_products`` needs only the ``cat_id`` column (see ``silver.product_keys``).
    """
    customers = _keyed_counts(bronze["crm_cust_info"], "cst_id", untrimmed("cst_firstname"), "firstname_whitespace")
    products = (
        bronze["crm_prd_info"]
        .groupBy("prd_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(untrimmed("prd_nm")).alias("_w"),
            F.count_if(negative_cost(F.col("prd_cost"))).alias("_c"),
        )
        .agg(
            F.count_if((F.col("_n") > 1) | F.col("prd_id").isNull()).alias("key_duplicates"),
            F.sum("_w").alias("product_name_whitespace"),
            F.sum("_c").alias("negative_costs"),
        )
    )
    # Only flagged sales lines are shuffled; each distinct line carries its multiplicity.
    keys_bad = F.coalesce(date_key_malformed("sls_order_dt"), F.lit(False))
    sales = (
        bronze["crm_sales_details"]
        .select(*SALES_COLUMNS)
        .where(inconsistent_sales() | keys_bad | ordered_late())
        .groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.sum(F.when(keys_bad, F.col("_n"))).alias("order_date_keys"),
            F.sum(F.when(ordered_late(), F.col("_n"))).alias("order_date_sequence"),
            F.count_if(inconsistent_sales()).alias("sales_consistency"),
        )
    )
    demographics = bronze["erp_cust_az12"].agg(
        F.count_if(implausible_birthdate(as_of)).alias("birthdate_range")
    )
    loc = location_orphans(bronze["erp_loc_a101"], silver_customers).agg(F.count(F.lit(1)).alias("n"))
    cats = unused_categories(bronze["erp_px_cat_g1v2"], silver_products).agg(F.count(F.lit(1)).alias("n"))

    parts = [
        _report_rows(
            customers,
            [
                ("customer_key_duplicates", "crm_cust_info", "key_duplicates"),
                ("firstname_whitespace", "crm_cust_info", "firstname_whitespace"),
            ],
        ),
        _report_rows(
            products,
            [
                ("product_key_duplicates", "crm_prd_info", "key_duplicates"),
                ("product_name_whitespace", "crm_prd_info", "product_name_whitespace"),
                ("negative_costs", "crm_prd_info", "negative_costs"),
            ],
        ),
        _report_rows(
            sales,
            [
                ("order_date_keys", "crm_sales_details", "order_date_keys"),
                ("order_date_sequence", "crm_sales_details", "order_date_sequence"),
                ("sales_consistency", "crm_sales_details", "sales_consistency"),
            ],
        ),
        _report_rows(demographics, [("birthdate_range", "erp_cust_az12", "birthdate_range")]),
        _report_rows(loc, [("location_orphans", "erp_loc_a101", "n")]),
        _report_rows(cats, [("unused_categories", "erp_px_cat_g1v2", "n")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_quality_report(silver: dict[str, DataFrame], as_of: Clock) -> DataFrame:
    """Violation counts of the post-cleansing checks, one row per check.

    Of the products only ``prd_id`` is read (see ``silver.product_attributes``).
    """
    customers = _keyed_counts(silver["crm_cust_info"], "cst_id", untrimmed("cst_firstname"), "firstname_whitespace")
    products = key_duplicates(silver["crm_prd_info"], "prd_id").agg(F.count(F.lit(1)).alias("n"))
    sales = silver_sales_consistency(silver["crm_sales_details"]).agg(F.count(F.lit(1)).alias("n"))
    births = silver["erp_cust_az12"].agg(F.count_if(future_birthdate(as_of)).alias("n"))
    parts = [
        _report_rows(
            customers,
            [
                ("customer_key_duplicates", "crm_cust_info", "key_duplicates"),
                ("firstname_whitespace", "crm_cust_info", "firstname_whitespace"),
            ],
        ),
        _report_rows(products, [("product_key_duplicates", "crm_prd_info", "n")]),
        _report_rows(sales, [("sales_consistency", "crm_sales_details", "n")]),
        _report_rows(births, [("future_birthdates", "erp_cust_az12", "n")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------- previews


def preview_sales_repair(sales: DataFrame) -> DataFrame:
    """Distinct before-and-after sales and price of the failing bronze lines."""
    s, q, p = (F.col(c) for c in MEASURES)
    return (
        sales.where(inconsistent_sales())
        .select(
            s.alias("sls_sales_raw"),
            p.alias("sls_price_raw"),
            repaired_sales(s, q, p).alias("sls_sales_clean"),
            repaired_price(s, q, p).alias("sls_price_clean"),
            q.alias("sls_quantity"),
        )
        .distinct()
    )


def preview_customer_key_cleanup(demographics: DataFrame) -> DataFrame:
    """Each demographic row's id before and after prefix removal, with birthdate and gender."""
    return demographics.select(
        F.col("cid").alias("cid_raw"), clean_customer_id("cid").alias("cid_clean"), "bdate", "gen"
    )


def preview_country_mapping(locations: DataFrame) -> DataFrame:
    """Distinct cleaned location ids with their raw and mapped countries."""
    return locations.select(
        clean_location_id("cid").alias("cid_clean"),
        F.col("cntry").alias("cntry_raw"),
        standardize_country("cntry").alias("cntry_clean"),
    ).distinct()
