"""Bronze-to-silver transforms, one per table.

Each is a pure ``DataFrame -> DataFrame`` function of the bronze table and the run's clock:

* ``run_ts`` stamps ``dwh_create_date`` on every row;
* ``as_of`` is the instant after which a birthdate counts as "in the future".

Only customers and products shuffle: customers once, on the id they are grouped by;
products through a range partitioning that splits large keys.  The other four are single
map-only projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.functions import (
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    as_timestamp,
    category_id,
    date_from_key,
    decode,
    product_code,
    repaired_price,
    repaired_sales,
    standardize_country,
    strip_prefix,
    trim_spaces,
)
from layerhouse.operators.dedup import drop_null_keys, keep_latest
from layerhouse.operators.validity import with_next_start
from layerhouse.schemas import SILVER_SCHEMAS

Clock = str | dt.datetime | dt.date


def _stamp(df: DataFrame, run_ts: Clock, table: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``dwh_create_date`` and conform to the declared silver schema (plus ``carry``)."""
    out = df.withColumn("dwh_create_date", as_timestamp(run_ts))
    schema = SILVER_SCHEMAS[table]
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *carry)


def cleanse_customers(bronze: DataFrame) -> DataFrame:
    """Row-level customer rules: trimmed names, decoded marital status and gender."""
    return bronze.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode("cst_gender", GENDER_CODES).alias("cst_gender"),
        "cst_create_date",
    )


def silver_customers(bronze: DataFrame, run_ts: Clock) -> DataFrame:
    """One current row per customer id.

    Rows without an id are dropped before anything is shuffled (so NULL ids cannot pile up
    in one task); per id the row with the newest ``cst_create_date`` is kept, NULL dates
    counting as oldest.  Names are trimmed and codes decoded.
    """
    latest = keep_latest(drop_null_keys(bronze, "cst_id"), "cst_id", "cst_create_date")
    return _stamp(cleanse_customers(latest), run_ts, "crm_cust_info")


def customer_ids(bronze: DataFrame) -> DataFrame:
    """The values of ``silver_customers``' ``cst_id`` column: every non-NULL bronze id.

    Silver keeps exactly one row per non-NULL id, so this is the same set of ids (with
    repeats) without the deduplication shuffle; anti joins against it give the same rows.
    """
    return bronze.select("cst_id").where(F.col("cst_id").isNotNull())


def product_columns(bronze: DataFrame, end: str = "prd_end_dt", carry: tuple[str, ...] = ()) -> DataFrame:
    """Row-level product rules applied next to an already derived end column ``end``
    (a timestamp of the next version's start)."""
    return bronze.select(
        *carry,
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_code("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col(end).cast("date"), 1).alias("prd_end_dt"),
    )


def product_attributes(bronze: DataFrame) -> DataFrame:
    """Every column of ``silver_products`` except ``prd_end_dt`` and the stamp, row for row.

    These are per-row functions of the bronze row, so checks and profiles that need only
    them read them from here and skip the validity derivation and its shuffles.
    """
    return product_columns(bronze.withColumn("_no_end", F.lit(None).cast("timestamp_ntz")), "_no_end").drop(
        "prd_end_dt"
    )


def product_keys(bronze: DataFrame) -> DataFrame:
    """The ``cat_id`` and ``prd_key`` columns of ``silver_products``, row for row."""
    return product_attributes(bronze).select("cat_id", "prd_key")


def silver_products(bronze: DataFrame, run_ts: Clock, carry: tuple[str, ...] = ()) -> DataFrame:
    """Product versions with category id, product code, decoded line and validity end.

    The end of a version is the day before the next version of the same *raw* key starts
    (ordered by the full start datetime, NULL first; ``prd_id`` settles ties); the current
    version gets NULL.  Computed with ``with_next_start``, so a key with very many versions
    (NULL keys included) is spread over many tasks.  The source's own end date is ignored.  Costs default to 0.
    ``carry`` names input columns passed through unchanged after the silver columns.
    """
    with_next = with_next_start(bronze, "prd_key", "prd_start_dt", "_next_start", ("prd_id",))
    return _stamp(product_columns(with_next, "_next_start", carry), run_ts, "crm_prd_info", carry)


def cleanse_sales(bronze: DataFrame) -> DataFrame:
    """Date keys to dates; sales and price repaired together from the original values."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        date_from_key("sls_order_dt").alias("sls_order_dt"),
        date_from_key("sls_ship_dt").alias("sls_ship_dt"),
        date_from_key("sls_due_dt").alias("sls_due_dt"),
        repaired_sales(s, q, p).alias("sls_sales"),
        "sls_quantity",
        repaired_price(s, q, p).alias("sls_price"),
    )


def silver_sales(bronze: DataFrame, run_ts: Clock) -> DataFrame:
    """Every order line with dates instead of ``yyyyMMdd`` keys and repaired measures."""
    return _stamp(cleanse_sales(bronze), run_ts, "crm_sales_details")


def clean_customer_id(col: str) -> Column:
    """ERP customer id without its legacy ``NAS`` prefix (removed once, any letter case)."""
    return strip_prefix(col, "NAS")


def clean_location_id(col: str) -> Column:
    """Location customer id with every hyphen removed."""
    return F.replace(F.col(col), F.lit("-"), F.lit(""))


def cleanse_demographics(bronze: DataFrame, as_of: Clock) -> DataFrame:
    """Legacy ``NAS`` prefix removed, future birthdates nulled, gender standardised."""
    bdate = F.col("bdate")
    return bronze.select(
        clean_customer_id("cid").alias("cid"),
        F.when(bdate.cast("timestamp_ntz") <= as_timestamp(as_of), bdate).alias("bdate"),
        decode("gen", ERP_GENDER_CODES).alias("gen"),
    )


def silver_demographics(bronze: DataFrame, run_ts: Clock, as_of: Clock | None = None) -> DataFrame:
    """ERP demographics cleansed row by row; ``as_of`` defaults to ``run_ts``."""
    return _stamp(cleanse_demographics(bronze, as_of if as_of is not None else run_ts), run_ts, "erp_cust_az12")


def cleanse_locations(bronze: DataFrame) -> DataFrame:
    """Hyphens removed from customer ids; country codes mapped to names."""
    return bronze.select(
        clean_location_id("cid").alias("cid"),
        standardize_country("cntry").alias("cntry"),
    )


def silver_locations(bronze: DataFrame, run_ts: Clock) -> DataFrame:
    """ERP locations cleansed row by row."""
    return _stamp(cleanse_locations(bronze), run_ts, "erp_loc_a101")


def silver_categories(bronze: DataFrame, run_ts: Clock) -> DataFrame:
    """The category table copied unchanged, stamped with the load time."""
    return _stamp(bronze, run_ts, "erp_px_cat_g1v2")


SILVER_JOBS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(table: str, bronze: DataFrame, run_ts: Clock, as_of: Clock | None = None) -> DataFrame:
    """The silver transform of ``table``."""
    if table == "erp_cust_az12":
        return silver_demographics(bronze, run_ts, as_of)
    return SILVER_JOBS[table](bronze, run_ts)
