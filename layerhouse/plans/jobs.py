"""Warehouse jobs over one data folder, each run in a fresh warehouse.

Each function takes the session and the folder holding the given tables, runs the job
against a new warehouse under the session's work root (``spark.checkpoint.dir``), and
returns what it wrote, read back from the catalog, or a summary of the run.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from layerhouse.plans import column_profiles, extracts, loads, reports
from layerhouse.plans.audit import read_audit, read_failures
from layerhouse.plans.clock import as_of, run_ts
from layerhouse.plans.warehouse import OPS, Warehouse
from layerhouse.plans.silver import build_silver, product_attributes
from layerhouse.schemas import BRONZE, FEEDS_BY_TABLE, QUARANTINE_SCHEMA, SILVER, SILVER_SCHEMAS, TABLE_ORDER
from layerhouse.sources.feeds import (
    REJECTED,
    TARGET,
    accepted_rows,
    feed_data_lines,
    parse_feed,
    read_feed_lines,
    rejected_lines,
    route_lines,
)
from layerhouse.sources.tables import read_table, table_path

#: Rejected lines a feed may have before the bronze load fails it.
DEFAULT_MAX_ERRORS = 10


def _bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in TABLE_ORDER}


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both layers and their twelve empty tables; list every declared column.

    Bronze tables take the column names, order and types of the given tables (read from
    the Parquet footers, no data is scanned); silver layouts follow by the silver rules.
    """
    given = {}
    for table in TABLE_ORDER:
        schema = spark.read.parquet(table_path(data_dir, table)).schema
        given[table] = StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
    return loads.create_layer_tables(Warehouse.fresh(spark, "create_layer_tables"), given)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six bronze tables from the raw extract lines (10 rejects allowed per feed)."""
    wh = Warehouse.fresh(spark, "load_bronze")
    loads.create_layer_tables(wh)
    results = loads.load_bronze(wh, read_feed_lines(spark, data_dir), max_errors=DEFAULT_MAX_ERRORS)
    return loads.feed_results_frame(spark, results)


def load_new_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all extract files to empty bronze tables; the ledger of loaded files."""
    wh = Warehouse.fresh(spark, "load_new_extracts")
    wh.create_layers()
    extracts.load_new_extracts(wh, read_feed_lines(spark, data_dir))
    return extracts.read_ledger(wh)


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the given bronze tables; rows written per table."""
    wh = Warehouse.fresh(spark, "load_silver")
    loads.create_layer_tables(wh)
    counts = loads.load_silver(wh, run_ts(spark), as_of(spark), _bronze(spark, data_dir))
    return loads.counts_frame(spark, counts)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh from raw extract lines (no reject limit): rows written per table."""
    wh = Warehouse.fresh(spark, "refresh_warehouse")
    written = loads.refresh_warehouse(wh, read_feed_lines(spark, data_dir), run_ts(spark), as_of(spark))
    return spark.createDataFrame(written, "layer STRING, table_name STRING, row_count BIGINT")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rows of one full refresh: one per table load and one per layer."""
    wh = Warehouse.fresh(spark, "load_audit")
    run_id = loads.new_run_id()
    loads.refresh_warehouse(wh, read_feed_lines(spark, data_dir), run_ts(spark), as_of(spark), run_id=run_id)
    return read_audit(wh, run_id)


def load_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stopped a refresh that allows no rejected line: the failed table loads and errors."""
    wh = Warehouse.fresh(spark, "load_failure_report")
    run_id = loads.new_run_id()
    lines = read_feed_lines(spark, data_dir)
    try:
        loads.refresh_warehouse(wh, lines, run_ts(spark), as_of(spark), max_errors=0, run_id=run_id)
    except loads.LoadError as failure:
        print(f"refresh {run_id} stopped: {failure}", file=sys.stderr)
    return read_failures(wh, run_id)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of the given bronze tables beside those of the silver tables published from them."""
    wh = Warehouse.fresh(spark, "reconcile_layers")
    wh.create_layers()
    bronze = _bronze(spark, data_dir)
    loads.load_silver(wh, run_ts(spark), as_of(spark), bronze)
    return reports.reconcile_layers(bronze, {t: wh.read(SILVER, t) for t in TABLE_ORDER})


def quarantine_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line the typed load rejects, written to the quarantine table."""
    wh = Warehouse.fresh(spark, "quarantine_csv_rejects")
    wh.create_layers()
    run_id = loads.new_run_id()
    rejects = route_lines(read_feed_lines(spark, data_dir)).where(F.col(TARGET) == REJECTED)
    wh.append(OPS, loads.QUARANTINE_TABLE, rejects.withColumn("run_id", F.lit(run_id)), QUARANTINE_SCHEMA)
    return (
        wh.read(OPS, loads.QUARANTINE_TABLE)
        .where(F.col("run_id") == run_id)
        .select("file_name", "line_no", "line", "reason")
    )


def _publish_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Cleanse one given table, replace its silver table with the result and read that."""
    wh = Warehouse.fresh(spark, f"silver_{table}")
    wh.create_layers()
    rows = build_silver(table, read_table(spark, data_dir, table), run_ts(spark), as_of(spark))
    wh.publish(SILVER, table, rows, SILVER_SCHEMAS[table])
    return wh.read(SILVER, table)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one current, cleansed row per CRM customer id."""
    return _publish_silver(spark, data_dir, "crm_cust_info")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CRM product versions with category id, product code and validity end."""
    return _publish_silver(spark, data_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CRM order lines with real dates and repaired sales and price."""
    return _publish_silver(spark, data_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleansed ERP demographics."""
    return _publish_silver(spark, data_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ERP locations with hyphen-free ids and country names."""
    return _publish_silver(spark, data_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ERP categories, stamped."""
    return _publish_silver(spark, data_dir, "erp_px_cat_g1v2")


def _ingest(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load one feed into its bronze table, its rejected lines into the quarantine."""
    wh = Warehouse.fresh(spark, f"ingest_{table}")
    wh.create_layers()
    feed = FEEDS_BY_TABLE[table]
    parsed = parse_feed(feed_data_lines(read_feed_lines(spark, data_dir), feed), feed)
    wh.publish(BRONZE, table, accepted_rows(parsed, feed), feed.schema)
    rejects = rejected_lines(parsed).withColumn("run_id", F.lit(loads.new_run_id()))
    wh.append(OPS, loads.QUARANTINE_TABLE, rejects, QUARANTINE_SCHEMA)
    return wh.read(BRONZE, table)


def ingest_cust_info_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM customer extract files."""
    return _ingest(spark, data_dir, "crm_cust_info")


def ingest_prd_info_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM product extract files."""
    return _ingest(spark, data_dir, "crm_prd_info")


def ingest_sales_details_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM sales extract files."""
    return _ingest(spark, data_dir, "crm_sales_details")


def ingest_cust_az12_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP demographics extract files."""
    return _ingest(spark, data_dir, "erp_cust_az12")


def ingest_loc_a101_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP location extract files."""
    return _ingest(spark, data_dir, "erp_loc_a101")


def ingest_px_cat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP category extract files."""
    return _ingest(spark, data_dir, "erp_px_cat_g1v2")


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every pre-cleansing check on the given tables, written as a table."""
    wh = Warehouse.fresh(spark, "bronze_quality_report")
    wh.create_layers()
    return loads.write_bronze_report(wh, _bronze(spark, data_dir), as_of(spark), run_ts(spark))


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the post-cleansing checks on the silver form of the given tables."""
    wh = Warehouse.fresh(spark, "silver_quality_report")
    wh.create_layers()
    bronze = _bronze(spark, data_dir)
    silver = {t: build_silver(t, bronze[t], run_ts(spark), as_of(spark)) for t in TABLE_ORDER}
    # The report reads only product ids, which silver copies row for row.
    silver["crm_prd_info"] = product_attributes(bronze["crm_prd_info"])
    return loads.write_silver_report(wh, silver, as_of(spark))


def update_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the given bronze tables as one load; the profile of every column."""
    wh = Warehouse.fresh(spark, "update_column_profiles")
    wh.create_layers()
    column_profiles.add_load(wh, 0, _bronze(spark, data_dir))
    return column_profiles.read_profile(wh)
