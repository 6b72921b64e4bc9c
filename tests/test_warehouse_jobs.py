"""Layer tables, bronze and silver loads, audit, quarantine, reports and the full refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import jobs, loads, queries
from layerhouse.plans.audit import read_audit
from layerhouse.plans.warehouse import Warehouse
from layerhouse.schemas import BRONZE, SILVER, TABLE_ORDER
from layerhouse.sources.feeds import read_feed_lines
from layerhouse.sources.tables import read_table

RUN_TS = "2026-01-01 00:00:00"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _bronze(spark, folder):
    return {t: read_table(spark, folder, t) for t in TABLE_ORDER}


def test_create_layer_tables_lists_declared_columns(spark, small):
    listing = {
        (r.layer, r.table_name, r.position): (r.column_name, r.data_type)
        for r in jobs.create_layer_tables(spark, small).collect()
    }
    assert len(listing) == 71
    assert listing[(SILVER, "crm_prd_info", 2)] == ("cat_id", "STRING")
    assert listing[(SILVER, "crm_prd_info", 7)] == ("prd_start_dt", "DATE")
    assert listing[(BRONZE, "crm_prd_info", 6)] == ("prd_start_dt", "TIMESTAMP_NTZ")
    assert listing[(SILVER, "crm_sales_details", 10)] == ("dwh_create_date", "TIMESTAMP_NTZ")
    assert listing[(BRONZE, "crm_cust_info", 1)] == ("cst_id", "BIGINT")


def test_declared_bronze_schemas_match_the_given_tables(spark, small):
    from layerhouse.schemas import BRONZE_SCHEMAS

    for table in TABLE_ORDER:
        given = spark.read.parquet(os.path.join(small, f"{table}.parquet")).schema
        assert [(f.name, f.dataType) for f in given.fields] == [
            (f.name, f.dataType) for f in BRONZE_SCHEMAS[table].fields
        ]


def test_bronze_load_stops_at_the_first_failing_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    wh = Warehouse.fresh(spark, "test-bronze")
    loads.create_layer_tables(wh)
    lines = read_feed_lines(spark, folder)
    results = {r.target_table: r for r in loads.load_bronze(wh, lines, max_errors=10)}
    statuses = [results[t].status for t in TABLE_ORDER]
    first_failed = statuses.index("failed")
    assert all(s == "loaded" for s in statuses[:first_failed])
    assert all(s == "skipped" for s in statuses[first_failed + 1 :])
    failed = results[TABLE_ORDER[first_failed]]
    assert failed.rows_rejected > 10 and failed.rows_loaded == 0
    assert wh.read(BRONZE, TABLE_ORDER[first_failed]).count() == 0
    loaded = results[TABLE_ORDER[0]]
    assert wh.read(BRONZE, TABLE_ORDER[0]).count() == loaded.rows_loaded
    assert loaded.lines_read == loaded.rows_loaded + loaded.rows_rejected


def test_bronze_load_without_limit_equals_ingest_and_reruns_add_nothing(spark, small):
    wh = Warehouse.fresh(spark, "test-bronze-all")
    loads.create_layer_tables(wh)
    lines = read_feed_lines(spark, small)
    first = loads.load_bronze(wh, lines, max_errors=None)
    second = loads.load_bronze(wh, lines, max_errors=None)
    assert [r.row() for r in first] == [r.row() for r in second]
    ingest = {
        "crm_cust_info": queries.ingest_cust_info_csv,
        "crm_prd_info": queries.ingest_prd_info_csv,
        "crm_sales_details": queries.ingest_sales_details_csv,
        "erp_cust_az12": queries.ingest_cust_az12_csv,
        "erp_loc_a101": queries.ingest_loc_a101_csv,
        "erp_px_cat_g1v2": queries.ingest_px_cat_csv,
    }
    for table, job in ingest.items():
        table_rows = wh.read(BRONZE, table)
        expected = job(spark, small)
        assert table_rows.exceptAll(expected).count() == 0 and expected.exceptAll(table_rows).count() == 0
    quarantined = wh.read("ops", "quarantine").select("file_name", "line_no", "line", "reason")
    rejected = queries.rejected_feed_lines(spark, small)
    assert quarantined.distinct().exceptAll(rejected).count() == 0
    assert quarantined.count() == 2 * rejected.count()  # appended once per load


def test_silver_load_equals_the_silver_jobs(spark, small):
    wh = Warehouse.fresh(spark, "test-silver")
    loads.create_layer_tables(wh)
    counts = loads.load_silver(wh, RUN_TS, RUN_TS, _bronze(spark, small))
    jobs_by_table = {
        "crm_cust_info": queries.silver_customers,
        "crm_prd_info": queries.silver_products,
        "crm_sales_details": queries.silver_sales,
        "erp_cust_az12": queries.silver_demographics,
        "erp_loc_a101": queries.silver_locations,
        "erp_px_cat_g1v2": queries.silver_categories,
    }
    for table, job in jobs_by_table.items():
        stored = wh.read(SILVER, table)
        expected = job(spark, small)
        assert stored.count() == counts[table] == expected.count()
        assert stored.exceptAll(expected).count() == 0
        assert stored.where(F.col("dwh_create_date") != F.lit(RUN_TS).cast("timestamp_ntz")).count() == 0


def test_failed_silver_load_keeps_previous_tables_and_is_audited(spark, small):
    wh = Warehouse.fresh(spark, "test-silver-fail")
    loads.create_layer_tables(wh)
    bronze = _bronze(spark, small)
    before = loads.load_silver(wh, RUN_TS, RUN_TS, bronze)
    broken = dict(bronze)
    # A made-up failure: the products input raises while it is written.
    broken["crm_prd_info"] = bronze["crm_prd_info"].withColumn("prd_nm", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(loads.LoadError):
        loads.load_silver(wh, RUN_TS, RUN_TS, broken, run_id="failing-run")
    for table in TABLE_ORDER:
        assert wh.read(SILVER, table).count() == before[table]
    audit = {(r.layer, r.table_name): r for r in read_audit(wh, "failing-run").collect()}
    assert audit[(SILVER, "crm_cust_info")].status == "succeeded"
    assert audit[(SILVER, "crm_prd_info")].status == "failed"
    assert audit[(SILVER, None)].status == "failed"
    assert "boom" in audit[(SILVER, "crm_prd_info")].error_message
    assert (SILVER, "crm_sales_details") not in audit
    after = loads.load_silver(wh, RUN_TS, RUN_TS, bronze)
    assert after == before


def test_refresh_writes_everything_and_audits_each_load(spark, small):
    wh = Warehouse.fresh(spark, "test-refresh")
    lines = read_feed_lines(spark, small)
    first = loads.refresh_warehouse(wh, lines, RUN_TS, run_id="r1")
    second = loads.refresh_warehouse(wh, lines, RUN_TS, run_id="r2")
    assert first == second
    assert len(first) == 12
    audit = read_audit(wh).collect()
    assert len(audit) == 28
    r1 = [r for r in audit if r.run_id == "r1"]
    assert all(r.status == "succeeded" and r.error_message is None and r.duration_seconds >= 0 for r in r1)
    layer_rows = {r.layer: r.rows_written for r in r1 if r.table_name is None}
    assert layer_rows[BRONZE] == sum(n for layer, _, n in first if layer == BRONZE)
    assert layer_rows[SILVER] == sum(n for layer, _, n in first if layer == SILVER)
    report = wh.read("ops", "bronze_quality_report")
    assert report.count() == 11
    assert wh.read("ops", "silver_quality_report").count() == 5


def test_reports_count_what_the_checks_list(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bronze_report = {r.check_name: r for r in jobs.bronze_quality_report(spark, folder).collect()}
    checks = {
        "customer_key_duplicates": queries.check_customer_key_duplicates,
        "product_key_duplicates": queries.check_product_key_duplicates,
        "firstname_whitespace": queries.check_firstname_whitespace,
        "product_name_whitespace": queries.check_product_name_whitespace,
        "negative_costs": queries.check_negative_costs,
        "order_date_keys": queries.check_order_date_keys,
        "order_date_sequence": queries.check_order_date_sequence,
        "sales_consistency": queries.check_sales_consistency,
        "birthdate_range": queries.check_birthdate_range,
        "location_orphans": queries.check_location_orphans,
        "unused_categories": queries.check_unused_categories,
    }
    assert set(bronze_report) == set(checks)
    for name, job in checks.items():
        n = job(spark, folder).count()
        assert bronze_report[name].violations == n, name
        assert bronze_report[name].passed == (n == 0)
    silver_report = {r.check_name: r.violations for r in jobs.silver_quality_report(spark, folder).collect()}
    assert silver_report == {
        "customer_key_duplicates": queries.check_silver_customer_keys(spark, folder).count(),
        "product_key_duplicates": queries.check_silver_product_keys(spark, folder).count(),
        "firstname_whitespace": queries.check_silver_firstname_whitespace(spark, folder).count(),
        "sales_consistency": queries.check_silver_sales_consistency(spark, folder).count(),
        "future_birthdates": queries.check_silver_future_birthdates(spark, folder).count(),
    }


def test_gold_load_publishes_the_gold_tables(spark, small):
    wh = Warehouse.fresh(spark, "test-gold")
    loads.create_layer_tables(wh)
    loads.load_silver(wh, RUN_TS, RUN_TS, _bronze(spark, small))
    counts = loads.load_gold(wh, run_id="gold-run")
    assert set(counts) == set(loads.GOLD_TABLES)
    fact = wh.read("gold", "fact_sales")
    expected = queries.gold_fact_sales(spark, small)
    assert fact.count() == counts["fact_sales"] == expected.count()
    assert fact.exceptAll(expected).count() == 0
    by_month = wh.read("gold", "sales_by_month")
    assert by_month.exceptAll(queries.gold_sales_by_month(spark, small)).count() == 0
    audit = read_audit(wh, "gold-run").collect()
    assert len(audit) == len(loads.GOLD_TABLES) + 1 and all(r.status == "succeeded" for r in audit)
