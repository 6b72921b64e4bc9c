"""Reports whose results depend on a run or on the future: forecast, reconciliation, failures, daily totals."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import jobs, queries
from layerhouse.plans.reference_sql import reference_sql
from layerhouse.plans.silver import build_silver
from layerhouse.plans.warehouse import Warehouse
from layerhouse.schemas import GOLD, TABLE_ORDER
from layerhouse.sources.tables import read_table
from layerhouse.streaming import jobs as streams
from tests.helpers import duck, duck_rows, rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_a_failed_refresh_says_why(spark, folder):
    failed = jobs.load_failure_report(spark, folder).collect()
    rejected = {r.file_name.rsplit("/", 1)[-1] for r in jobs.quarantine_csv_rejects(spark, folder).collect()}
    assert len(failed) == 1 and "cust_info.csv" in rejected
    assert (failed[0].layer, failed[0].table_name) == ("bronze", "crm_cust_info")
    assert all(failed[0][c].strip() for c in ("error_message", "error_number", "error_state"))


def test_daily_totals_equal_those_of_silver_sales(spark, folder):
    expected = duck_rows(
        duck(folder),
        f"""SELECT sls_order_dt, count(*), coalesce(sum(sls_quantity), 0), coalesce(sum(sls_sales), 0)
            FROM ({reference_sql("silver_sales")}) GROUP BY sls_order_dt""",
    )
    assert spark_rows(streams.stream_daily_sales(spark, folder)) == expected


def test_late_lines_correct_their_day_once(spark, scratch_dir):
    wh = Warehouse.fresh(spark, "daily")
    wh.create_layers()
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"

    def deliver(*keys):
        lines = spark.createDataFrame([("o", "p", 1, k, k, k, 10, 2, 5) for k in keys], columns)
        lines.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")

    def run():
        source = spark.readStream.schema(columns).parquet(f"{scratch_dir}/in")
        streams.daily_sales_stream(source, wh, f"{scratch_dir}/progress").awaitTermination()
        return rows(wh.read(GOLD, "daily_sales").select(F.col("order_date").cast("string"), "order_lines", "sales").collect())

    deliver(20250102, 20250103, 0)
    assert run() == rows([("2025-01-02", 1, 10), ("2025-01-03", 1, 10), (None, 1, 10)])
    deliver(20250102)
    expected = rows([("2025-01-02", 2, 20), ("2025-01-03", 1, 10), (None, 1, 10)])
    assert run() == expected
    for name in ("1", ".1.crc"):  # as if stopped after publishing: the second batch runs again
        os.remove(f"{scratch_dir}/progress/commits/{name}")
    assert run() == expected
