"""Streams end with the batch results across stops, restarts and replayed batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import queries
from layerhouse.plans.warehouse import Warehouse
from layerhouse.schemas import BRONZE_SCHEMAS, SILVER, SILVER_SCHEMAS
from layerhouse.sources.tables import read_table, stream_table
from layerhouse.streaming import jobs as streams


def _drop_files(spark, source_folder, table, target_folder, parts):
    """Write a table into ``target_folder`` as ``parts`` separate file drops."""
    df = read_table(spark, source_folder, table).withColumn("_part", F.pmod(F.xxhash64(*BRONZE_SCHEMAS[table].fieldNames()), F.lit(parts)))
    path = os.path.join(target_folder, f"{table}.parquet")
    drops = []
    for p in range(parts):
        drops.append(df.where(F.col("_part") == p).drop("_part"))
    return path, drops


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same(left, right):
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def _run(start, drops, path, checkpoint):
    """Land the drops two at a time, restarting the stream after each landing."""
    for i, drop in enumerate(drops):
        drop.write.mode("append").parquet(path)
        if i % 2 == 1 or i == len(drops) - 1:
            start(checkpoint).awaitTermination()


def test_silver_sales_stream_survives_restarts_and_replays(spark, odd, scratch_dir):
    path, drops = _drop_files(spark, odd, "crm_sales_details", scratch_dir, 4)
    wh = Warehouse.fresh(spark, "test")
    wh.create_layers()
    checkpoint = os.path.join(scratch_dir, "ck")

    def start(ck):
        source = stream_table(spark, scratch_dir, "crm_sales_details", max_files_per_trigger=1)
        return streams.silver_sales_stream(source, wh, ck)

    _run(start, drops, path, checkpoint)
    _forget_last_commit(checkpoint)
    start(checkpoint).awaitTermination()
    got = wh.read(SILVER, "crm_sales_details").drop("dwh_create_date", "batch_id")
    _same(got, queries.silver_sales(spark, odd).drop("dwh_create_date"))


def test_latest_customers_stream_upserts_by_id(spark, odd, scratch_dir):
    path, drops = _drop_files(spark, odd, "crm_cust_info", scratch_dir, 5)
    wh = Warehouse.fresh(spark, "test")
    wh.create_layers()
    checkpoint = os.path.join(scratch_dir, "ck")

    def start(ck):
        source = stream_table(spark, scratch_dir, "crm_cust_info", max_files_per_trigger=1)
        return streams.latest_customers_stream(source, wh, ck, buckets=8)

    _run(start, drops, path, checkpoint)
    _forget_last_commit(checkpoint)
    start(checkpoint).awaitTermination()
    got = wh.read(SILVER, "crm_cust_info").select(*SILVER_SCHEMAS["crm_cust_info"].fieldNames())
    expected = queries.silver_customers(spark, odd)
    assert got.count() == expected.count() == got.select("cst_id").distinct().count()
    # The newest date per id must agree; among tied rows any one may win.
    _same(got.select("cst_id", "cst_create_date"), expected.select("cst_id", "cst_create_date"))


def test_product_versions_stream_recomputes_validity(spark, odd, scratch_dir):
    path, drops = _drop_files(spark, odd, "crm_prd_info", scratch_dir, 4)
    wh = Warehouse.fresh(spark, "test")
    wh.create_layers()
    checkpoint = os.path.join(scratch_dir, "ck")

    def start(ck):
        source = stream_table(spark, scratch_dir, "crm_prd_info", max_files_per_trigger=1)
        return streams.product_versions_stream(source, wh, ck, buckets=4)

    _run(start, drops, path, checkpoint)
    _forget_last_commit(checkpoint)
    start(checkpoint).awaitTermination()
    got = wh.read(SILVER, "crm_prd_info").select(*SILVER_SCHEMAS["crm_prd_info"].fieldNames()).drop("dwh_create_date")
    _same(got, queries.silver_products(spark, odd).drop("dwh_create_date"))


def test_sales_lines_stream_quarantines_and_survives_replays(spark, data_root, scratch_dir):
    small = os.path.join(data_root, "sf0.01")
    lines = read_table(spark, small, "feed_lines", schema=streams.FEED_LINES_SCHEMA)
    path = os.path.join(scratch_dir, "feed_lines.parquet")
    drops = [lines.where(F.pmod(F.col("line_no"), F.lit(3)) == p) for p in range(3)]
    wh = Warehouse.fresh(spark, "test")
    wh.create_layers()
    checkpoint = os.path.join(scratch_dir, "ck")

    def start(ck):
        source = stream_table(spark, scratch_dir, "feed_lines", schema=streams.FEED_LINES_SCHEMA, max_files_per_trigger=1)
        return streams.sales_lines_stream(source, wh, ck)

    _run(start, drops, path, checkpoint)
    _forget_last_commit(checkpoint)
    start(checkpoint).awaitTermination()
    got = wh.read("bronze", "crm_sales_details").select(*BRONZE_SCHEMAS["crm_sales_details"].fieldNames())
    _same(got, queries.ingest_sales_details_csv(spark, small))
    rejected = wh.read("ops", streams.STREAM_QUARANTINE).drop("batch_id")
    expected_rejects = queries.rejected_feed_lines(spark, small).where(F.col("file_name").endswith("sales_details.csv"))
    _same(rejected, expected_rejects)


def test_sessions_join_when_late_lines_close_their_gap(spark, odd, scratch_dir):
    """Lines arrive in any order and over several runs, and the last batch is replayed."""
    path, drops = _drop_files(spark, odd, "crm_sales_details", scratch_dir, 3)
    wh = Warehouse.fresh(spark, "test")
    wh.create_layers()
    checkpoint = os.path.join(scratch_dir, "ck")

    def start(ck):
        source = stream_table(spark, scratch_dir, "crm_sales_details", max_files_per_trigger=1)
        return streams.buying_sessions_stream(source, wh, ck, buckets=4)

    _run(start, drops, path, checkpoint)
    _forget_last_commit(checkpoint)
    start(checkpoint).awaitTermination()
    _same(wh.read("gold", streams.SESSIONS).drop("key_bucket"), streams.stream_buying_sessions(spark, odd))


@pytest.mark.parametrize(
    "table, stream, layer, key",
    [
        ("crm_sales_details", "silver_sales_stream", SILVER, "sls_ord_num"),
        ("crm_cust_info", "latest_customers_stream", SILVER, "cst_id"),
        ("crm_prd_info", "product_versions_stream", SILVER, "prd_id"),
    ],
)
def test_streams_add_to_what_was_loaded(spark, data_root, scratch_dir, table, stream, layer, key):
    """A loaded table keeps its rows, also when a second stream starts with a new checkpoint."""
    wh = Warehouse.fresh(spark, "loaded")
    wh.create_layers()
    given = read_table(spark, os.path.join(data_root, "sf0.001"), table)
    wh.publish("bronze", table, given, BRONZE_SCHEMAS[table])
    loaded = getattr(queries, {"crm_sales_details": "silver_sales", "crm_cust_info": "silver_customers", "crm_prd_info": "silver_products"}[table])
    wh.publish(layer, table, loaded(spark, os.path.join(data_root, "sf0.001")), SILVER_SCHEMAS[table])
    before = wh.read(layer, table).count()
    for n in (1, 2):
        folder = os.path.join(scratch_dir, str(n))
        new = F.lit(f"NEW{n}") if table == "crm_sales_details" else F.lit(10**12 + n)
        row = given.where(F.col(key).isNotNull()).limit(1).withColumn(key, new.cast(BRONZE_SCHEMAS[table][key].dataType))
        if table == "crm_prd_info":
            row = row.withColumn("prd_key", F.lit(f"AA-BB-NEW{n}"))
        row.write.parquet(os.path.join(folder, f"{table}.parquet"))
        getattr(streams, stream)(stream_table(spark, folder, table), wh, os.path.join(folder, "ck")).awaitTermination()
        assert wh.read(layer, table).count() == before + n
