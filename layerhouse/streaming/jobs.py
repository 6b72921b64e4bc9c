"""Streaming loads: silver sales, raw sales lines, latest customers and product versions.

Each ``*_stream`` function starts a streaming query and returns it; the ``(spark, data_dir)``
functions below run one to completion against a fresh warehouse (``availableNow``) and
return the resulting table.  Starting a query again with the same checkpoint resumes it.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from layerhouse.functions import as_timestamp
from layerhouse.operators.dedup import drop_null_keys, keep_latest
from layerhouse.plans import reports
from layerhouse.plans import silver as transforms
from layerhouse.plans.warehouse import OPS, Warehouse, new_version, work_root
from layerhouse.schemas import BRONZE, BRONZE_SCHEMAS, FEEDS_BY_TABLE, GOLD, QUARANTINE_SCHEMA, SILVER, SILVER_SCHEMAS
from layerhouse.sources.feeds import LINE_COLUMNS, accepted_rows, feed_data_lines, parse_feed, rejected_lines
from layerhouse.sources.tables import stream_table
from layerhouse.streaming.buckets import (
    BATCH_ID,
    BUCKET,
    EARLIER,
    bucket_of,
    keep_in_batches,
    keep_in_buckets,
    read_buckets,
    replace_buckets,
    touched_buckets,
    write_batch,
)

FEED_LINES_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)

#: Buckets of the merge targets; a micro-batch rewrites only the buckets its keys hit.
DEFAULT_BUCKETS = 64

PRODUCT_STATE = "product_versions"

def _batch_clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def _batch_key(checkpoint: str, batch_id: int) -> int:
    """Identifies a batch among those of all streams that write to a table.

    Every new checkpoint counts its batches from 0, so the checkpoint is part of the key.
    """
    return (zlib.crc32(checkpoint.encode()) >> 1) << 32 | batch_id


# --------------------------------------------------------------------------- silver sales

STREAM_QUARANTINE = "stream_quarantine"


def silver_sales_stream(
    sales: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Cleanse streamed sales lines row by row and append them to ``silver.crm_sales_details``.

    The table is partitioned by ``batch_id``.  A batch replayed after a failure replaces its
    earlier output; rows from batch loads or other streams stay.
    """
    schema = SILVER_SCHEMAS["crm_sales_details"]
    keep_in_batches(warehouse, SILVER, "crm_sales_details", schema)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        cleansed = transforms.cleanse_sales(batch).withColumn("dwh_create_date", as_timestamp(_batch_clock()))
        rows = cleansed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        write_batch(warehouse, SILVER, "crm_sales_details", rows, _batch_key(checkpoint, batch_id))

    return _start(sales.writeStream.foreachBatch(add_batch), checkpoint, available_now, processing_time).start()


# -------------------------------------------------------------------- raw sales lines


def sales_lines_stream(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse streamed extract lines of the sales feed into typed bronze rows.

    Accepted rows are appended to ``bronze.crm_sales_details`` and rejected lines to
    ``ops.stream_quarantine``, both partitioned by ``batch_id`` as in
    ``silver_sales_stream``.
    """
    feed = FEEDS_BY_TABLE["crm_sales_details"]
    keep_in_batches(warehouse, BRONZE, "crm_sales_details", feed.schema)
    rejects = StructType([f for f in QUARANTINE_SCHEMA.fields if f.name != "run_id"])
    keep_in_batches(warehouse, OPS, STREAM_QUARANTINE, rejects)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(feed_data_lines(batch.select(*LINE_COLUMNS), feed), feed)
        key = _batch_key(checkpoint, batch_id)
        write_batch(warehouse, BRONZE, "crm_sales_details", accepted_rows(parsed, feed), key)
        write_batch(warehouse, OPS, STREAM_QUARANTINE, rejected_lines(parsed), key)

    return _start(lines.writeStream.foreachBatch(add_batch), checkpoint, available_now, processing_time).start()


# ------------------------------------------------------------------- latest customers


def latest_customers_stream(
    customers: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert streamed customer rows into ``silver.crm_cust_info`` by ``cst_id``.

    Each micro-batch is reduced to its newest row per id (NULL ids dropped, NULL dates
    oldest), cleansed, and merged with the stored rows of the buckets it touches, keeping
    the newest row per id.  Merging is idempotent, so a replayed batch changes nothing.
    """
    schema = SILVER_SCHEMAS["crm_cust_info"]
    stored = warehouse.read(SILVER, "crm_cust_info") if warehouse.exists(SILVER, "crm_cust_info") else None
    if stored is None or BUCKET not in stored.columns:
        rows = None if stored is None else stored.withColumn(BUCKET, bucket_of("cst_id", buckets))
        keep_in_buckets(warehouse, SILVER, "crm_cust_info", schema, rows)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        del batch_id
        newest = keep_latest(drop_null_keys(batch, "cst_id"), "cst_id", "cst_create_date")
        candidates = (
            transforms.cleanse_customers(newest)
            .withColumn("dwh_create_date", as_timestamp(_batch_clock()))
            .withColumn(BUCKET, bucket_of("cst_id", buckets))
            .persist()
        )
        try:
            touched = touched_buckets(candidates)
            if not touched:
                return
            current = read_buckets(warehouse, SILVER, "crm_cust_info", touched)
            merged = keep_latest(current.unionByName(candidates), "cst_id", "cst_create_date")
            replace_buckets(warehouse, SILVER, "crm_cust_info", merged, schema, touched)
        finally:
            candidates.unpersist()

    writer = customers.writeStream.foreachBatch(merge_batch)
    return _start(writer, checkpoint, available_now, processing_time).start()


# -------------------------------------------------------------------- product versions


def product_versions_stream(
    products: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add streamed product versions to ``silver.crm_prd_info`` and re-derive validity ends.

    All versions seen so far are kept in ``ops.product_versions``, bucketed by the raw
    product key, so every version of a key shares a bucket.  A micro-batch appends its rows
    to the buckets it touches (replacing any rows of the same batch id, so a replay adds
    nothing) and recomputes the silver rows of those buckets only.
    """
    raw_schema = StructType([*BRONZE_SCHEMAS["crm_prd_info"].fields, StructField(BATCH_ID, LongType(), True)])
    silver_schema = SILVER_SCHEMAS["crm_prd_info"]
    silver = warehouse.read(SILVER, "crm_prd_info") if warehouse.exists(SILVER, "crm_prd_info") else None
    if silver is None or BUCKET not in silver.columns or not warehouse.exists(OPS, PRODUCT_STATE):
        raw = warehouse.read(BRONZE, "crm_prd_info") if warehouse.exists(BRONZE, "crm_prd_info") else None
        if silver is not None and not silver.isEmpty() and (raw is None or raw.isEmpty()):
            raise ValueError("bronze.crm_prd_info is empty: load it first, as silver products lack the raw keys of their history")
        if raw is not None:
            raw = raw.withColumn(BATCH_ID, F.lit(EARLIER)).withColumn(BUCKET, bucket_of("prd_key", buckets))
        keep_in_buckets(warehouse, OPS, PRODUCT_STATE, raw_schema, raw)
        rows = None if raw is None else transforms.silver_products(raw, _batch_clock(), carry=(BUCKET,))
        keep_in_buckets(warehouse, SILVER, "crm_prd_info", silver_schema, rows)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(checkpoint, batch_id)
        arrived = (
            batch.withColumn(BATCH_ID, F.lit(key).cast("long"))
            .withColumn(BUCKET, bucket_of("prd_key", buckets))
            .persist()
        )
        try:
            touched = touched_buckets(arrived)
            if not touched:
                return
            kept = read_buckets(warehouse, OPS, PRODUCT_STATE, touched).where(F.col(BATCH_ID) != key)
            replace_buckets(warehouse, OPS, PRODUCT_STATE, kept.unionByName(arrived), raw_schema, touched)
            versions = read_buckets(warehouse, OPS, PRODUCT_STATE, touched)
            rows = transforms.silver_products(versions, _batch_clock(), carry=(BUCKET,))
            replace_buckets(warehouse, SILVER, "crm_prd_info", rows, silver_schema, touched)
        finally:
            arrived.unpersist()

    writer = products.writeStream.foreachBatch(merge_batch)
    return _start(writer, checkpoint, available_now, processing_time).start()


# ------------------------------------------------------------------------ daily totals

DAILY_SALES = "daily_sales"
DAILY_SALES_SCHEMA = StructType(
    [
        StructField("order_date", DateType()),
        StructField("order_lines", LongType()),
        StructField("quantity", LongType()),
        StructField("sales", LongType()),
        StructField("last_batch", LongType()),
    ]
)


def daily_sales_stream(
    sales: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add streamed sales lines to the totals of their order dates in ``gold.daily_sales``.

    Each batch is reduced to one row per day and merged into a new version of the table,
    which has one row per day however many lines have passed.  A line of any age corrects its
    own day.  The version names the last batch in it, so a batch replayed after a failure is
    not added twice.  One stream at a time may write the table.
    """
    totals = ["order_lines", "quantity", "sales"]
    if not warehouse.exists(GOLD, DAILY_SALES):
        warehouse.create_empty([(GOLD, DAILY_SALES, DAILY_SALES_SCHEMA)])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(checkpoint, batch_id)
        stored = warehouse.read(GOLD, DAILY_SALES)
        if not stored.where(F.col("last_batch") == key).isEmpty():
            return
        arrived = (
            transforms.cleanse_sales(batch)
            .groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count("*").alias("order_lines"), F.sum("sls_quantity").alias("quantity"), F.sum("sls_sales").alias("sales"))
        )
        merged = (
            stored.select("order_date", *totals)
            .union(arrived)
            .groupBy("order_date")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
            .withColumn("last_batch", F.lit(key))
        )
        warehouse.publish(GOLD, DAILY_SALES, merged, DAILY_SALES_SCHEMA)

    return _start(sales.writeStream.foreachBatch(merge_batch), checkpoint, available_now, processing_time).start()


# --------------------------------------------------------------------- buying sessions

SESSIONS = "buying_sessions"
SESSION_LINES = "session_lines"
SESSION_LINES_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("order_date", DateType()),
        StructField("order_number", StringType()),
        StructField("order_lines", LongType()),
        StructField("sales", LongType()),
        StructField(BATCH_ID, LongType()),
    ]
)
SESSIONS_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("session_start", DateType()),
        StructField("session_end", DateType()),
        StructField("orders", LongType()),
        StructField("order_lines", LongType()),
        StructField("sales", LongType()),
    ]
)


def buying_sessions_stream(
    sales: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    max_gap: int = 30,
    buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``gold.buying_sessions`` current: each customer's series of orders without a long gap.

    A line of any age counts.  It may extend a session or close the gap between two, so the
    lines seen so far are kept in ``ops.session_lines``, one row per customer, day, order and
    batch, and the sessions of the buckets that a batch touches are derived anew.  A batch
    replayed after a failure replaces its own lines.
    """
    if not warehouse.exists(OPS, SESSION_LINES):
        keep_in_buckets(warehouse, OPS, SESSION_LINES, SESSION_LINES_SCHEMA, None)
        keep_in_buckets(warehouse, GOLD, SESSIONS, SESSIONS_SCHEMA, None)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(checkpoint, batch_id)
        arrived = (
            transforms.cleanse_sales(batch)
            .where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
            .groupBy(
                F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"), F.col("sls_ord_num").alias("order_number")
            )
            .agg(F.count("*").alias("order_lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales"))
            .withColumn(BATCH_ID, F.lit(key).cast("long"))
            .withColumn(BUCKET, bucket_of("customer_id", buckets))
            .persist()
        )
        try:
            touched = touched_buckets(arrived)
            if not touched:
                return
            kept = read_buckets(warehouse, OPS, SESSION_LINES, touched).where(F.col(BATCH_ID) != key)
            replace_buckets(warehouse, OPS, SESSION_LINES, kept.unionByName(arrived), SESSION_LINES_SCHEMA, touched)
            sessions = reports.buying_sessions(read_buckets(warehouse, OPS, SESSION_LINES, touched), max_gap)
            sessions = sessions.withColumn(BUCKET, bucket_of("customer_id", buckets))
            replace_buckets(warehouse, GOLD, SESSIONS, sessions, SESSIONS_SCHEMA, touched)
        finally:
            arrived.unpersist()

    return _start(sales.writeStream.foreachBatch(merge_batch), checkpoint, available_now, processing_time).start()


# ---------------------------------------------------------------- runs over a folder


def _checkpoint(spark: SparkSession, job: str) -> str:
    return f"{work_root(spark)}/streams/{job}-{new_version()}"


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales table through the silver rules; the appended silver rows."""
    wh = Warehouse.fresh(spark, "stream_silver_sales")
    wh.create_layers()
    source = stream_table(spark, data_dir, "crm_sales_details")
    silver_sales_stream(source, wh, _checkpoint(spark, "sales")).awaitTermination()
    return wh.read(SILVER, "crm_sales_details").select(*SILVER_SCHEMAS["crm_sales_details"].fieldNames())


def stream_ingest_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw extract lines into typed bronze sales rows; the accepted rows."""
    wh = Warehouse.fresh(spark, "stream_ingest_feed_lines")
    wh.create_layers()
    lines = stream_table(spark, data_dir, "feed_lines", schema=FEED_LINES_SCHEMA)
    sales_lines_stream(lines, wh, _checkpoint(spark, "sales-lines")).awaitTermination()
    return wh.read(BRONZE, "crm_sales_details").select(*BRONZE_SCHEMAS["crm_sales_details"].fieldNames())


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer table into an upserted silver customer table; its final rows."""
    wh = Warehouse.fresh(spark, "stream_latest_customers")
    wh.create_layers()
    query = latest_customers_stream(stream_table(spark, data_dir, "crm_cust_info"), wh, _checkpoint(spark, "cust"))
    query.awaitTermination()
    return wh.read(SILVER, "crm_cust_info").select(*SILVER_SCHEMAS["crm_cust_info"].fieldNames())


def upsert_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the product table into silver products with maintained validity; its final rows."""
    wh = Warehouse.fresh(spark, "upsert_product_versions")
    wh.create_layers()
    query = product_versions_stream(stream_table(spark, data_dir, "crm_prd_info"), wh, _checkpoint(spark, "prd"))
    query.awaitTermination()
    return wh.read(SILVER, "crm_prd_info").select(*SILVER_SCHEMAS["crm_prd_info"].fieldNames())


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales table into daily totals; one row per order date."""
    wh = Warehouse.fresh(spark, "stream_daily_sales")
    wh.create_layers()
    daily_sales_stream(stream_table(spark, data_dir, "crm_sales_details"), wh, _checkpoint(spark, "daily")).awaitTermination()
    return wh.read(GOLD, DAILY_SALES).drop("last_batch")


def stream_buying_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales table into customers' buying sessions; one row per session."""
    wh = Warehouse.fresh(spark, "stream_buying_sessions")
    wh.create_layers()
    buying_sessions_stream(stream_table(spark, data_dir, "crm_sales_details"), wh, _checkpoint(spark, "sessions")).awaitTermination()
    return wh.read(GOLD, SESSIONS).drop(BUCKET)
