"""Add new extract files to bronze, and keep a ledger of every file delivered.

A run loads the files that aren't in the ledger yet.  Its rows are written first, where no
reader looks.  Then one file appended to the ledger commits them: it names the run's files,
their counts and the folder with their rows.  Last, the bronze tables get that folder as a
new partition.  A run that stops before the ledger entry has loaded nothing, and the next
one loads the same files again; a run that stops after it has loaded everything, and the
next one first adds the partitions that are missing.  Earlier rows are never rewritten.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from layerhouse.plans.warehouse import OPS, Warehouse
from layerhouse.schemas import BRONZE, FEEDS, QUARANTINE_SCHEMA
from layerhouse.sources.feeds import HEADER, REJECTED, TARGET, route_lines
from layerhouse.streaming.buckets import BATCH_ID, keep_in_batches, point_partition

LEDGER = "extract_files"
REJECTS = "extract_rejects"

LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("extract_folder", StringType()),
        StructField("feed", StringType()),
        StructField("lines_read", LongType()),
        StructField("rows_loaded", LongType()),
        StructField("rows_rejected", LongType()),
        StructField(BATCH_ID, LongType()),
        StructField("path", StringType()),
    ]
)
_REJECTS_SCHEMA = StructType([f for f in QUARANTINE_SCHEMA.fields if f.name != "run_id"])


def load_new_extracts(warehouse: Warehouse, lines: DataFrame) -> int:
    """Load the files in ``lines`` that no earlier run has loaded; returns their number.

    Accepted lines are added to the six bronze tables and rejected ones to
    ``ops.extract_rejects``; there is no error limit.  Files arrive whole, and one run at a
    time may load.  The first run adds to what the bronze tables hold.  A later full reload
    of bronze knows nothing of the ledger, so another run after it is an error.
    """
    _open(warehouse)
    publish_batches(warehouse)
    known = warehouse.read(OPS, LEDGER).select("file_name")
    path = warehouse.version_path(BRONZE, "extracts")
    route_lines(lines.join(known, "file_name", "left_anti")).write.partitionBy(TARGET).parquet(path)
    files = _counted(warehouse, path).withColumn(BATCH_ID, F.lit(time.time_ns() // 1000)).withColumn("path", F.lit(path))
    warehouse.append(OPS, LEDGER, files.coalesce(1), LEDGER_SCHEMA)  # one file: there whole or not at all
    publish_batches(warehouse)
    return warehouse.read(OPS, LEDGER).where(F.col("path") == path).count()


def _open(warehouse: Warehouse) -> None:
    """Have a ledger, and tables that take batches."""
    if not warehouse.exists(OPS, LEDGER):
        warehouse.append(OPS, LEDGER, warehouse.spark.createDataFrame([], LEDGER_SCHEMA), LEDGER_SCHEMA)
    started = not warehouse.read(OPS, LEDGER).isEmpty()
    for feed in FEEDS:
        if started and warehouse.exists(BRONZE, feed.table) and BATCH_ID not in warehouse.read(BRONZE, feed.table).columns:
            raise ValueError(f"bronze.{feed.table} was replaced since files were added to it; start with a new warehouse")
        keep_in_batches(warehouse, BRONZE, feed.table, feed.schema)
    keep_in_batches(warehouse, OPS, REJECTS, _REJECTS_SCHEMA)


def _counted(warehouse: Warehouse, path: str) -> DataFrame:
    """One row per file among the written lines, files with only a header included."""
    written = warehouse.spark.read.schema(f"file_name STRING, {TARGET} STRING").parquet(path)
    place = r"^(.*)/source_(?:crm|erp)/([^/]*)$"
    return written.groupBy("file_name").agg(
        F.regexp_extract("file_name", place, 1).alias("extract_folder"),
        F.regexp_extract("file_name", place, 2).alias("feed"),
        F.count_if(F.col(TARGET) != HEADER).alias("lines_read"),
        F.count_if(~F.col(TARGET).isin(HEADER, REJECTED)).alias("rows_loaded"),
        F.count_if(F.col(TARGET) == REJECTED).alias("rows_rejected"),
    )


def publish_batches(warehouse: Warehouse) -> None:
    """Give every table the batches that the ledger lists and it doesn't have yet."""
    counts = [
        F.sum(F.when(F.col("feed") == feed.file_base_name, F.col("rows_loaded")).otherwise(0)).alias(feed.table) for feed in FEEDS
    ]
    batches = warehouse.read(OPS, LEDGER).groupBy(BATCH_ID, "path").agg(*counts, F.sum("rows_rejected").alias(REJECTED)).collect()  # one row per run
    targets = [(BRONZE, feed.table, feed.table) for feed in FEEDS] + [(OPS, REJECTS, REJECTED)]
    for layer, table, target in targets:
        present = {r[0] for r in warehouse.spark.sql(f"SHOW PARTITIONS {warehouse.qualified(layer, table)}").collect()}
        for batch in batches:
            if batch[target] and f"{BATCH_ID}={batch[BATCH_ID]}" not in present:
                point_partition(warehouse, layer, table, BATCH_ID, batch[BATCH_ID], f"{batch.path}/{TARGET}={target}")
        warehouse.spark.catalog.refreshTable(warehouse.qualified(layer, table))


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Every file loaded so far with its counts."""
    return warehouse.read(OPS, LEDGER).select("extract_folder", "feed", "lines_read", "rows_loaded", "rows_rejected")
