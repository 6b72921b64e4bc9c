"""Hash-bucketed tables that micro-batches merge into bucket by bucket.

A merge target is a catalog table partitioned by ``key_bucket`` (a hash of the merge key
modulo a fixed bucket count).  A micro-batch rewrites only the buckets its keys fall in:
it writes the merged rows of those buckets as a new version folder and then points each
touched partition at it (``ALTER TABLE ... PARTITION ... SET LOCATION``).  Every key lives
in exactly one bucket, so readers always see either the old or the new row of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from layerhouse.plans.warehouse import Warehouse, new_version

BUCKET = "key_bucket"
BATCH_ID = "batch_id"

#: Batch of the rows that a table held before batches were added to it.
EARLIER = -1


def bucket_of(key: Column | str, buckets: int) -> Column:
    """Bucket of a key (NULL keys share one bucket)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def with_bucket(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BUCKET, IntegerType(), True)])


def create_partitioned(
    warehouse: Warehouse, layer: str, table: str, schema: StructType, column: str, path: str | None = None
) -> None:
    """(Re)create an empty table of ``schema`` plus an INT/BIGINT partition ``column``.

    ``schema`` must already end with ``column``.
    """
    name = warehouse.qualified(layer, table)
    path = path or warehouse.version_path(layer, table)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
    warehouse.spark.sql(f"DROP TABLE IF EXISTS {name}")
    warehouse.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({column}) LOCATION '{path}'")


def point_partition(warehouse: Warehouse, layer: str, table: str, column: str, value: int, path: str) -> None:
    """Make partition ``column=value`` of the table read ``path`` (added if missing)."""
    name = warehouse.qualified(layer, table)
    spark = warehouse.spark
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column}={value}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} PARTITION ({column}={value}) SET LOCATION '{path}'")


def keep_in_buckets(warehouse: Warehouse, layer: str, table: str, schema: StructType, rows: DataFrame | None) -> None:
    """Recreate a table partitioned by ``key_bucket`` that holds ``rows`` (with that column).

    The rows are written before the catalog changes, so a failure leaves the old table.
    """
    path = warehouse.version_path(layer, table)
    if rows is not None:
        full = with_bucket(schema)
        conformed = rows.select(*[F.col(f.name).cast(f.dataType) for f in full.fields])
        conformed.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
    create_partitioned(warehouse, layer, table, with_bucket(schema), BUCKET, path)
    if rows is not None:
        warehouse.spark.sql(f"ALTER TABLE {warehouse.qualified(layer, table)} RECOVER PARTITIONS")


def touched_buckets(df: DataFrame) -> list[int]:
    """The distinct buckets of ``df``: at most the bucket count, so safe to collect."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def read_buckets(warehouse: Warehouse, layer: str, table: str, buckets: list[int]) -> DataFrame:
    """Rows of the given buckets only (partition pruning)."""
    return warehouse.read(layer, table).where(F.col(BUCKET).isin(buckets))


def replace_buckets(
    warehouse: Warehouse, layer: str, table: str, rows: DataFrame, schema: StructType, buckets: list[int]
) -> None:
    """Write ``rows`` (all rows of ``buckets``, at least one per bucket) as a new version and
    repoint those partitions to it."""
    path = f"{warehouse.root}/{layer}/{table}/v={new_version()}"
    conformed = rows.select(*[F.col(f.name).cast(f.dataType) for f in with_bucket(schema).fields])
    conformed.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
    for b in buckets:
        point_partition(warehouse, layer, table, BUCKET, b, f"{path}/{BUCKET}={b}")
    warehouse.spark.catalog.refreshTable(warehouse.qualified(layer, table))


def keep_in_batches(warehouse: Warehouse, layer: str, table: str, schema: StructType) -> None:
    """Partition a table by batch; rows that it already holds become one earlier batch."""
    exists = warehouse.exists(layer, table)
    if exists and BATCH_ID in warehouse.read(layer, table).columns:
        return
    path = warehouse.version_path(layer, table)
    earlier = f"{path}/{BATCH_ID}={EARLIER}"
    if exists:
        warehouse.read(layer, table).select(*schema.fieldNames()).write.parquet(earlier)
    create_partitioned(warehouse, layer, table, StructType([*schema.fields, StructField(BATCH_ID, LongType(), True)]), BATCH_ID, path)
    if exists:
        point_partition(warehouse, layer, table, BATCH_ID, EARLIER, earlier)


def write_batch(warehouse: Warehouse, layer: str, table: str, rows: DataFrame, key: int) -> None:
    """Make ``rows`` the whole content of one batch; readers see it whole or not at all."""
    path = f"{warehouse.root}/{layer}/{table}/{BATCH_ID}={key}/v={new_version()}"
    rows.write.parquet(path)
    point_partition(warehouse, layer, table, BATCH_ID, key, path)
