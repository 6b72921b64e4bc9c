"""Join rows to the last earlier row of another table with the same key.

Both sides are first reduced to points, one per key and time, so any number of rows at one
moment count once.  The points are range-partitioned by key and time, which splits a key
with a large share of all points among many tasks, and written down.  Within a partition the
last value is carried forward by a window.  A value that must cross into a later partition is
the last one of an earlier partition, and these form a table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    values: list[str],
    out: str,
    folder: str,
    same_time: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add struct column ``out``: ``values`` of the last row of ``right`` up to each row's ``time``.

    All rows of ``left`` stay, repeats included; ``out`` is NULL where ``right`` has no row of
    the same ``key`` in time, or where key or time is NULL.  Of several rows at one time the
    one with the greatest values counts.  With ``same_time`` off, only rows strictly earlier do.
    ``folder``, which must not exist yet, takes the points; it has to be on shared storage.
    ``partitions`` fixes the number of ranges; by default adaptive execution sizes them.
    """
    known = right.select(F.col(key).alias("key"), F.col(time).alias("time"), F.struct(*values).alias("value"))
    asked = left.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(None).cast(known.schema["value"].dataType).alias("value"))
    ranges = ([partitions] if partitions else []) + ["key", "time"]
    points = (
        known.union(asked)
        .where("key IS NOT NULL AND time IS NOT NULL")
        .groupBy("key", "time")
        .agg(F.max("value").alias("value"))
        .repartitionByRange(*ranges)
        .sortWithinPartitions("key", "time")
        .withColumn("part", F.spark_partition_id())
    )
    points.write.parquet(folder)
    points = left.sparkSession.read.schema(points.schema).parquet(folder)

    with_value = F.when(F.col("value").isNotNull(), F.struct("key", "time"))
    last = points.groupBy("part").agg(F.max_by(F.struct("key", "value"), with_value).alias("last"))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("part", F.last("last", ignorenulls=True).over(earlier_parts).alias("carried"))

    so_far = Window.partitionBy("part", "key").orderBy("time").rowsBetween(Window.unboundedPreceding, 0 if same_time else -1)
    value = F.coalesce(
        F.last("value", ignorenulls=True).over(so_far),
        F.when(F.col("carried.key") == F.col("key"), F.col("carried.value")),
    )
    found = points.join(F.broadcast(carried), "part").select(
        F.col("key").alias("_key"), F.col("time").alias("_time"), value.alias("_value")
    )
    matched = left.join(found.where("_value IS NOT NULL"), (F.col(key) == F.col("_key")) & (F.col(time) == F.col("_time")), "left")
    return matched.withColumn(out, F.col("_value")).drop("_key", "_time", "_value")
