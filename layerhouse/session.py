"""Session settings for running the warehouse jobs on a cluster.

The jobs rely on adaptive query execution: it sizes shuffle partitions from the data it
actually sees, broadcasts a join side only once its materialised size is known to be
small, and splits skewed join partitions.  ``configure`` turns those features on and sets
the initial partition counts from the size of the input, leaving any setting the user
already made untouched.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

#: Target bytes per task for scans and shuffles.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input (adaptive execution then
    coalesces them); never fewer than 8."""
    return max(8, math.ceil(input_bytes / target_bytes))


def configure(spark: SparkSession, input_bytes: int | None = None, overwrite: bool = False) -> dict[str, str]:
    """Apply the adaptive settings and, given the input size, the shuffle partition count.

    Settings already present in the session are kept unless ``overwrite``.  Returns what
    was set.
    """
    wanted = dict(ADAPTIVE_SETTINGS)
    if input_bytes is not None:
        wanted["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    applied = {}
    for key, value in wanted.items():
        if overwrite or not _user_set(spark, key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def _user_set(spark: SparkSession, key: str) -> bool:
    return spark.sparkContext.getConf().contains(key)
