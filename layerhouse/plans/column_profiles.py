"""Profiles of the bronze columns that grow with each load.

A load is profiled on its own: row and NULL counts, a HyperLogLog sketch of its distinct
values and, for whole numbers, a KLL sketch of their distribution.  ``ops.column_profiles``
keeps these few rows per load.  The profile of all rows so far merges them, so that the rows
of earlier loads are never read again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from layerhouse.plans.warehouse import OPS, Warehouse
from layerhouse.streaming.buckets import keep_in_batches, write_batch

PROFILES = "column_profiles"
PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("row_count", LongType()),
        StructField("null_count", LongType()),
        StructField("distinct_sketch", BinaryType()),
        StructField("quantile_sketch", BinaryType()),
    ]
)

DISTINCT_SIZE = 13  # 2**13 cells: a standard error of 1.1 %
QUANTILE_SIZE = 2000  # ranks are off by less than 0.2 %
GROUPS = 32  # sketches are merged in two steps, so that no task merges those of all others


def profile(df: DataFrame, table: str) -> DataFrame:
    """One row of ``PROFILE_SCHEMA`` per column of ``df``; an empty table has them too."""
    first, then = [F.count("*").alias("rows")], [F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")]
    cells = []
    for i, field in enumerate(df.schema.fields):
        value = F.col(field.name)
        first.append(F.count_if(value.isNull()).alias(f"n{i}"))
        # The sketch ignores empty strings; a fixed prefix keeps values distinct and counts ''.
        first.append(F.hll_sketch_agg(F.concat(F.lit("v"), value.cast("string")), DISTINCT_SIZE).alias(f"d{i}"))
        then += [F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}"), F.hll_union_agg(f"d{i}").alias(f"d{i}")]
        quantiles = F.lit(None).cast("binary")
        if isinstance(field.dataType, (IntegerType, LongType)):
            first.append(F.kll_sketch_agg_bigint(value.cast("bigint"), QUANTILE_SIZE).alias(f"q{i}"))
            then.append(F.kll_merge_agg_bigint(f"q{i}", QUANTILE_SIZE).alias(f"q{i}"))
            quantiles = F.col(f"q{i}")
        row = (F.lit(table), F.lit(field.name), F.col("rows"), F.col(f"n{i}"), F.col(f"d{i}"), quantiles)
        cells.append(F.struct(*(value.alias(name) for name, value in zip(PROFILE_SCHEMA.names, row))))
    merged = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("group")).agg(*first).agg(*then)
    return merged.select(F.inline(F.array(*cells)))


def add_load(warehouse: Warehouse, load: int, tables: Mapping[str, DataFrame]) -> None:
    """Store the profile of load number ``load``; a repeated load replaces its own profile."""
    keep_in_batches(warehouse, OPS, PROFILES, PROFILE_SCHEMA)
    rows = reduce(DataFrame.union, [profile(df, table) for table, df in tables.items()])
    write_batch(warehouse, OPS, PROFILES, rows.coalesce(1), load)


def read_profile(warehouse: Warehouse) -> DataFrame:
    """Every column's profile over all loads; quantiles are NULL for columns without numbers."""
    merged = warehouse.read(OPS, PROFILES).groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct"),
        F.kll_merge_agg_bigint("quantile_sketch", QUANTILE_SIZE).alias("quantiles"),
        F.count("quantile_sketch").alias("numeric"),
    )
    known = (F.col("numeric") > 0) & (F.col("row_count") > F.col("null_count"))

    def quantile(q: float):
        return F.when(known, F.kll_sketch_get_quantile_bigint("quantiles", F.lit(q)))

    return merged.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        F.coalesce(F.hll_sketch_estimate("distinct"), F.lit(0)).alias("approx_distinct"),
        quantile(0.05).alias("p05"),
        quantile(0.5).alias("median"),
        quantile(0.95).alias("p95"),
    )
