"""Value-domain profiles of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def distinct_values(df: DataFrame, col: str, fold: bool = False) -> DataFrame:
    """Every distinct value of ``col``, NULL included once, compared exactly as stored.

    ``fold`` lists ``upper(rtrim(col))`` instead, merging case and padding variants.
    """
    if fold:
        return df.select(F.upper(F.rtrim(F.col(col))).alias(col)).distinct()
    return df.select(col).distinct()


def distinct_values_by_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of several string columns from one scan: (``column_name``, ``value``)."""
    return (
        df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        .unpivot([], list(cols), "column_name", "value")
        .distinct()
    )


def approx_column_profile(df: DataFrame, table_name: str, lg_config_k: int = 12, salts: int = 32) -> DataFrame:
    """For every string column: estimated distinct non-NULL values and exact NULL count.

    The string columns are unpivoted into (``column_name``, ``value``) pairs and counted with
    HyperLogLog sketches in two levels: first per column and value-hash salt (each task keeps
    one small sketch per group and map-side partial aggregation merges them), then the
    ``salts`` sketches of each column are unioned.  Memory per column is fixed however many
    values there are, and no single task merges the sketches of every map task.
    ``lg_config_k`` = 12 gives a relative standard error of about 1.6%.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = df.select(*cols).unpivot([], cols, "column_name", "value")
    # The sketch ignores empty strings; a fixed prefix keeps values distinct and counts ''.
    counted = F.concat(F.lit("v"), F.col("value"))
    partial = (
        pairs.withColumn("_salt", F.pmod(F.xxhash64("value"), F.lit(salts)))
        .groupBy("column_name", "_salt")
        .agg(
            F.hll_sketch_agg(counted, lg_config_k).alias("_sketch"),
            F.count_if(F.col("value").isNull()).alias("_nulls"),
        )
    )
    found = partial.groupBy("column_name").agg(F.hll_union_agg("_sketch").alias("_sketch"), F.sum("_nulls").alias("_nulls"))
    listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name STRING")  # an empty table has columns too
    return listed.join(found, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias("approx_distinct"),
        F.coalesce("_nulls", F.lit(0)).cast("long").alias("null_count"),
    )
