"""Typed table readers (batch and streaming) with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerhouse.schemas import BRONZE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read one Parquet table.  Bronze tables are read with their declared schema, never inferred.

    ``columns`` prunes the scan to a subset of columns.
    """
    schema = schema or BRONZE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of its files.

    A table stored as a directory streams every file that lands in it; a table stored as a
    single file streams that file from its folder (a file-name filter keeps other tables out).
    """
    schema = schema or BRONZE_SCHEMAS[name]
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)
