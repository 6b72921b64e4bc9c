"""Extract files on storage as numbered text lines.

``read_extract_files`` turns a folder of extract files (any depth, e.g.
``extract_001/source_crm/cust_info.csv``) into rows of (``file_name``, ``line_no``,
``line``), the shape ``layerhouse.sources.feeds`` parses.  Lines split at line feeds only,
so a carriage return before the line feed stays in the text for the parser to drop.

Line numbers are exact without funnelling a file through one task: every split of a file is
read by some task in order, so a line's number is the number of lines in the file's earlier
splits plus its position in its own split.  Per-split line counts (one row per split) are
aggregated, summed per file in split order, and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_extract_files(spark: SparkSession, source_dir: str, path_glob: str = "*.csv") -> DataFrame:
    """Every line of every file under ``source_dir`` matching ``path_glob``, numbered from 1."""
    raw = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", path_glob)
        .load(source_dir)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    splits = raw.groupBy("file_name", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_seq").alias("_first_seq")
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = raw.join(offsets, ["file_name", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_seq") - F.col("_first_seq") + 1).cast("long").alias("line_no"),
        "line",
    )
