"""Extract files on storage load like the extract lines table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from layerhouse.plans import loads
from layerhouse.plans.warehouse import Warehouse
from layerhouse.sources.feeds import read_feed_lines
from layerhouse.sources.files import read_extract_files


def _write_files(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def test_line_numbers_are_exact_across_many_splits(spark, scratch_dir):
    # Made-up extract lines; some end in a carriage return.
    files = {
        f"extract_{e:03d}/source_crm/sales_details.csv": [
            "header" if i == 0 else f"SO{e}{i:05d},K{i % 7},1,20200101,20200102,20200103,{i},1,{i}" + ("\r" if i % 9 == 0 else "")
            for i in range(400)
        ]
        for e in range(3)
    }
    _write_files(scratch_dir, files)
    key = "spark.sql.files.maxPartitionBytes"
    saved = spark.conf.get(key)
    spark.conf.set(key, "2k")  # many splits per file
    try:
        got = {(r.file_name.split(scratch_dir.rstrip("/") + "/")[-1], r.line_no): r.line for r in read_extract_files(spark, scratch_dir).collect()}
    finally:
        spark.conf.set(key, saved)
    expected = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert got == expected


def test_bronze_load_from_files_equals_load_from_lines(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_feed_lines(spark, folder)
    files: dict[str, list[str]] = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    _write_files(os.path.join(scratch_dir, "src"), files)

    from_files = read_extract_files(spark, os.path.join(scratch_dir, "src"))
    stripped = from_files.withColumn("file_name", F.regexp_extract("file_name", r"(extract_\d+/.*)$", 1))
    assert stripped.exceptAll(lines).count() == 0 and lines.exceptAll(stripped).count() == 0

    wh = Warehouse.fresh(spark, "test")
    loads.create_layer_tables(wh)
    a = [r.row() for r in loads.load_bronze(wh, from_files, max_errors=None)]
    b = [r.row() for r in loads.load_bronze(wh, lines, max_errors=None)]
    assert a == b
