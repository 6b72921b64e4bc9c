"""New extract files are added once, whatever the order of deliveries and wherever a run stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import extracts, loads
from layerhouse.plans.warehouse import Warehouse
from layerhouse.schemas import BRONZE, BRONZE_SCHEMAS, TABLE_ORDER
from layerhouse.sources.feeds import read_feed_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    """Extract lines in twelve folders, and a file that is only a header."""
    given = read_feed_lines(spark, os.path.join(data_root, "sf0.001"))
    twice = [given.withColumn("file_name", F.concat(F.lit(f"more_{n}/"), "file_name")) for n in range(2)]
    header = spark.createDataFrame([("late/source_erp/LOC_A101.csv", 1, "CID,CNTRY"), ("late/readme.txt", 2, "no feed")], given.schema)
    return given.unionByName(twice[0]).unionByName(twice[1]).unionByName(header).persist()


@pytest.fixture(scope="module")
def whole(spark, lines):
    """A warehouse that loaded all lines at once."""
    wh = Warehouse.fresh(spark, "test-whole")
    loads.create_layer_tables(wh)
    return wh, loads.load_bronze(wh, lines, max_errors=None)


def _same_tables(warehouse, whole):
    for table in TABLE_ORDER:
        columns = BRONZE_SCHEMAS[table].fieldNames()
        got, expected = warehouse.read(BRONZE, table).select(columns), whole[0].read(BRONZE, table)
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    rejects = warehouse.read("ops", extracts.REJECTS).select("file_name", "line_no", "line", "reason")
    expected = whole[0].read("ops", "quarantine").select(rejects.columns)
    assert rejects.exceptAll(expected).count() == expected.exceptAll(rejects).count() == 0
    by_feed = extracts.read_ledger(warehouse).groupBy("feed").agg(*(F.sum(c).alias(c) for c in ("lines_read", "rows_loaded", "rows_rejected")))
    assert {tuple(r) for r in by_feed.collect()} == {(r.feed, r.lines_read, r.rows_loaded, r.rows_rejected) for r in whole[1]}


def test_deliveries_in_any_order_add_up_to_one_load(spark, lines, whole):
    wh = Warehouse.fresh(spark, "test-extracts")
    loads.create_layer_tables(wh)
    late = lines.where("file_name LIKE 'more_1/%' OR file_name LIKE 'late/%'")
    assert extracts.load_new_extracts(wh, late) == late.where("file_name LIKE '%.csv'").select("file_name").distinct().count()
    assert extracts.load_new_extracts(wh, lines) > 0
    assert extracts.load_new_extracts(wh, lines) == 0
    _same_tables(wh, whole)
    assert ("late", "LOC_A101.csv", 0, 0, 0) in {tuple(r) for r in extracts.read_ledger(wh).collect()}


@pytest.mark.parametrize("stop", ["append", "point_partition"])
def test_a_stopped_run_loses_and_repeats_nothing(spark, lines, whole, monkeypatch, stop):
    """Stop a run before its ledger entry, or between two tables after it."""
    wh = Warehouse.fresh(spark, "test-stopped")
    wh.create_layers()
    extracts.load_new_extracts(wh, lines.where("file_name LIKE 'more_0/%'"))
    calls = []

    def failing(*args, **kwargs):
        calls.append(args)
        if stop == "append" or len(calls) == 3:
            raise RuntimeError("stopped")
        return point(*args, **kwargs)

    point = extracts.point_partition
    with monkeypatch.context() as patched:
        patched.setattr(*((Warehouse, "append") if stop == "append" else (extracts, "point_partition")), failing)
        with pytest.raises(RuntimeError, match="stopped"):
            extracts.load_new_extracts(wh, lines)
    extracts.load_new_extracts(wh, lines)
    _same_tables(wh, whole)


def test_a_full_reload_in_between_is_an_error(spark, lines):
    wh = Warehouse.fresh(spark, "test-reloaded")
    wh.create_layers()
    extracts.load_new_extracts(wh, lines.where("file_name LIKE 'more_0/%'"))
    loads.load_bronze(wh, lines, max_errors=None)
    with pytest.raises(ValueError, match="was replaced"):
        extracts.load_new_extracts(wh, lines)


def test_a_load_reads_the_lines_once(spark, lines):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    wh = Warehouse.fresh(spark, "test-once")
    wh.create_layers()
    loads.load_bronze(wh, lines.mapInArrow(count, lines.schema), max_errors=None)
    assert read.value == lines.count()
