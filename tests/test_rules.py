"""Cleansing rules on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layerhouse.functions import (
    COUNTRY_CODES,
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    category_id,
    date_from_key,
    date_key_malformed,
    decode,
    product_code,
    repaired_price,
    repaired_sales,
    sales_inconsistent,
    standardize_country,
    strip_prefix,
)
from layerhouse.operators.dedup import drop_null_keys, keep_latest
from layerhouse.plans import silver as transforms

RUN_TS = "2025-01-01 00:00:00"

# (sales, quantity, price) -> (sales out, price out, still inconsistent)
REPAIR_CASES = [
    ((20, 2, 10), (20, 10, False)),
    ((None, 2, 10), (20, 10, False)),
    ((0, 2, 10), (20, 10, False)),
    ((-20, 2, 10), (20, 10, False)),
    ((25, 2, 10), (20, 10, False)),
    ((20, 2, None), (20, 10, False)),
    ((20, 2, -10), (20, 10, False)),
    ((25, 2, None), (25, 12, True)),
    ((30, 2, -10), (20, 15, True)),
    ((None, 2, -10), (20, None, True)),
    ((20, 2, 0), (0, 10, True)),
    ((20, 0, None), (20, None, True)),
    ((20, 0, 10), (0, 10, True)),
    ((20, None, 10), (20, 10, True)),
    ((20, -2, 10), (-20, 10, True)),
    ((-7, 2, None), (None, -3, True)),
    ((None, 2, None), (None, None, True)),
]


def test_sales_and_price_repair_read_original_values(spark):
    df = spark.createDataFrame([c[0] for c in REPAIR_CASES], "s INT, q INT, p INT")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    out = df.select(
        repaired_sales(s, q, p).alias("s2"), repaired_price(s, q, p).alias("p2"), q.alias("q")
    ).select("s2", "p2", sales_inconsistent("s2", "q", "p2").alias("bad"))
    assert [tuple(r) for r in out.collect()] == [c[1] for c in REPAIR_CASES]


def test_date_keys(spark):
    keys = [20240229, 0, 2023011, 202301011, None, 20230230, -2023011, 20231301]
    df = spark.createDataFrame([(k,) for k in keys], "k INT")
    out = df.select(date_from_key("k").alias("d"), date_key_malformed("k").alias("bad")).collect()
    assert [r.d for r in out] == [dt.date(2024, 2, 29), None, None, None, None, None, None, None]
    assert [r.bad for r in out] == [False, True, True, True, None, False, True, False]


def test_code_decoding(spark):
    df = spark.createDataFrame([(" m ",), ("S",), ("MARRIED",), (None,), ("f",), ("Female",), ("\tM",)], "c STRING")
    got = df.select(
        decode("c", MARITAL_STATUS_CODES).alias("ms"),
        decode("c", GENDER_CODES).alias("g"),
        decode("c", PRODUCT_LINE_CODES).alias("pl"),
        decode("c", ERP_GENDER_CODES).alias("eg"),
    ).collect()
    assert [r.ms for r in got] == ["MARRIED", "SINGLE", "n/a", "n/a", "n/a", "n/a", "n/a"]
    assert [r.g for r in got] == ["MALE", "n/a", "n/a", "n/a", "FEMALE", "n/a", "n/a"]
    assert [r.pl for r in got] == ["MOUNTAIN", "OTHER", "n/a", "n/a", "n/a", "n/a", "n/a"]
    assert [r.eg for r in got] == ["Male", "n/a", "n/a", "n/a", "Female", "Female", "n/a"]


def test_country_mapping(spark):
    values = ["DE", " USA ", "   ", None, " France ", "us", "de", "España\t", ""]
    df = spark.createDataFrame([(v,) for v in values], "c STRING")
    got = [r[0] for r in df.select(standardize_country("c")).collect()]
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "United States", "Germany", "España\t", "n/a"]
    assert set(COUNTRY_CODES.values()) == {"Germany", "United States"}


def test_product_key_split(spark):
    df = spark.createDataFrame([("AB-CD-X1-9",), ("AB",), (None,), ("AB-CD-",)], "k STRING")
    got = df.select(category_id("k").alias("c"), product_code("k").alias("p")).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "X1-9"), ("AB", ""), (None, None), ("AB_CD", "")]


def test_prefix_strip(spark):
    df = spark.createDataFrame([("NASCK1",), ("NASNAS1",), (" NAS1",), ("NAS",), ("nasCK1",), (None,)], "c STRING")
    got = [r[0] for r in df.select(strip_prefix("c", "NAS")).collect()]
    assert got == ["CK1", "NAS1", " NAS1", "", "CK1", None]


def test_keep_latest_prefers_newest_and_treats_null_dates_as_oldest(spark):
    rows = [
        (1, "a", dt.date(2024, 1, 1)),
        (1, "b", dt.date(2024, 6, 1)),
        (1, "c", None),
        (2, "d", None),
        (3, "e", dt.date(2024, 3, 1)),
        (3, "f", dt.date(2024, 3, 1)),
        (None, "g", dt.date(2024, 12, 1)),
    ]
    df = spark.createDataFrame(rows, "id BIGINT, k STRING, d DATE")
    got = sorted(tuple(r) for r in keep_latest(drop_null_keys(df, "id"), "id", "d").collect())
    assert [g[:2] for g in got] == [(1, "b"), (2, "d"), (3, "f")]


def test_product_validity_partitions_by_raw_key(spark):
    ts = dt.datetime
    rows = [
        (1, "AB-CD-X1", ts(2023, 1, 1), dt.date(2024, 2, 29)),
        (2, "AB-CD-X1", ts(2024, 3, 1, 9, 30), None),
        (3, "EF-GH-X1", ts(2023, 6, 1), None),
        (4, "AB-CD-Y1", None, dt.date(2023, 12, 31)),
        (5, "AB-CD-Y1", ts(2024, 1, 1, 8), dt.date(2023, 12, 31)),
        (6, "AB-CD-Y1", ts(2024, 1, 1, 17), None),
        (7, None, ts(2022, 1, 1), dt.date(2022, 12, 31)),
        (8, None, ts(2023, 1, 1), None),
    ]
    df = spark.createDataFrame(
        [(r[0], r[1], "n", 1, "M", r[2], None) for r in rows],
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ",
    )
    out = {r.prd_id: r.prd_end_dt for r in transforms.silver_products(df, RUN_TS).collect()}
    assert out == {r[0]: r[3] for r in rows}


def test_silver_tables_keep_row_counts_and_declared_schemas(spark, data_root):
    import os

    from layerhouse.plans.queries import (
        silver_categories,
        silver_demographics,
        silver_locations,
        silver_products,
        silver_sales,
    )
    from layerhouse.schemas import SILVER_SCHEMAS
    from layerhouse.sources.tables import read_table

    folder = os.path.join(data_root, "odd")
    for job, table in [
        (silver_products, "crm_prd_info"),
        (silver_sales, "crm_sales_details"),
        (silver_demographics, "erp_cust_az12"),
        (silver_locations, "erp_loc_a101"),
        (silver_categories, "erp_px_cat_g1v2"),
    ]:
        out = job(spark, folder)
        assert [(f.name, f.dataType) for f in out.schema.fields] == [
            (f.name, f.dataType) for f in SILVER_SCHEMAS[table].fields
        ]
        assert out.count() == read_table(spark, folder, table).count()


def test_orphans_default_and_not_in(spark):
    from layerhouse.operators.checks import find_orphans

    child = spark.createDataFrame([("A",), ("B",), (None,), ("A  ",)], "k STRING")

    def run(parent_keys, null_aware):
        parent = spark.createDataFrame([(k,) for k in parent_keys], "p STRING")
        return sorted((r.k for r in find_orphans(child, "k", parent, "p", null_aware=null_aware).collect()), key=repr)

    assert run(["A"], False) == ["B"]
    assert run(["A", None], False) == ["B"]
    assert run([], False) == sorted(["A", "A  ", "B"], key=repr)
    assert run(["A"], True) == ["B"]
    assert run(["A", None], True) == []
    assert run([], True) == sorted(["A", "B", None, "A  "], key=repr)


def test_whitespace_sides(spark):
    from layerhouse.operators.checks import untrimmed_values

    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("\ta",)], "c STRING")
    assert sorted(r.c for r in untrimmed_values(df, "c").collect()) == [" a", "a "]
    assert [r.c for r in untrimmed_values(df, "c", "leading").collect()] == [" a"]


def test_strict_date_keys_fail_loudly(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    df = spark.createDataFrame([(20230230,)], "k INT")
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.select(date_from_key("k", strict=True)).collect()


def test_folded_keys_and_profiles(spark):
    from layerhouse.operators.checks import key_duplicates
    from layerhouse.operators.profiles import distinct_values

    # Made-up keys with case and padding variants.
    df = spark.createDataFrame([("ab",), ("AB ",), ("Ab",), ("cd",), (None,)], "k STRING")
    assert sorted((r.k, r.row_count) for r in key_duplicates(df, "k").collect() if r.k) == []
    folded = {r.k: r.row_count for r in key_duplicates(df, "k", fold=True).collect()}
    assert folded == {"AB": 3, None: 1}
    assert sorted(r.k for r in distinct_values(df, "k", fold=True).collect() if r.k) == ["AB", "CD"]
