"""Approximate distinct counts stay close to the exact ones; NULL counts are exact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerhouse.plans import queries
from layerhouse.schemas import TABLE_ORDER
from layerhouse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_domain_profile_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r.table_name, r.column_name): r for r in queries.approx_domain_profile(spark, path).collect()}
    expected_keys = set()
    for table in TABLE_ORDER:
        df = read_table(spark, path, table)
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        exact = df.agg(
            *[F.count_distinct(c).alias(f"d_{c}") for c in cols],
            *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
        ).first()
        for c in cols:
            expected_keys.add((table, c))
            row = got[(table, c)]
            assert row.null_count == exact[f"n_{c}"]
            d = exact[f"d_{c}"]
            assert abs(row.approx_distinct - d) <= 0.05 * d, (table, c, row.approx_distinct, d)
    assert set(got) == expected_keys


def test_profiles_list_null_once(spark):
    from layerhouse.operators.profiles import distinct_values_by_column

    # Made-up category values with padding and case variants.
    df = spark.createDataFrame([("A", None), ("A ", "Yes"), (None, "Yes"), ("a", None)], "cat STRING, maintenance STRING")
    got = sorted(distinct_values_by_column(df, ["cat", "maintenance"]).collect(), key=repr)
    assert len(got) == 6
