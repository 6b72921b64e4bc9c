"""Keys, typing errors and growing profiles against plain computations."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from layerhouse.operators.comparison import one_edit_apart, row_differences
from layerhouse.plans import column_profiles, jobs, queries
from layerhouse.plans.warehouse import Warehouse
from layerhouse.schemas import TABLE_ORDER
from layerhouse.sources.tables import read_table


def _plain_keys(columns, rows, min_share):
    rows, found = set(rows), []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if rows and not any(set(key) <= set(chosen) for key, _ in found):
                seen = Counter(tuple(row[i] for i in chosen) for row in rows)
                share = sum(n == 1 for n in seen.values()) / len(rows)
                if share >= min_share:
                    found.append((chosen, share))
    return sorted(([columns[i] for i in key], share) for key, share in found)


def test_all_pairs_one_edit_apart(spark):
    rng = random.Random(3)
    words = {"", "a", "é", "🙂a"} | {"".join(rng.choices("abé🙂", k=rng.randrange(1, 6))) for _ in range(300)}

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    left = spark.createDataFrame([(w,) for w in words], "a STRING")
    got = one_edit_apart(left, left.withColumnRenamed("a", "b")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in words for b in words if apart(a, b))


def test_differences_turn_the_old_rows_into_the_new(spark):
    rng = random.Random(4)
    old, new = ([(rng.choice([None, "", "x", "y"]), rng.randrange(3)) for _ in range(60)] for _ in range(2))
    frames = [spark.createDataFrame(rows, "a STRING, b INT") for rows in (old, new)]
    result = Counter(old)
    for a, b, change, copies in row_differences(*frames).collect():
        result[a, b] += copies if change == "added" else -copies
    assert +result == Counter(new)


@pytest.mark.parametrize("folder, loads", [("sf0.01", 7), ("odd", 2)])
def test_profiles_of_several_loads_cover_all_rows(spark, data_root, folder, loads):
    """Loads may split the tables in any way, and one of them is repeated."""
    wh = Warehouse.fresh(spark, "test-profiles")
    wh.create_layers()
    tables = {t: read_table(spark, os.path.join(data_root, folder), t) for t in TABLE_ORDER}
    for load in [*range(loads), 1]:
        parts = {t: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(loads)) == load) for t, df in tables.items()}
        column_profiles.add_load(wh, load, parts)
    _check_profile(column_profiles.read_profile(wh), tables)


def _check_profile(profile, tables):
    got = {(r.table_name, r.column_name): r for r in profile.collect()}
    assert set(got) == {(t, c) for t, df in tables.items() for c in df.columns}
    for table, df in tables.items():
        rows = df.toPandas()
        for field in df.schema.fields:
            row, values = got[table, field.name], rows[field.name].dropna()
            assert (row.row_count, row.null_count) == (len(rows), len(rows) - len(values))
            assert abs(row.approx_distinct - values.nunique()) <= 0.05 * values.nunique()
            numeric = field.dataType.simpleString() in ("int", "bigint") and len(values)
            for q, value in ((0.05, row.p05), (0.5, row.median), (0.95, row.p95)):
                if numeric:
                    assert (values == value).any() and (values < value).mean() <= q + 0.01 and (values <= value).mean() >= q - 0.01
                else:
                    assert value is None


def test_an_empty_table_has_a_profile(spark, data_root):
    wh = Warehouse.fresh(spark, "test-empty-profile")
    wh.create_layers()
    tables = {t: read_table(spark, os.path.join(data_root, "odd"), t).limit(0) for t in TABLE_ORDER}
    column_profiles.add_load(wh, 0, tables)
    _check_profile(column_profiles.read_profile(wh), tables)
    assert jobs.update_column_profiles(spark, os.path.join(data_root, "odd")).count() == column_profiles.read_profile(wh).count()
