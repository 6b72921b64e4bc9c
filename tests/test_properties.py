"""Properties of the row rules against a plain-Python model, on random and edge values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerhouse.functions import date_from_key, repaired_price, repaired_sales, sales_inconsistent

INT32 = st.one_of(
    st.none(),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.sampled_from([0, 1, -1, 2**31 - 1, -(2**31), 46341, -46341]),
)


def _fits(v):
    return v if v is not None and -(2**31) <= v < 2**31 else None


def model(s, q, p):
    expected = _fits(q * abs(p)) if q is not None and p is not None else None
    bad_sales = s is None or s <= 0 or (expected is not None and s != expected)
    sales = expected if bad_sales else s
    if p is None or p <= 0:
        if s is None or q is None or q == 0:
            price = None
        else:
            quotient = abs(s) // abs(q) * (1 if (s >= 0) == (q > 0) else -1)
            price = _fits(quotient)
    else:
        price = p
    return sales, price


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(INT32, INT32, INT32), min_size=1, max_size=40))
def test_repairs_match_the_model(spark, triples):
    df = spark.createDataFrame(triples, "s INT, q INT, p INT")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = df.select(repaired_sales(s, q, p), repaired_price(s, q, p), sales_inconsistent(s, q, p)).collect()
    for (si, qi, pi), row in zip(triples, got):
        assert (row[0], row[1]) == model(si, qi, pi)
        assert row[2] == (
            si is None or qi is None or pi is None or si <= 0 or qi <= 0 or pi <= 0 or si != qi * pi
        )


def _date_model(k):
    if k is None or len(str(k)) != 8:
        return None
    try:
        return dt.datetime.strptime(str(k), "%Y%m%d").date()
    except ValueError:
        return None


KEYS = st.one_of(
    st.none(),
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=19000101, max_value=20991231),
    st.sampled_from([0, 20240229, 20230229, 20231301, 20230230, -2023011, 99991231, 10000101]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(KEYS, min_size=1, max_size=60))
def test_date_keys_match_the_model(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k INT")
    got = [r[0] for r in df.select(date_from_key("k")).collect()]
    assert got == [_date_model(k) for k in keys]
