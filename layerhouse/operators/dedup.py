"""Latest-version deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Discard rows with a NULL in any of ``keys``."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond)


def keep_latest(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep one whole row per ``key``: the one with the greatest ``order_by``.

    NULL ``order_by`` values count as oldest.  Rows tied on ``order_by`` are settled by the
    remaining columns in schema order, so the result is deterministic.

    Written as ``max(struct(order_by, other columns...))`` per key: an aggregate, so each map
    task first reduces its rows to one per key (partial aggregation) and a key that holds a
    large share of all rows never reaches a single reducer whole.
    """
    others = [c for c in df.columns if c not in (key, order_by)]
    packed = F.struct(F.col(order_by).alias(order_by), *[F.col(c) for c in others])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(F.col(key), *[F.col(f"_latest.{c}").alias(c) for c in [order_by, *others]])
        .select(*df.columns)
    )
