"""Data-quality checks.  Each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.keys import match_key


def key_duplicates(df: DataFrame, key: str, count_name: str = "row_count", fold: bool = False) -> DataFrame:
    """Each ``key`` value occurring more than once, plus NULL if it occurs at all, with its row count.

    Keys compare exactly; ``fold`` compares string keys on ``upper(rtrim(key))`` instead, so
    case and padding variants count as one key.  A grouped count: partial aggregation on
    the map side keeps hot keys cheap.
    """
    grouping = match_key(key, fold_case=True).alias(key) if fold else F.col(key)
    counts = df.groupBy(grouping).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(key).isNull())


def untrimmed(col: Column | str, sides: str = "both") -> Column:
    """True when a value differs from itself with U+0020 spaces removed (NULL never).

    ``sides`` is ``"both"``, ``"leading"`` or ``"trailing"``; ``"leading"`` suits data whose
    consumers compare strings ignoring trailing spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = {"both": F.trim, "leading": F.ltrim, "trailing": F.rtrim}[sides](c)
    return c != stripped


def untrimmed_values(df: DataFrame, col: str, sides: str = "both") -> DataFrame:
    """Values of ``col`` with unwanted spaces, one row per offending row."""
    return df.where(untrimmed(col, sides)).select(col)


def find_orphans(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: Column | str,
    fold_case: bool = False,
    null_aware: bool = False,
) -> DataFrame:
    """Rows of ``child`` whose ``child_key`` matches no key of ``parent``; repeats kept.

    Keys are compared without trailing U+0020 spaces (and without letter case when
    ``fold_case``).  NULL parent keys are ignored and NULL child keys are not listed, unlike a
    literal ``NOT IN``, where one NULL parent key hides every orphan.

    The join is a plain anti join over the parent's key column (repeated parent keys do not
    change an anti join's result, and no aggregate sits between the shuffles and the join):
    adaptive execution broadcasts the parent keys when their measured size is small and
    otherwise runs a sort-merge join whose skewed child partitions it splits, so a hot
    child key does not land whole in one task.

    ``null_aware`` gives the exact result of ``child_key NOT IN (parent keys)`` instead: no
    rows at all once a parent key is NULL, and NULL child keys only when the parent is
    empty.  Both facts come from one single-row aggregate of the parent.
    """
    if null_aware:
        return _not_in(child, child_key, parent, parent_key, fold_case)
    keys = parent.select(match_key(parent_key, fold_case).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()
    )
    probe = child.withColumn("_child_key", match_key(child_key, fold_case)).where(F.col("_child_key").isNotNull())
    return probe.join(keys, probe["_child_key"] == keys["_parent_key"], "left_anti").select(*child.columns)


def _not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: Column | str, fold_case: bool) -> DataFrame:
    pk = match_key(parent_key, fold_case)
    facts = parent.agg(F.count_if(pk.isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows")).first()
    if facts["nulls"] > 0:
        return child.where(F.lit(False))  # NOT IN over a set holding NULL is never true
    if facts["rows"] == 0:
        return child
    return find_orphans(child, child_key, parent, parent_key, fold_case)
