"""Business-key surgery: composite product keys, legacy prefixes and join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def category_id(prd_key: Column | str) -> Column:
    """The first five characters of a product key with ``-`` turned into ``_`` (``HW-PL`` -> ``HW_PL``)."""
    return F.replace(F.substring(_c(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def product_code(prd_key: Column | str) -> Column:
    """The product key from its seventh character on; ``''`` when shorter, NULL stays NULL."""
    key = _c(prd_key)
    return F.substring(key, 7, 2147483647)


def strip_prefix(col: Column | str, prefix: str, fold_case: bool = True) -> Column:
    """Remove one leading ``prefix``; other values are unchanged (a prefix after a space stays).

    With ``fold_case`` the prefix matches in any letter case, as under a case-insensitive
    collation.
    """
    value = _c(col)
    head = F.substring(value, 1, len(prefix))
    starts = (F.upper(head) == prefix.upper()) if fold_case else (head == prefix)
    return F.when(starts, F.substring(value, len(prefix) + 1, 2147483647)).otherwise(value)


def match_key(col: Column | str, fold_case: bool = False) -> Column:
    """Normal form used to compare string keys: trailing U+0020 spaces never count.

    ``fold_case`` additionally ignores letter case.
    """
    key = F.rtrim(_c(col))
    return F.upper(key) if fold_case else key
