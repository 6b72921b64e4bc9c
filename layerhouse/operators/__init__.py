"""``DataFrame -> DataFrame`` building blocks shared by the warehouse jobs."""

from layerhouse.operators.asof import asof_join
from layerhouse.operators.checks import (
    find_orphans,
    key_duplicates,
    untrimmed_values,
)
from layerhouse.operators.dedup import drop_null_keys, keep_latest
from layerhouse.operators.profiles import approx_column_profile, distinct_values, distinct_values_by_column
from layerhouse.operators.validity import derive_validity, with_next_start

__all__ = [
    "approx_column_profile",
    "asof_join",
    "derive_validity",
    "distinct_values",
    "distinct_values_by_column",
    "drop_null_keys",
    "find_orphans",
    "keep_latest",
    "key_duplicates",
    "untrimmed_values",
    "with_next_start",
]
