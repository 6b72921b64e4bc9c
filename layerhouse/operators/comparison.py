"""Differences between two states of a table, and strings that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the rows of ``old`` into those of ``new``, as multisets.

    One row per distinct row of which the two hold different numbers of copies, with
    ``change`` (``added`` or ``removed``) and ``copies``, the difference.  NULL equals NULL.
    Both sides are counted in one shuffle, each task sending a repeated row once.
    """
    sides = old.withColumn("_copies", F.lit(-1)).unionByName(new.withColumn("_copies", F.lit(1)))
    changed = sides.groupBy(*old.columns).agg(F.sum("_copies").alias("_more")).where("_more != 0")
    change = F.when(F.col("_more") > 0, "added").otherwise("removed")
    return changed.select(*old.columns, change.alias("change"), F.abs("_more").alias("copies"))


def _shortened(text: Column) -> Column:
    """The text itself and every text that lacks one of its characters."""
    without = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)),
    )
    return F.array_distinct(F.concat(F.array(text), without))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of texts that differ by one character inserted, deleted or replaced.

    ``left`` and ``right`` have one string column each, whose names the result keeps.  Two
    such texts share a form that lacks at most one character, so the sides meet on these
    forms instead of comparing every text with every other.
    """
    a, b = left.columns[0], right.columns[0]
    forms_a = left.distinct().select(a, F.explode(_shortened(F.col(a))).alias("_form"))
    forms_b = right.distinct().select(b, F.explode(_shortened(F.col(b))).alias("_form"))
    return forms_a.join(forms_b, "_form").where(F.levenshtein(a, b) == 1).select(a, b).distinct()
