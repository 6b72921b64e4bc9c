"""Validity intervals of versioned rows (type-2 history).

``next_start`` is the start of the following version of the same key.  Written naively it is
``lead(start) OVER (PARTITION BY key ORDER BY start)``, which sends every version of a key to
one task: a key holding a large share of all rows (NULL keys, a catch-all product) becomes
one huge task.  ``with_next_start`` computes the same column without that limit, in one
pipeline of two balanced shuffles:

1. rows are range-partitioned and sorted on (key, start, tie-breakers, row id), so a hot key
   is split across several contiguous partitions of bounded size;
2. each row learns its partition and whether it is the partition's first row from
   ``monotonically_increasing_id`` (partition index in the upper bits, position below);
3. every row stays in its partition, and each partition's first row is also copied into the
   previous partition, where it follows that partition's last rows in range order;
4. the lead is taken per (partition, key), a group no larger than one partition plus one
   row, and the copies are dropped.

The row id only breaks ties between rows equal in every ordering column, so it never
changes which values come out.  Range bounds are actual rows, so no partition but the last
is empty and every successor is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id: partition index << 33 | row position


def next_start(key: str, start: str, tie_breakers: tuple[str, ...] = ()) -> Column:
    """The ``start`` of the next row with the same ``key`` (NULL keys form one group),
    rows ordered by ``start`` with NULL first, then by ``tie_breakers``; NULL for the last.

    A plain window: fine when no key is large; see ``with_next_start`` otherwise.
    """
    order = [F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_breakers]]
    return F.lead(F.col(start)).over(Window.partitionBy(key).orderBy(*order))


def with_next_start(
    df: DataFrame,
    key: str,
    start: str,
    out: str,
    tie_breakers: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``out``, the ``next_start`` of every row, safe for keys of any size.

    ``partitions`` fixes the number of range partitions; by default adaptive execution sizes
    them to its advisory partition size (coalescing only merges neighbouring ranges, so the
    partitioning stays contiguous).  Each holds about ``rows / partitions`` rows whatever
    the key distribution.
    """
    order = [key, start, *tie_breakers, "_row_id"]
    ascending = [F.col(c).asc_nulls_first() for c in order]
    with_id = df.withColumn("_row_id", F.monotonically_increasing_id())
    ranged = (
        (with_id.repartitionByRange(partitions, *ascending) if partitions else with_id.repartitionByRange(*ascending))
        .sortWithinPartitions(*ascending)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    first = (F.col("_pos") - F.shiftleft(part, _POSITION_BITS)) == 0
    own = F.struct(part.alias("part"), F.lit(False).alias("copy"))
    previous = F.struct((part - 1).alias("part"), F.lit(True).alias("copy"))
    targets = F.when(first & (part > 0), F.array(own, previous)).otherwise(F.array(own))
    placed = ranged.withColumn("_target", F.explode(targets))

    within = Window.partitionBy(F.col("_target.part"), F.col(key)).orderBy(*ascending[1:])
    return (
        placed.withColumn(out, F.lead(F.col(start)).over(within))
        .where(~F.col("_target.copy"))
        .drop("_row_id", "_pos", "_target")
    )


def derive_validity(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    tie_breakers: tuple[str, ...] = (),
) -> DataFrame:
    """Set ``end`` to the day before the next version's start; NULL for the current version.

    Any ``end`` in the input is ignored.  Two versions starting on the same day leave the
    first with an end before its start, as the rule says.
    """
    with_next = with_next_start(df, key, start, "_next_start", tie_breakers)
    return with_next.withColumn(end, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")
