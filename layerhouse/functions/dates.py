"""Date handling: integer ``yyyyMMdd`` keys and timestamps without time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_from_key(key: Column | str, strict: bool = False) -> Column:
    """Integer ``yyyyMMdd`` key to a date.

    The key's decimal text must have exactly eight characters and be a real calendar date;
    0, other lengths, negative keys, impossible dates (``20230230``) and NULL give NULL.
    With ``strict``, an eight-character key that is not a date fails the query instead.
    """
    text = _c(key).cast("string")
    parse = F.to_date(text, "yyyyMMdd") if strict else F.try_to_date(text, "yyyyMMdd")
    return F.when(F.length(text) == 8, parse)


def date_key_malformed(key: Column | str) -> Column:
    """True for keys that are 0 or below or whose decimal text is not eight characters long.

    NULL keys give NULL (not flagged); eight-character impossible dates are not flagged either.
    """
    k = _c(key)
    return (k <= 0) | (F.length(k.cast("string")) != 8)


def as_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A fixed instant (the run's clock) as a ``TIMESTAMP_NTZ`` literal.

    ISO text is cast rather than converted so neither the host nor the session time zone
    shifts it.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
