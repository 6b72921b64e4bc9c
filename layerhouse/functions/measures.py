"""Sales measures: the consistency rule and the simultaneous repair of amount and price.

The measures are 32-bit integers.  Products are formed in 64 bits and narrowed with
``try_cast``, so a value outside the integer range becomes NULL instead of failing a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sales_inconsistent(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """True when sales differ from quantity * price (no absolute value) or any of the three is
    NULL, zero or negative.  Never NULL."""
    s, q, p = _c(sales), _c(quantity), _c(price)
    return (
        s.isNull()
        | q.isNull()
        | p.isNull()
        | (s <= 0)
        | (q <= 0)
        | (p <= 0)
        | (s.cast("long") != q.cast("long") * p.cast("long"))
    )


def repaired_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Sales amount after repair, computed from the original values.

    ``quantity * abs(price)`` when sales are NULL, not positive, or differ from that product
    (a comparison with NULL is not a difference); otherwise the original sales.
    """
    s, q, p = _c(sales), _c(quantity), _c(price)
    expected = (q.cast("long") * F.abs(p.cast("long"))).try_cast("int")
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repaired_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Unit price after repair, computed from the original values.

    When the price is NULL or not positive it becomes the original sales divided by quantity
    as integers, truncated toward zero (NULL when quantity is 0 or an operand is NULL);
    otherwise the original price.
    """
    s, q, p = _c(sales), _c(quantity), _c(price)
    return F.when(p.isNull() | (p <= 0), int_divide(s, q)).otherwise(p)


def int_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero, as an INT; NULL for a zero or NULL denominator.

    ``n - n % d`` is the truncated multiple of ``d`` (``%`` keeps the dividend's sign), so the
    division below is exact.
    """
    n = _c(numerator)
    d = F.nullif(_c(denominator), F.lit(0))
    return ((n - n % d) / d).try_cast("int")
