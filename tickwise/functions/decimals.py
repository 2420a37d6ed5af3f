"""Exact decimal arithmetic helpers.

Spark's ``round`` on decimals rounds half away from zero (Java HALF_UP), which is
the rounding the stored numeric columns use, so it is used throughout; ``bround``
(half even) never is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.symbols import strip_space

# A decimal number as text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def round_price(c: Column) -> Column:
    """Round half away from zero to 8 places and store as decimal(18,8)."""
    return F.round(c, 8).cast(schemas.PRICE)


def round_change(c: Column) -> Column:
    """Round half away from zero to 2 places as decimal(18,2); NULL when it does not fit."""
    return F.round(c, 2).try_cast(schemas.CHANGE)


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse text without surrounding white space as a decimal, rounded half away from zero to ``scale``.

    NULL when the text is not a decimal number or does not fit the type.
    """
    t = strip_space(text)
    dtype = f"decimal({precision},{scale})"
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def mean_difference_sign(sum_fast: Column, n_fast: Column, sum_slow: Column, n_slow: Column) -> Column:
    """Exact sign of ``sum_fast/n_fast - sum_slow/n_slow``; NULL when either mean is undefined.

    Compares ``sum_fast * n_slow`` with ``sum_slow * n_fast``. The sums are cast to
    decimal(26,8) and counts to decimal(10,0) first so the products keep all 8
    decimal places inside Spark's 38-digit limit; a rounded average would hide
    real ties and crosses.
    """
    sf = sum_fast.cast("decimal(26,8)")
    ss = sum_slow.cast("decimal(26,8)")
    nf = n_fast.cast("decimal(10,0)")
    ns = n_slow.cast("decimal(10,0)")
    diff = sf * ns - ss * nf
    defined = (n_fast > 0) & (n_slow > 0)
    return F.when(defined, F.signum(diff).cast("int"))
