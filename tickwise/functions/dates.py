"""Date helpers: strict day keys and weekday arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.symbols import strip_space

DAY_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A Monday used as the origin for weekday counting.
MONDAY = "1970-01-05"


def parse_day_key(day_key: Column) -> Column:
    """A real calendar date written YYYY-MM-DD (after trimming), else NULL."""
    t = strip_space(day_key)
    return F.when(t.rlike(DAY_KEY), t.try_cast("date"))


def _weekdays_before(d: Column) -> Column:
    """Number of Monday-to-Friday days in [MONDAY, d), negative before it."""
    n = F.datediff(d, F.lit(MONDAY).cast("date"))
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    return weeks * 5 + F.least(rest, F.lit(5))


def weekdays_between(first: Column, last: Column) -> Column:
    """Count of weekdays in the closed range [first, last]; 0 when empty."""
    return F.greatest(_weekdays_before(F.date_add(last, 1)) - _weekdays_before(first), F.lit(0)).cast("int")


def next_weekday_after(d: Column) -> Column:
    nxt = F.date_add(d, 1)
    dow = F.dayofweek(nxt)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_add(nxt, 2)).when(dow == 1, F.date_add(nxt, 1)).otherwise(nxt)


def previous_weekday_before(d: Column) -> Column:
    prv = F.date_sub(d, 1)
    dow = F.dayofweek(prv)
    return F.when(dow == 1, F.date_sub(prv, 2)).when(dow == 7, F.date_sub(prv, 1)).otherwise(prv)
