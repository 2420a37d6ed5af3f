"""Golden and death legs: pair each cross with the next opposite cross.

A golden leg buys at a golden cross and sells at the same company's earliest
strictly later death cross; a death leg is the mirror. This is a forward as-of
join, written as one newest-first window per company: the nearest later cross of
each kind is the last non-NULL value over all strictly later bars. Spark runs a
growing frame in one pass, so the cost is linear in a company's bars and there is
no self-join, inequality join or nested loop. Date, close and bar number travel
in one struct so a NULL close can never be borrowed from another bar.

Both leg kinds measure from the golden price to the death price, as the stored
views always did: ``price_change = death - golden`` and
``percent_change = (death - golden) / golden * 100``, each rounded half away from
zero to 2 places from the unrounded difference; the percentage is NULL when the
golden price is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.decimals import round_change
from tickwise.schemas import DEATH, GOLDEN


def newest_first():
    return Window.partitionBy("company_id").orderBy(F.col("price_date").desc())


def later():
    """All strictly later bars of the company, newest first."""
    return newest_first().rowsBetween(Window.unboundedPreceding, -1)


def up_to_now():
    return newest_first().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _bar_struct() -> Column:
    return F.struct(F.col("price_date").alias("date"), F.col("price_close").alias("price"),
                    F.col("bar_no").alias("bar_no"))


def next_cross(kind: str, signal: str = "crossover_signal") -> Column:
    """The nearest strictly later bar carrying ``kind``, as struct(date, price, bar_no)."""
    return F.last(F.when(F.col(signal) == kind, _bar_struct()), ignorenulls=True).over(later())


def with_next_crosses(signals: DataFrame) -> DataFrame:
    """Add ``next_golden``, ``next_death``, ``last_bar`` (the company's newest bar) and ``bars_after``."""
    return signals.withColumns({
        "next_death": next_cross(DEATH),
        "next_golden": next_cross(GOLDEN),
        "last_bar": F.first(_bar_struct()).over(up_to_now()),
        "bars_after": (F.row_number().over(newest_first()) - 1).cast("long"),
    })


def price_change(golden_price: Column, death_price: Column) -> Column:
    return round_change(death_price - golden_price)


def percent_change(golden_price: Column, death_price: Column) -> Column:
    ratio = F.try_divide(death_price - golden_price, golden_price)
    return F.when(golden_price != 0, round_change(ratio * 100))


def golden_legs(crosses: DataFrame) -> DataFrame:
    """One row per golden cross that has a later death cross (input from ``with_next_crosses``)."""
    g, d = F.col("price_close"), F.col("next_death.price")
    return (crosses.where((F.col("crossover_signal") == GOLDEN) & F.col("next_death").isNotNull())
            .select("company_id",
                    F.col("price_date").alias("golden_date"),
                    F.col("next_death.date").alias("death_date"),
                    g.alias("golden_price"),
                    d.alias("death_price"),
                    price_change(g, d).alias("price_change"),
                    percent_change(g, d).alias("percent_change")))


def death_legs(crosses: DataFrame) -> DataFrame:
    """One row per death cross that has a later golden cross (input from ``with_next_crosses``)."""
    g, d = F.col("next_golden.price"), F.col("price_close")
    return (crosses.where((F.col("crossover_signal") == DEATH) & F.col("next_golden").isNotNull())
            .select("company_id",
                    F.col("price_date").alias("death_date"),
                    F.col("next_golden.date").alias("golden_date"),
                    g.alias("golden_price"),
                    d.alias("death_price"),
                    price_change(g, d).alias("price_change"),
                    percent_change(g, d).alias("percent_change")))


def golden_legs_with_bars(crosses: DataFrame) -> DataFrame:
    """Golden legs plus ``bars_held``: counted bars after the golden date up to the death date."""
    g, d = F.col("price_close"), F.col("next_death.price")
    return (crosses.where((F.col("crossover_signal") == GOLDEN) & F.col("next_death").isNotNull())
            .select("company_id",
                    F.col("price_date").alias("golden_date"),
                    F.col("next_death.date").alias("death_date"),
                    price_change(g, d).alias("price_change"),
                    percent_change(g, d).alias("percent_change"),
                    (F.col("next_death.bar_no") - F.col("bar_no")).cast("long").alias("bars_held")))
