"""Counted bars: one bar per company and day.

The stored history may repeat a (company_id, price_date) pair, either as a plain
copy under a new history_id or with slightly different prices. Only the row with
the largest history_id counts.

Copies are collapsed by a partial aggregate on (company_id, price_date) before
anything is shuffled, so even a day copied millions of times leaves each map
task as one row. After that a company's series is bounded by the trading
calendar (one counted bar per day), so the per-company windows that follow stay
small however much the table grows; growth comes from more companies, which
spread across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def by_company():
    return Window.partitionBy("company_id")


def by_date():
    """Each company's bars in date order."""
    return by_company().orderBy("price_date")


def counted_bars(history: DataFrame, priority=None) -> DataFrame:
    """The counted bars of a history, one per (company_id, price_date).

    ``priority`` orders the candidates of one day (default: history_id); the
    greatest wins. The pick is a map-side-combinable ``max_by``; with the
    default priority the history must carry ``history_id``.
    """
    rest = [c for c in history.columns if c not in ("company_id", "price_date")]
    if priority is None:
        # history_id never repeats, so one pick per column still takes every value
        # from the same row; separate picks let the optimizer drop the columns a
        # query never reads (down to the scan) and keep the aggregate hash-based.
        picks = [F.max("history_id").alias(c) if c == "history_id" else F.max_by(c, "history_id").alias(c)
                 for c in rest]
        return history.groupBy("company_id", "price_date").agg(*picks).select("company_id", "price_date", *rest)
    best = F.max_by(F.struct(*rest), priority)
    return (history.groupBy("company_id", "price_date").agg(best.alias("_bar"))
            .select("company_id", "price_date", *[F.col("_bar")[c].alias(c) for c in rest]))
