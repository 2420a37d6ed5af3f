"""The enriched history: stored bars plus the 13 derived columns, recomputed.

Every derived value is computed from the raw bars on each run, so a signal a
split or a correction has moved never leaves a stale leg behind. A repeated
(company_id, price_date) row that does not count keeps its stored columns and
gets NULL in all derived ones.

The counted bars (copies collapsed before the company shuffle) carry all stored
columns and become rows of the result as they are. Only the rows that repeat a
day are looked up again, through the list of such days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators.bars import counted_bars
from tickwise.operators.indicators import with_signals
from tickwise.operators.legs import percent_change, price_change, with_next_crosses
from tickwise.schemas import DEATH, GOLDEN

STORED = [f.name for f in schemas.BAR_HISTORY.fields]
DERIVED = [f.name for f in schemas.DERIVED_FIELDS]


def _when(cond: Column, value: Column, dtype) -> Column:
    return F.when(cond, value).try_cast(dtype)  # one absurd price gives a NULL instead of stopping the run


def derived_columns() -> dict[str, Column]:
    """The 13 derived columns over a frame from ``with_next_crosses``."""
    price = schemas.PRICE
    close = F.col("price_close")
    is_golden = (F.col("crossover_signal") == GOLDEN) & F.col("next_death").isNotNull()
    is_death = (F.col("crossover_signal") == DEATH) & F.col("next_golden").isNotNull()
    d_end, g_end = F.col("next_death.price"), F.col("next_golden.price")
    return {
        "sma30": F.col("sma_fast"),
        "sma60": F.col("sma_slow"),
        "crossover_signal": F.col("crossover_signal"),
        "golden_cross_start_price": _when(is_golden, close, price),
        "golden_cross_end_price": _when(is_golden, d_end, price),
        "golden_cross_end_date": _when(is_golden, F.col("next_death.date"), "date"),
        "golden_cross_price_change": _when(is_golden, price_change(close, d_end), price),
        "golden_cross_price_change_percentage": _when(is_golden, percent_change(close, d_end), price),
        "death_cross_start_price": _when(is_death, close, price),
        "death_cross_end_price": _when(is_death, g_end, price),
        "death_cross_end_date": _when(is_death, F.col("next_golden.date"), "date"),
        "death_cross_price_change": _when(is_death, price_change(g_end, close), price),
        "death_cross_price_change_percentage": _when(is_death, percent_change(g_end, close), price),
    }


def enrich_counted(bars: DataFrame, fast: int = 30, slow: int = 60) -> DataFrame:
    """Counted bars (any extra columns kept) with the 13 derived columns."""
    crosses = with_next_crosses(with_signals(bars, fast, slow))
    keep = [c for c in bars.columns if c not in DERIVED]
    return crosses.select(*keep, *[v.alias(k) for k, v in derived_columns().items()])


def enrich_history(history: DataFrame, fast: int = 30, slow: int = 60) -> DataFrame:
    """One row per history row, stored columns unchanged, derived columns recomputed."""
    stored = history.select(*STORED)
    counted = enrich_counted(counted_bars(stored), fast, slow).select(*STORED, *DERIVED)
    # Rows that repeat a day without counting are found through the few days that repeat.
    repeated = (stored.groupBy("company_id", "price_date").agg(F.max("history_id").alias("_kept"), F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(F.col("company_id").alias("_c"), F.col("price_date").alias("_d"), "_kept"))
    same_day = F.col("company_id").eqNullSafe(F.col("_c")) & F.col("price_date").eqNullSafe(F.col("_d"))
    others = (stored.join(repeated, same_day & (F.col("history_id") != F.col("_kept")))
              .select(*STORED, *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DERIVED_FIELDS]))
    return counted.unionByName(others)
