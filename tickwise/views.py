"""SQL access: the indicator and leg results registered as temporary views.

After ``register_views(spark, folder)`` the same results can be queried by name
with ``spark.sql``:

- ``full_detail``: one row per counted bar with ``sma30``, ``sma60``, the
  previous bar's averages (``prev_sma30``, ``prev_sma60``) and
  ``crossover_signal``;
- ``price_changes_golden``: golden legs (buy at a golden cross, sell at the next
  death cross);
- ``price_changes_death``: death legs (sell at a death cross, buy back at the
  next golden cross);
- ``stock_company`` and ``stock_price_history``: the stored tables.

The views are lazy plans, so a query over them is optimised as one plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickwise.operators import legs
from tickwise.operators.bars import counted_bars
from tickwise.operators.indicators import with_signals
from tickwise.sources import tables


def register_views(spark: SparkSession, root: str, fast: int = 30, slow: int = 60) -> list[str]:
    history = tables.bar_history(spark, root)
    signals = with_signals(counted_bars(history), fast, slow)
    crosses = legs.with_next_crosses(signals)
    views = {
        "stock_company": tables.firms(spark, root),
        "stock_price_history": history,
        "full_detail": signals.select(
            "company_id", "price_date", "price_close",
            F.col("sma_fast").alias("sma30"), F.col("sma_slow").alias("sma60"),
            F.col("prev_sma_fast").alias("prev_sma30"), F.col("prev_sma_slow").alias("prev_sma60"),
            "crossover_signal"),
        "price_changes_golden": legs.golden_legs(crosses),
        "price_changes_death": legs.death_legs(crosses),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
