"""Moving averages and golden/death cross signals.

Frames count rows, not days: the frame of a bar is the bar itself and the
``fast - 1`` (or ``slow - 1``) bars before it, fewer at the start of a company's
history, and partial frames are averaged. A NULL close occupies a frame slot but
is not averaged.

Signals compare the exact averages, never the rounded ones: the sign of
``mean_fast - mean_slow`` is taken from cross-multiplied window sums. A golden
cross is fast above slow on this bar after fast at or below slow on the previous
bar; a death cross is the mirror. Equality never signals by itself, so signals
need not alternate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.decimals import mean_difference_sign, round_price
from tickwise.operators.bars import by_date
from tickwise.schemas import DEATH, GOLDEN


def _frame(length: int):
    if length < 1:
        raise ValueError(f"window length must be positive, got {length}")
    return by_date().rowsBetween(-(length - 1), Window.currentRow)


def average_columns(fast: int, slow: int, close: str = "price_close") -> dict[str, Column]:
    """Window sums, counts and rounded averages for one (fast, slow) pair."""
    c = F.col(close)
    wf, ws = _frame(fast), _frame(slow)
    return {
        "sum_fast": F.sum(c).over(wf),
        "n_fast": F.count(c).over(wf),
        "sum_slow": F.sum(c).over(ws),
        "n_slow": F.count(c).over(ws),
    }


def mean(total: Column, n: Column) -> Column:
    """Average rounded half away from zero to 8 places; NULL when nothing was averaged.

    The quotient keeps at least 18 decimal places before the final rounding, so
    for frames shorter than 10,000 rows it rounds exactly like the true mean.
    """
    return F.when(n > 0, round_price(total / n.cast("decimal(10,0)")))


def signal_from_trend(trend: Column, prev_trend: Column) -> Column:
    """'Golden Cross', 'Death Cross' or NULL from this and the previous bar's trend sign."""
    return (F.when((trend > 0) & (prev_trend <= 0), F.lit(GOLDEN))
            .when((trend < 0) & (prev_trend >= 0), F.lit(DEATH)))


def with_signals(bars: DataFrame, fast: int = 30, slow: int = 60, close: str = "price_close") -> DataFrame:
    """Add the indicator columns to counted bars.

    Adds ``bar_no`` (1-based position in the company's history), ``sma_fast``,
    ``sma_slow`` (rounded to 8 places), ``prev_sma_fast``, ``prev_sma_slow``,
    ``trend`` (exact sign of fast minus slow, NULL when either is undefined) and
    ``crossover_signal``.
    """
    cols = average_columns(fast, slow, close)
    out = bars.withColumns({
        "bar_no": F.row_number().over(by_date()),
        **cols,
    })
    out = out.withColumns({
        "sma_fast": mean(F.col("sum_fast"), F.col("n_fast")),
        "sma_slow": mean(F.col("sum_slow"), F.col("n_slow")),
        "trend": mean_difference_sign(F.col("sum_fast"), F.col("n_fast"), F.col("sum_slow"), F.col("n_slow")),
    }).drop("sum_fast", "n_fast", "sum_slow", "n_slow")
    out = out.withColumns({
        "prev_sma_fast": F.lag("sma_fast").over(by_date()),
        "prev_sma_slow": F.lag("sma_slow").over(by_date()),
        "prev_trend": F.lag("trend").over(by_date()),
    })
    return out.withColumn("crossover_signal", signal_from_trend(F.col("trend"), F.col("prev_trend"))).drop("prev_trend")
