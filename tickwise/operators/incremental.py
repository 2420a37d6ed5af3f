"""Refreshing derived columns after a load without recomputing whole histories.

What a new bar needs from its company's past fits into a small state: the last ``slow``
counted bars, for the averages, and the crosses whose leg is still open. New bars get
their derived columns from it, and a new cross closes the open legs it ends. No other
stored row can change as long as new bars come after all stored ones. Now and then they
don't, as when stored history ran past the company's mark; such companies are
recomputed for each run and compared with the run before.

Every function takes bars with ``run``, the number of the run that appended them, and
0 for bars stored before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators.bars import counted_bars
from tickwise.operators.enrich import DERIVED, STORED, derived_columns, enrich_history
from tickwise.operators.indicators import with_signals
from tickwise.operators.legs import later, newest_first, with_next_crosses
from tickwise.schemas import DEATH, GOLDEN

TAIL = "array<struct<history_id:bigint,price_date:date,price_close:decimal(18,8)>>"
OPEN = ("array<struct<history_id:bigint,price_date:date,price_close:decimal(18,8),sma_fast:decimal(18,8),"
        "sma_slow:decimal(18,8),crossover_signal:string>>")
CHANGE_COLUMNS = ["run", "history_id", "change", "company_id", "price_date", *DERIVED]

_CROSS = ["history_id", "price_date", "price_close", "sma_fast", "sma_slow", "crossover_signal"]


def _open_leg() -> Column:
    signal = F.col("crossover_signal")
    return ((signal == GOLDEN) & F.col("next_death").isNull()) | ((signal == DEATH) & F.col("next_golden").isNull())


def _state(bars: DataFrame, crosses: DataFrame, slow: int) -> DataFrame:
    """One row per company: its last ``slow`` bars and its open crosses (at most one company's calendar)."""
    last = (bars.withColumn("_n", F.row_number().over(newest_first())).where(F.col("_n") <= slow).groupBy("company_id")
            .agg(F.sort_array(F.collect_list(F.struct("history_id", "price_date", "price_close"))).cast(TAIL).alias("tail")))
    open_ = crosses.where(_open_leg()).groupBy("company_id").agg(F.collect_list(F.struct(*_CROSS)).cast(OPEN).alias("open"))
    return last.join(open_, "company_id", "left").select("company_id", "tail", F.coalesce("open", F.array().cast(OPEN)).alias("open"))


def refresh_state(history: DataFrame, fast: int = 30, slow: int = 60) -> DataFrame:
    """The state of every company in ``history``, computed from all its bars."""
    bars = counted_bars(history.select("history_id", "company_id", "price_date", "price_close"))
    return _state(bars, with_next_crosses(with_signals(bars, fast, slow)), slow)


def overlapping(new: DataFrame, state: DataFrame) -> DataFrame:
    """Companies with a new bar on or before their last stored day."""
    first = new.groupBy("company_id").agg(F.min("price_date").alias("first"))
    return first.join(state, "company_id").where(F.col("first") <= F.array_max(F.col("tail.price_date"))).select("company_id")


def appended_changes(new: DataFrame, state: DataFrame, fast: int = 30, slow: int = 60) -> tuple[DataFrame, DataFrame]:
    """What ``new`` bars, all later than those in ``state``, add and change; and the state after them.

    A new bar is a row of its own run ('added'). A cross whose leg a later run closes
    is another row of that run ('changed').
    """
    known = new.select("company_id").distinct().join(state, "company_id", "left")
    bar = ["company_id", "run", "history_id", "price_date", "price_close"]
    old = known.select("company_id", F.explode("tail").alias("b")).select("company_id", F.lit(0).cast("bigint").alias("run"), "b.*")
    bars = old.select(*bar).unionByName(new.select(*bar))
    signals = with_signals(bars, fast, slow).where("run > 0").select("company_id", "run", *_CROSS)
    waiting = known.select("company_id", F.explode("open").alias("b")).select("company_id", F.lit(0).cast("bigint").alias("run"), "b.*")
    end = F.struct(F.col("price_date").alias("date"), F.col("price_close").alias("price"), "run")
    next_ = lambda kind: F.last(F.when(F.col("crossover_signal") == kind, end), ignorenulls=True).over(later())
    crosses = signals.unionByName(waiting).withColumns({"next_death": next_(DEATH), "next_golden": next_(GOLDEN)})
    closed = F.when(F.col("crossover_signal") == GOLDEN, F.col("next_death.run")).when(
        F.col("crossover_signal") == DEATH, F.col("next_golden.run"))
    times = F.array(
        F.when(F.col("run") > 0, F.struct(F.col("run").alias("at"), F.lit("added").alias("change"), F.coalesce(closed <= F.col("run"), F.lit(False)).alias("leg"))),
        F.when(closed > F.col("run"), F.struct(closed.alias("at"), F.lit("changed").alias("change"), F.lit(True).alias("leg"))))
    rows = crosses.withColumn("t", F.explode(F.filter(times, lambda t: t.isNotNull()))).withColumns(
        {"run": F.col("t.at"), "change": F.col("t.change"), **{c: F.when(F.col("t.leg"), F.col(c)) for c in ("next_death", "next_golden")}})
    changes = rows.select("run", "history_id", "change", "company_id", "price_date", *[v.alias(k) for k, v in derived_columns().items()])
    return changes, _state(bars, crosses, slow)


def recomputed_changes(history: DataFrame, fast: int = 30, slow: int = 60) -> DataFrame:
    """The same rows by computing each company's whole history anew for every run that appended to it.

    ``history`` has all bars with their ``run``. Each run's version of the history is
    compared with the one before.
    """
    runs = history.select("company_id", F.col("run").alias("at")).distinct()
    runs = runs.unionByName(runs.select("company_id", F.lit(0).cast("bigint").alias("at"))).distinct()
    versions = history.join(runs, "company_id").where(F.col("run") <= F.col("at")).withColumn("company_id", F.struct("company_id", "at"))
    rows = enrich_history(versions, fast, slow).select(
        F.col("company_id.at").alias("run"), "history_id", F.col("company_id.company_id").alias("company_id"), "price_date",
        F.struct(*DERIVED).alias("now"))
    before = Window.partitionBy("company_id", "history_id").orderBy("run")
    rows = rows.withColumns({"was": F.lag("now").over(before), "n": F.row_number().over(before)})
    return (rows.where((F.col("run") > 0) & ((F.col("n") == 1) | ~F.col("now").eqNullSafe(F.col("was"))))
            .withColumn("change", F.when(F.col("n") == 1, "added").otherwise("changed")).select(*CHANGE_COLUMNS[:5], "now.*"))


def apply_changes(enriched: DataFrame, bars: DataFrame, changes: DataFrame) -> DataFrame:
    """An enriched history after ``changes``: added rows come with their ``bars``, the last change of a row counts."""
    last = changes.groupBy("history_id").agg(F.max_by(F.struct(*DERIVED), "run").alias("new"))
    rows = enriched.unionByName(bars.select(*STORED, *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DERIVED_FIELDS]))
    return rows.join(last, "history_id", "left").select(
        *STORED, *[F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in DERIVED])
