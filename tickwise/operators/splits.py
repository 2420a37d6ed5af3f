"""Stock-split back-adjustment, always derived from the raw stored prices.

A split on day ``d`` with ratio ``r`` divides the four prices of every earlier
bar by ``r``; the split day and later are unchanged, volume never changes. With
several later splits the divisions apply oldest first and each one is rounded
half away from zero to 8 places, as a stored decimal(18,8) column would be after
each update; dividing once by the product of the ratios can differ in the last
place. Because the raw bars are never overwritten, rerunning the adjustment is
safe and never divides twice.

Each company's recorded splits are one short, sorted array joined to its bars
on company_id (the same key the indicator windows partition on), and the fold
runs as a higher-order ``aggregate`` over the splits dated after each bar.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators.bars import by_date
from tickwise.operators.indicators import average_columns, signal_from_trend
from tickwise.functions.decimals import mean_difference_sign

PRICES = schemas.BAR_COLUMNS


def divide_price(price: Column, ratio: Column) -> Column:
    """``price / ratio`` rounded half away from zero to 8 places; NULL if it no longer fits."""
    return F.round(price / ratio, 8).try_cast(schemas.PRICE)


def split_single(history: DataFrame, company_id: int, split_date: str, ratio) -> DataFrame:
    """Adjust one company's prices dated strictly before ``split_date`` by one ratio.

    Not idempotent by nature: applying it twice divides twice.
    """
    r = F.lit(Decimal(str(ratio))).cast(schemas.PRICE)
    before = (F.col("company_id") == F.lit(company_id)) & (F.col("price_date") < F.lit(split_date).cast("date"))
    return history.withColumns({c: F.when(before, divide_price(F.col(c), r)).otherwise(F.col(c)) for c in PRICES})


def valid_splits(splits: DataFrame) -> DataFrame:
    """Recorded splits with a positive ratio, identical rows counted once."""
    return splits.where(F.col("ratio") > 0).select("company_id", "split_date", "ratio").distinct()


def split_arrays(splits: DataFrame) -> DataFrame:
    """One row per company: its valid splits sorted by (split_date, ratio)."""
    return valid_splits(splits).groupBy("company_id").agg(
        F.sort_array(F.collect_list(F.struct("split_date", "ratio"))).alias("splits"))


def adjust_column(price: Column, splits: Column, day: Column) -> Column:
    """Fold the splits dated after ``day`` over ``price``, oldest first, rounding each step."""
    later = F.filter(splits, lambda s: s["split_date"] > day)
    return F.aggregate(later, price.cast(schemas.PRICE), lambda acc, s: divide_price(acc, s["ratio"]))


def _with_split_arrays(history: DataFrame, splits: DataFrame) -> tuple[DataFrame, Column]:
    empty = F.array().cast("array<struct<split_date:date,ratio:decimal(18,8)>>")
    return history.join(split_arrays(splits), "company_id", "left"), F.coalesce(F.col("splits"), empty)


def split_compound(history: DataFrame, splits: DataFrame) -> DataFrame:
    """Every stored row with its four prices back-adjusted for all later valid splits."""
    joined, s = _with_split_arrays(history, splits)
    out = joined.withColumns({c: adjust_column(F.col(c), s, F.col("price_date")) for c in PRICES})
    return out.select(*history.columns)


def with_adjusted_close(history: DataFrame, splits: DataFrame, name: str = "adjusted_close") -> DataFrame:
    """The stored rows unchanged plus the split-adjusted close, in the same pass."""
    joined, s = _with_split_arrays(history, splits)
    return joined.withColumn(name, adjust_column(F.col("price_close"), s, F.col("price_date"))).select(
        *history.columns, name)


def moved_crosses(bars: DataFrame, adjusted_close: str = "adjusted_close", fast: int = 30, slow: int = 60) -> DataFrame:
    """Counted bars whose cross signal differs between raw and adjusted closes (NULL counts)."""
    raw = average_columns(fast, slow, "price_close")
    adj = average_columns(fast, slow, adjusted_close)
    out = bars.withColumns({
        "t_raw": mean_difference_sign(raw["sum_fast"], raw["n_fast"], raw["sum_slow"], raw["n_slow"]),
        "t_adj": mean_difference_sign(adj["sum_fast"], adj["n_fast"], adj["sum_slow"], adj["n_slow"]),
    })
    out = out.withColumns({
        "raw_signal": signal_from_trend(F.col("t_raw"), F.lag("t_raw").over(by_date())),
        "adjusted_signal": signal_from_trend(F.col("t_adj"), F.lag("t_adj").over(by_date())),
    })
    return (out.where(~F.col("raw_signal").eqNullSafe(F.col("adjusted_signal")))
            .select("company_id", "price_date", "raw_signal", "adjusted_signal"))


def split_fit(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Each valid split against the raw closes just before and on-or-after its day.

    Splits are interleaved with the company's counted bars in one stream per
    company; the neighbouring bars are the last non-NULL bar on each side, read
    from two growing windows (oldest-first and newest-first), so no bar is ever
    paired with more than its neighbours.
    """
    bar = F.struct(F.col("d").alias("date"), F.col("close").alias("close"))
    b = bars.select("company_id", F.col("price_date").alias("d"), F.col("price_close").alias("close"),
                    F.lit(None).cast(schemas.PRICE).alias("ratio"), F.lit(False).alias("is_split"))
    s = valid_splits(splits).select("company_id", F.col("split_date").alias("d"),
                                    F.lit(None).cast(schemas.PRICE).alias("close"), "ratio",
                                    F.lit(True).alias("is_split"))
    rows = b.unionByName(s)
    # Oldest first with a split before same-day bars: strictly earlier bars precede it.
    up = Window.partitionBy("company_id").orderBy(F.col("d"), F.col("is_split").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    # Newest first with same-day bars before the split: bars on or after it precede it.
    down = Window.partitionBy("company_id").orderBy(F.col("d").desc(), F.col("is_split")).rowsBetween(
        Window.unboundedPreceding, -1)
    only_bar = F.when(~F.col("is_split"), bar)
    out = rows.withColumns({
        "before": F.last(only_bar, ignorenulls=True).over(up),
        "after": F.last(only_bar, ignorenulls=True).over(down),
    }).where("is_split")
    bc, ac = F.col("before.close"), F.col("after.close")
    implied = F.when(ac != 0, bc.cast("double") / ac.cast("double"))
    return out.select("company_id", F.col("d").alias("split_date"), "ratio",
                      F.col("before.date").alias("before_date"), bc.alias("before_close"),
                      F.col("after.date").alias("after_date"), ac.alias("after_close"),
                      implied.alias("implied_ratio"))


def split_event_checks(splits: DataFrame, firms: DataFrame, history: DataFrame) -> DataFrame:
    """Recorded splits that cannot be right, one row per distinct split and broken rule."""
    distinct = splits.groupBy("company_id", "split_date", "ratio").agg(F.count(F.lit(1)).alias("copies"))
    span = history.groupBy("company_id").agg(F.min("price_date").alias("first_day"),
                                              F.max("price_date").alias("last_day"))
    days = distinct.select("company_id", F.col("split_date").alias("price_date")).distinct()
    traded = (history.select("company_id", "price_date").join(days, ["company_id", "price_date"], "left_semi")
              .distinct().select("company_id", F.col("price_date").alias("split_date"), F.lit(True).alias("traded")))
    known = firms.select("company_id", F.lit(True).alias("known")).distinct()
    d = (distinct.join(span, "company_id", "left").join(traded, ["company_id", "split_date"], "left")
         .join(known, "company_id", "left"))
    sd = F.col("split_date")
    within = (sd > F.col("first_day")) & (sd <= F.col("last_day"))
    rules = F.array(
        F.when(F.col("copies") > 1, F.lit("repeated")),
        F.when(F.col("ratio") <= 0, F.lit("ratio_not_positive")),
        F.when(F.col("ratio") == 1, F.lit("ratio_one")),
        F.when(F.col("known").isNull(), F.lit("unknown_company")),
        F.when(sd <= F.col("first_day"), F.lit("before_history")),
        F.when(sd > F.col("last_day"), F.lit("after_history")),
        F.when(within & F.col("traded").isNull(), F.lit("no_trading_day")),
    )
    return (d.select("company_id", "split_date", "ratio", "copies",
                     F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
            .select("company_id", "split_date", "ratio", "rule", "copies"))


def split_detection(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Price jumps between a close and the next open that look like a split, and whether one is recorded.

    A jump looks like a split when close / open is within 5 % of 1.5, of a whole number
    from 2 up, or of the reciprocal of one of these. Only the whole numbers on both sides
    of the jump can be nearest. Distances are compared in integer units of 1e-8,
    so a jump at exactly 5 % counts; the smaller ratio wins ties.
    """
    before = by_date().rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("price_close") > 0, F.struct(F.col("price_date").alias("date"), F.col("price_close").alias("close")))
    units = lambda price: (price * 100_000_000).cast("bigint")
    jumps = (bars.select("company_id", "price_date", "price_open", F.last(priced, ignorenulls=True).over(before).alias("prev"))
             .where((F.col("price_open") > 0) & F.col("prev").isNotNull())
             .select("*", units(F.col("prev.close")).alias("c"), units(F.col("price_open")).alias("o"))
             .withColumn("k", F.expr("greatest(c, o) div least(c, o)")))
    # Distances never exceed a twentieth of the price they are measured by, so products fit into 64 bits.
    whole = F.expr("""
        CASE WHEN c >= o THEN CASE WHEN k < 2 OR (c - o * k) * (k + 1) > (o * (k + 1) - c) * k THEN k + 1 ELSE k END
             ELSE CASE WHEN k < 2 OR c * (k + 1) - o <= o - c * k THEN k + 1 ELSE k END END""")
    found = jumps.withColumn("w", whole).withColumn("ratio", F.expr("""
        CASE WHEN c >= o AND abs(2 * c - 3 * o) <= 3 * o div 20 THEN 1.5D
             WHEN c >= o AND abs(c - o * w) <= o * w div 20 THEN double(w)
             WHEN c < o AND abs(3 * c - 2 * o) <= 2 * o div 20 THEN 1 / 1.5D
             WHEN c < o AND abs(c * w - o) <= o div 20 THEN 1 / double(w) END""")).where("ratio is not null")
    joined, recorded = _with_split_arrays(found, splits)
    between = lambda s: (s["split_date"] > F.col("prev.date")) & (s["split_date"] <= F.col("price_date")) & (s["ratio"] != 1)
    return joined.select(
        "company_id", "price_date", F.col("prev.date").alias("prev_date"), F.col("prev.close").alias("prev_close"), "price_open",
        (F.col("prev.close").cast("double") / F.col("price_open").cast("double")).alias("factor"), "ratio",
        F.exists(recorded, between).alias("recorded"))
