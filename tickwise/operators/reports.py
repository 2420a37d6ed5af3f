"""Reports over counted bars, cross signals and legs.

Every per-company report reuses the company hash partitioning of the indicator
plan, so its grouping adds no shuffle. Market-wide reports (per day, per year,
per bucket) aggregate partially on the map side before their small shuffle, so a
hot day or year never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.decimals import mean_difference_sign
from tickwise.functions.symbols import clean_symbol
from tickwise.operators.bars import by_date
from tickwise.operators.indicators import signal_from_trend
from tickwise.operators.legs import later, percent_change, price_change
from tickwise.schemas import DEATH, GOLDEN

def mean_as_double(c: Column) -> Column:
    """Mean of the non-NULL values as a double: an exact decimal sum divided by the count.

    Spark's decimal ``avg`` stops at 6 extra places, which is visible in a double.
    """
    return F.when(F.count(c) > 0, F.sum(c).cast("double") / F.count(c))


SIGNAL_COLUMNS = ["company_id", "price_date", "price_close", "sma_fast", "sma_slow",
                  "prev_sma_fast", "prev_sma_slow", "crossover_signal"]


def moving_averages(signals: DataFrame) -> DataFrame:
    return signals.select("company_id", "price_date", "price_close", "sma_fast", "sma_slow")


def crossover_signals(signals: DataFrame) -> DataFrame:
    return signals.select(*SIGNAL_COLUMNS)


def open_crosses(crosses: DataFrame) -> DataFrame:
    """Signals with no later opposite cross: the positions still open."""
    sig = F.col("crossover_signal")
    still_open = ((sig == GOLDEN) & F.col("next_death").isNull()) | ((sig == DEATH) & F.col("next_golden").isNull())
    return crosses.where(still_open).select(
        "company_id", "price_date", "crossover_signal", "price_close",
        F.col("last_bar.date").alias("last_date"),
        F.col("last_bar.price").alias("last_close"),
        F.col("bars_after").alias("bars_since"))


def latest_signal(crosses: DataFrame) -> DataFrame:
    """Per company: its newest cross, how many bars ago, and the trend on its last bar."""
    has_signal = F.col("crossover_signal").isNotNull()
    newest = F.max_by(
        F.when(has_signal, F.struct(F.col("price_date").alias("date"), F.col("crossover_signal").alias("signal"),
                                    F.col("price_close").alias("close"), F.col("bars_after").alias("after"))),
        F.when(has_signal, F.col("price_date")))
    last_trend = F.max_by(F.col("trend"), F.col("price_date"))
    return (crosses.groupBy("company_id")
            .agg(newest.alias("s"), F.max("price_date").alias("last_date"), last_trend.alias("t"))
            .select("company_id",
                    F.col("s.date").alias("signal_date"),
                    F.col("s.signal").alias("crossover_signal"),
                    F.col("s.close").alias("signal_close"),
                    "last_date",
                    F.col("s.after").alias("bars_since"),
                    F.when(F.col("t") > 0, "up").when(F.col("t") < 0, "down").when(F.col("t") == 0, "flat")
                    .alias("trend")))


def trend_breadth_daily(signals: DataFrame) -> DataFrame:
    """Per day: companies trading, with both averages, above/below/equal, and crosses."""
    t = F.col("trend")
    return (signals.groupBy("price_date")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.count(t).alias("with_averages"),
                 F.count(F.when(t > 0, 1)).alias("above"),
                 F.count(F.when(t < 0, 1)).alias("below"),
                 F.count(F.when(t == 0, 1)).alias("equal"),
                 F.count(F.when(F.col("crossover_signal") == GOLDEN, 1)).alias("golden"),
                 F.count(F.when(F.col("crossover_signal") == DEATH, 1)).alias("death"))
            .select("price_date", "companies", "with_averages", "above", "below", "equal",
                    F.when(F.col("with_averages") > 0, F.col("above") / F.col("with_averages")).cast("double")
                    .alias("share_above"),
                    "golden", "death"))


def signal_counts_daily(signals: DataFrame) -> DataFrame:
    """Golden and death crosses per calendar day.

    Counted bars are unique per company and day, so the number of distinct
    companies equals the number of signals; counting rows avoids a second,
    distinct-aggregation shuffle.
    """
    return (signals.where(F.col("crossover_signal").isNotNull())
            .groupBy("price_date", "crossover_signal")
            .agg(F.count(F.lit(1)).alias("signals"))
            .withColumn("companies", F.col("signals")))


def cross_counts_by_company(signals: DataFrame) -> DataFrame:
    """Per company and year: counted bars, crosses of each kind and NULL closes."""
    return (signals.groupBy("company_id", F.year("price_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.count(F.when(F.col("crossover_signal") == GOLDEN, 1)).alias("golden"),
                 F.count(F.when(F.col("crossover_signal") == DEATH, 1)).alias("death"),
                 F.count(F.when(F.col("price_close").isNull(), 1)).alias("null_closes")))


def leg_summary_by_company(legs: DataFrame, start: str = "golden") -> DataFrame:
    """Per company: legs, wins, losses and returns of the legs opened at ``start`` crosses.

    Both leg kinds measure death minus golden, so a positive change is a win for
    either: bought low and sold high, or sold high and bought back low.
    """
    p = F.col("percent_change")
    opened = F.col(f"{start}_date")
    return (legs.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.count(p).alias("priced_legs"),
                 F.count(F.when(F.col("price_change") > 0, 1)).alias("wins"),
                 F.count(F.when(F.col("price_change") < 0, 1)).alias("losses"),
                 mean_as_double(p).alias("avg_percent"),
                 F.max(p).alias("best_percent"),
                 F.min(p).alias("worst_percent"),
                 F.min(opened).alias(f"first_{start}"),
                 F.max(opened).alias(f"last_{start}")))


def leg_summary_by_year(golden: DataFrame, death: DataFrame) -> DataFrame:
    """Per calendar year of the starting cross: legs of both kinds, how many won, and their mean return."""
    def legs(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select(F.year(f"{kind}_date").alias("year"), F.lit(kind).alias("kind"), "price_change", "percent_change")

    def summary(kind: str) -> list:
        own = F.col("kind") == kind
        return [F.count(F.when(own, 1)).alias(f"{kind}_legs"),
                F.count(F.when(own & (F.col("price_change") > 0), 1)).alias(f"{kind}_wins"),
                mean_as_double(F.when(own, F.col("percent_change"))).alias(f"{kind}_avg_percent")]

    return legs(golden, "golden").unionByName(legs(death, "death")).groupBy("year").agg(*summary("golden"), *summary("death"))


def leg_calendar_returns(legs: DataFrame) -> DataFrame:
    """Golden-leg results by the calendar month (1-12) of the golden cross, a seasonality view.

    Twelve groups at most: each task pre-aggregates its legs, so a month holding
    most legs costs one partial row per task in the shuffle.
    """
    p = F.col("percent_change")
    return (legs.groupBy(F.month("golden_date").alias("golden_month"))
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.count(p).alias("priced_legs"),
                 F.count(F.when(F.col("price_change") > 0, 1)).alias("wins"),
                 F.count(F.when(F.col("price_change") < 0, 1)).alias("losses"),
                 mean_as_double(p).alias("avg_percent"),
                 F.max(p).alias("best_percent"),
                 F.min(p).alias("worst_percent"),
                 F.countDistinct("company_id").alias("companies")))


def leg_return_quantiles(legs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of golden-leg returns per year.

    ``percentile_approx`` merges bounded summaries from every partition, so a
    year holding most legs is still aggregated in parallel; its rank error is at
    most ``legs / accuracy``.
    """
    p = F.col("percent_change")
    q = F.percentile_approx(p, [0.1, 0.5, 0.9], accuracy)
    return (legs.where(p.isNotNull())
            .groupBy(F.year("golden_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("legs"), q.alias("q"), mean_as_double(p).alias("mean_percent"))
            .select("year", "legs",
                    F.col("q")[0].cast(schemas.CHANGE).alias("p10"),
                    F.col("q")[1].cast(schemas.CHANGE).alias("p50"),
                    F.col("q")[2].cast(schemas.CHANGE).alias("p90"),
                    "mean_percent"))


# Holding-period buckets, in counted bars held: (label, first, last).
DURATION_BUCKETS = [("1-5", 1, 5), ("6-20", 6, 20), ("21-60", 21, 60), ("61-250", 61, 250), ("251+", 251, None)]


def _duration_bucket(bars_held):
    expr = None
    for label, lo, hi in DURATION_BUCKETS:
        cond = bars_held >= lo if hi is None else bars_held.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def leg_duration_buckets(legs_with_bars: DataFrame) -> DataFrame:
    """Histogram of golden-leg holding periods with an exact lower median per bucket.

    The median comes from a (bucket, bars_held) histogram, whose size is bounded
    by the calendar, so no bucket's legs are ever collected in one place.
    """
    legs = legs_with_bars.withColumn("bucket", _duration_bucket(F.col("bars_held")))
    stats = legs.groupBy("bucket").agg(F.count(F.lit(1)).alias("legs"),
                                       mean_as_double(F.col("percent_change")).alias("avg_percent"))
    hist = legs.groupBy("bucket", "bars_held").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("bucket").orderBy("bars_held")
    hist = hist.withColumns({
        "cum": F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "total": F.sum("n").over(Window.partitionBy("bucket")),
    })
    median = (hist.where(F.col("cum") >= F.ceil(F.col("total") / 2))
              .groupBy("bucket").agg(F.min("bars_held").cast("long").alias("median_bars")))
    return stats.join(median, "bucket").select("bucket", "legs", "avg_percent", "median_bars")


def position_round_trips(signals: DataFrame) -> DataFrame:
    """One long position per company: buy at a golden cross when flat, sell at the next death cross.

    After a golden cross the position is always open and after a death cross it
    is always flat, so the trips are exactly: the first golden cross of each run
    of golden crosses, sold at the first cross of the following run (a death).
    """
    sig = signals.where(F.col("crossover_signal").isNotNull()).select(
        "company_id", "price_date", "price_close", "crossover_signal")
    prev = F.col("prev_signal")
    starts = (sig.withColumn("prev_signal", F.lag("crossover_signal").over(by_date()))
              .where(prev.isNull() | (prev != F.col("crossover_signal"))))
    nxt = F.lead(F.struct(F.col("price_date").alias("date"), F.col("price_close").alias("close"))).over(by_date())
    trips = starts.withColumn("sell", nxt).where(
        (F.col("crossover_signal") == GOLDEN) & F.col("sell").isNotNull())
    buy, sell = F.col("price_close"), F.col("sell.close")
    ratio = F.when(buy != 0, sell.cast("double") / buy.cast("double"))
    return trips.select(
        "company_id",
        F.row_number().over(by_date()).cast("int").alias("trip_no"),
        F.col("price_date").alias("buy_date"),
        F.col("sell.date").alias("sell_date"),
        buy.alias("buy_price"),
        sell.alias("sell_price"),
        ratio.alias("return_ratio"))


def compounded_trip_returns(trips: DataFrame) -> DataFrame:
    r = F.col("return_ratio")
    return (trips.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(r).alias("priced_trips"),
                 F.coalesce(F.product(r), F.lit(1.0)).cast("double").alias("growth"),
                 F.min("buy_date").alias("first_buy"),
                 F.max("sell_date").alias("last_sell")))


# Moving-average window pairs compared by the sweep: (fast, slow).
SWEEP_PAIRS = [(5, 20), (10, 50), (20, 100), (30, 60), (50, 200)]


def with_pair_crosses(bars: DataFrame, pairs) -> DataFrame:
    """Crosses of several window pairs: ``s{i}`` is the signal of pair i, ``n{i}`` the next death cross's date and price.

    All pairs share one exchange and one sort per direction: each pair adds only
    window expressions over the same company partitions. The sum of a frame is the
    difference of two running sums, exact in decimals, so a bar costs the same
    however long the averages are.
    """
    so_far = by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bars.select("company_id", "price_date", "price_close",
                      F.coalesce(F.sum("price_close").over(so_far), F.lit(0)).alias("total"), F.count("price_close").over(so_far).alias("closes"))
    before = F.struct("total", "closes")
    out = out.withColumns({f"b{length}": F.lag(before, length).over(by_date()) for length in sorted({x for pair in pairs for x in pair})})

    def frame(length: int) -> tuple[Column, Column]:
        return tuple(F.col(c) - F.coalesce(F.col(f"b{length}")[c], F.lit(0)) for c in ("total", "closes"))

    out = out.select("company_id", "price_date", "price_close", *[
        mean_difference_sign(*frame(fast), *frame(slow)).alias(f"t{i}") for i, (fast, slow) in enumerate(pairs)])
    out = out.withColumns({f"s{i}": signal_from_trend(F.col(f"t{i}"), F.lag(f"t{i}").over(by_date()))
                           for i in range(len(pairs))})
    bar = F.struct(F.col("price_date").alias("date"), F.col("price_close").alias("price"))
    return out.withColumns({f"n{i}": F.last(F.when(F.col(f"s{i}") == DEATH, bar), ignorenulls=True).over(later())
                            for i in range(len(pairs))})


def window_sweep(bars: DataFrame, pairs=SWEEP_PAIRS) -> DataFrame:
    """Golden-leg statistics for several window pairs in one pass over the bars.

    A single global aggregate is unpivoted into one row per pair.
    """
    out = with_pair_crosses(bars, pairs)
    aggs = []
    for i in range(len(pairs)):
        s, n = F.col(f"s{i}"), F.col(f"n{i}")
        is_leg = (s == GOLDEN) & n.isNotNull()
        chg = price_change(F.col("price_close"), n["price"])
        pct = percent_change(F.col("price_close"), n["price"])
        aggs += [F.count(F.when(s == GOLDEN, 1)).alias(f"g{i}"),
                 F.count(F.when(s == DEATH, 1)).alias(f"x{i}"),
                 F.count(F.when(is_leg, 1)).alias(f"l{i}"),
                 F.count(F.when(is_leg & (chg > 0), 1)).alias(f"w{i}"),
                 mean_as_double(F.when(is_leg, pct)).alias(f"a{i}")]
    totals = out.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(fast).cast("int").alias("fast"), F.lit(slow).cast("int").alias("slow"),
                 F.col(f"g{i}").alias("golden_crosses"), F.col(f"x{i}").alias("death_crosses"),
                 F.col(f"l{i}").alias("legs"), F.col(f"w{i}").alias("wins"), F.col(f"a{i}").alias("avg_percent"))
        for i, (fast, slow) in enumerate(pairs)]))
    return totals.select(rows.alias("r")).select("r.*")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return of each counted bar against the company's previous one."""
    prev = F.lag(F.struct(F.col("price_date").alias("d"), F.col("price_close").alias("c"))).over(by_date())
    out = bars.select("company_id", "price_date", "price_close", prev.alias("p"))
    pc = F.col("p.c")
    ret = F.when(pc != 0, F.col("price_close").cast("double") / pc.cast("double") - 1)
    return out.select("company_id", "price_date", "price_close", F.col("p.d").alias("prev_date"),
                      pc.alias("prev_close"), ret.alias("day_return"))


def volume_by_year(bars: DataFrame) -> DataFrame:
    return (bars.groupBy("company_id", F.year("price_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.sum("volume").cast("decimal(38,2)").alias("total_volume"),
                 F.max("price_high").alias("high"),
                 F.min("price_low").alias("low"),
                 F.max_by("price_close", "price_date").alias("last_close")))


def market_cap_top(firms: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest companies by stored market cap (a top-k, so the limit is the feature)."""
    from tickwise.functions.symbols import clean_symbol
    top = (firms.where(F.col("market_cap").isNotNull())
           .orderBy(F.col("market_cap").desc(), F.col("company_id").asc())
           .limit(n))
    w = Window.orderBy(F.col("market_cap").desc(), F.col("company_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company_id",
                      clean_symbol(F.col("symbol")).alias("symbol"), "company_name", "market_cap",
                      "current_price", "current_price_date")


def stale_companies(firms: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Companies with no mark, or a mark more than ``max_lag_days`` behind the newest mark."""
    reference = firms.select(F.max("current_price_date")).scalar()
    mark = F.col("current_price_date")
    lag = F.datediff(reference, mark)
    return (firms.select("company_id", "current_price_date", reference.alias("reference_date"),
                         lag.cast("int").alias("lag_days"))
            .where(mark.isNull() | (F.col("lag_days") > max_lag_days)))



def max_drawdown(bars: DataFrame) -> DataFrame:
    """Per company: the deepest fall of the close from its running peak.

    ``drawdown = close / peak - 1`` on every bar with a close, the peak being the
    highest close so far (latest day on ties). One row per company with a
    positive peak: the peak and trough bars of the deepest fall (earliest trough
    on ties) and the fall itself as a double (0 when the close never fell).
    One running window per company, then a grouping on the same partitioning.
    """
    priced = bars.where(F.col("price_close").isNotNull()).select("company_id", "price_date", "price_close")
    running = by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct(F.col("price_close").alias("close"), F.col("price_date").alias("date"))).over(running)
    out = priced.withColumn("peak", peak).where(F.col("peak.close") > 0)
    dd = F.col("price_close").cast("double") / F.col("peak.close").cast("double") - 1
    out = out.withColumn("drawdown", dd)
    worst = F.min_by(F.struct("peak", F.col("price_date").alias("trough_date"),
                              F.col("price_close").alias("trough_close"), "drawdown"),
                     F.struct("drawdown", "price_date"))
    return (out.groupBy("company_id").agg(worst.alias("w"))
            .select("company_id", F.col("w.peak.date").alias("peak_date"), F.col("w.peak.close").alias("peak_close"),
                    F.col("w.trough_date").alias("trough_date"), F.col("w.trough_close").alias("trough_close"),
                    F.col("w.drawdown").alias("max_drawdown")))


# -- strategy and charts ------------------------------------------------------------------

def crossover_backtest(signals: DataFrame) -> DataFrame:
    """Daily value of an equal-weighted portfolio that follows the crosses, against holding every company.

    A company is held on a bar when its latest earlier signal is a golden cross. Bars
    without a positive close are not priced; the next return reaches back over them.
    Returns are summed up per day before anything is in one place, so the running
    product sees one row for each day of the calendar.
    """
    before = by_date().rowsBetween(Window.unboundedPreceding, -1)
    price = F.when(F.col("price_close") > 0, F.col("price_close").cast("double"))
    bars = signals.select(
        "company_id", "price_date", (price / F.last(price, ignorenulls=True).over(before) - 1).alias("r"),
        F.coalesce(F.last("crossover_signal", ignorenulls=True).over(before) == GOLDEN, F.lit(False)).alias("held"))
    held = F.when(F.col("held"), F.col("r"))
    days = bars.where(F.col("r").isNotNull()).groupBy("price_date").agg(
        F.count("r").alias("companies"), F.count(held).alias("held"), F.avg("r").alias("market_return"),
        F.coalesce(F.avg(held), F.lit(0.0)).alias("strategy_return"))
    so_far = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("*", F.product(1 + F.col("market_return")).over(so_far).alias("market_value"),
                       F.product(1 + F.col("strategy_return")).over(so_far).alias("strategy_value"))


def report_charts(signals: DataFrame, firms: DataFrame) -> DataFrame:
    """Weekly candles per company, Monday to Sunday, with the averages and crosses of the week.

    First, last, highest and lowest prices skip NULLs. The bars are already dealt by
    company, so weeks are formed where they lie.
    """
    day = F.col("price_date")
    known = lambda c: F.when(F.col(c).isNotNull(), day)
    weeks = signals.withColumn("week_start", F.trunc("price_date", "week")).groupBy("company_id", "week_start").agg(
        F.count("*").alias("bars"), F.min_by("price_open", known("price_open")).alias("week_open"), F.max("price_high").alias("week_high"),
        F.min("price_low").alias("week_low"), F.max_by("price_close", known("price_close")).alias("week_close"),
        F.sum("volume").cast("decimal(38,2)").alias("volume"), F.max_by("sma_fast", day).alias("sma30"), F.max_by("sma_slow", day).alias("sma60"),
        F.count(F.when(F.col("crossover_signal") == GOLDEN, 1)).alias("golden"), F.count(F.when(F.col("crossover_signal") == DEATH, 1)).alias("death"))
    symbols = firms.select("company_id", clean_symbol(F.col("symbol")).alias("symbol"))
    return weeks.join(symbols, "company_id", "left").select("company_id", "week_start", "symbol", *weeks.columns[2:])


# Window pairs that the walk-forward test chooses from: (fast, slow).
TUNED_PAIRS = [(f, s) for f in (5, 10, 20, 30, 50) for s in (20, 50, 60, 100, 200) if f < s]


def window_walk_forward(bars: DataFrame, pairs=TUNED_PAIRS, fixed=(30, 60)) -> DataFrame:
    """Each year trades the pair whose golden legs closed before it did best, compared with a fixed pair.

    One pass over the bars sums up the legs by pair and by the years of their two
    crosses. Everything after that works on this small table. Mean returns are
    compared as exact fractions; the smaller lengths win ties.
    """
    legs = []
    for i, (fast, slow) in enumerate(pairs):
        pct = percent_change(F.col("price_close"), F.col(f"n{i}.price"))
        leg = F.struct(F.lit(slow).alias("slow"), F.lit(fast).alias("fast"), F.year(F.col(f"n{i}.date")).alias("closed"), pct.alias("pct"))
        legs.append(F.when((F.col(f"s{i}") == GOLDEN) & pct.isNotNull(), leg))
    # Bars that start no leg stay in, so that every year with a bar is known.
    opened = with_pair_crosses(bars, pairs).select(
        F.year("price_date").alias("opened"), F.explode_outer(F.filter(F.array(*legs), lambda x: x.isNotNull())).alias("leg"))
    sums = opened.groupBy("opened", "leg.closed", "leg.slow", "leg.fast").agg(
        F.count("leg.pct").alias("n"), F.coalesce(F.sum("leg.pct"), F.lit(0)).cast("decimal(28,2)").alias("total"))

    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(28,2)")

    def entry(year, slow, fast, closed, closed_total, n, total):
        return F.struct(year.alias("year"), slow.alias("slow"), fast.alias("fast"), closed.alias("closed"),
                        closed_total.alias("closed_total"), n.alias("n"), total.alias("total"))

    slow, fast, n, total = (F.col(c) for c in ("slow", "fast", "n", "total"))
    entries = [entry(F.col("opened"), slow, fast, none, nothing, n, total), entry(F.col("closed"), slow, fast, n, total, none, nothing)]
    entries += [entry(F.col("opened"), F.lit(s), F.lit(f), none, nothing, none, nothing) for f, s in pairs]
    by_year = sums.select(F.inline(F.array(*entries))).where("slow is not null").groupBy("year", "slow", "fast").agg(
        *[F.sum(c).alias(c) for c in ("closed", "closed_total", "n", "total")])
    before = Window.partitionBy("slow", "fast").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    past = by_year.select(
        "year", "slow", "fast", F.sum("closed").over(before).alias("past"),
        F.sum("closed_total").over(before).cast("decimal(28,2)").alias("past_total"), "n", "total")

    choices = past.groupBy("year").agg(F.array_sort(F.collect_list(F.struct("slow", "fast", "past", "past_total", "n", "total"))).alias("all"))
    choices = choices.withColumn("known", F.filter("all", lambda x: x["past"] > 0)).where(F.size("known") > 0)

    def better(best, other):
        count = lambda x: x["past"].cast("decimal(10,0)")
        return F.when(other["past_total"] * count(best) > best["past_total"] * count(other), other).otherwise(best)

    chosen = choices.select(
        "year", F.reduce("known", F.col("known")[0], better).alias("own"),
        F.filter("all", lambda x: (x["fast"] == fixed[0]) & (x["slow"] == fixed[1]))[0].alias("fixed"))
    average = lambda total, n: F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))
    return chosen.select(
        "year", "own.fast", "own.slow", F.col("own.past").alias("past_legs"), average("own.past_total", "own.past").alias("past_percent"),
        F.col("own.n").alias("legs"), average("own.total", "own.n").alias("avg_percent"),
        F.col("fixed.n").alias("fixed_legs"), average("fixed.total", "fixed.n").alias("fixed_percent"))
