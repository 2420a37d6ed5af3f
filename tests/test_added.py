"""Added reports against plain-Python versions on small built rows (prices made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tickwise import schemas
from tickwise.operators import reports, splits
from tickwise.operators.bars import counted_bars

DAY = dt.date(2024, 1, 1)


def bars(spark, series):
    rows, hid = [], 1
    for company, closes in series.items():
        for i, c in enumerate(closes):
            p = None if c is None else D(str(c))
            rows.append((hid, company, DAY + dt.timedelta(days=i), p, p, p, p, D("1")))
            hid += 1
    return spark.createDataFrame(rows, schemas.BAR_HISTORY)


def brute_drawdown(closes):
    best, peak = None, None
    for i, c in enumerate(closes):
        if c is None:
            continue
        if peak is None or c >= peak[0]:
            peak = (c, i)
        if peak[0] <= 0:
            continue
        dd = float(D(str(c)) / D(str(peak[0])) - 1)
        if best is None or dd < best[0]:
            best = (dd, peak, i, c)
    return best


def test_drawdown_matches_a_plain_loop(spark):
    series = {1: [10, 12, 9, None, 15, 6, 6, 20], 2: [5, 5, 5], 3: [3, 2, 1, 0.5], 4: [None, None]}
    out = {r["company_id"]: r for r in reports.max_drawdown(counted_bars(bars(spark, series))).collect()}
    assert set(out) == {1, 2, 3}
    for company, closes in series.items():
        b = brute_drawdown(closes)
        if b is None:
            continue
        dd, (peak, peak_i), trough_i, trough = b
        r = out[company]
        assert abs(r["max_drawdown"] - dd) < 1e-12
        assert (r["peak_date"], r["trough_date"]) == (DAY + dt.timedelta(days=peak_i), DAY + dt.timedelta(days=trough_i))
        assert (r["peak_close"], r["trough_close"]) == (D(str(peak)), D(str(trough)))


def test_adjusted_returns_remove_the_split_jump(spark):
    h = bars(spark, {1: [100, 102, 51, 52]})
    ev = spark.createDataFrame([(1, DAY + dt.timedelta(days=2), D("2"))], schemas.SPLIT_EVENTS)
    raw = {r["price_date"]: r["day_return"] for r in reports.daily_returns(counted_bars(h)).collect()}
    adj = {r["price_date"]: r["day_return"] for r in
           reports.daily_returns(counted_bars(splits.split_compound(h, ev))).collect()}
    split_day = DAY + dt.timedelta(days=2)
    assert abs(raw[split_day] - (51 / 102 - 1)) < 1e-12
    assert abs(adj[split_day] - (51 / 51 - 1)) < 1e-12
    assert adj[DAY] is None
