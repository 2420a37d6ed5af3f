"""Signals and legs against a plain-Python version with exact fractions, on random series."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal as D
from fractions import Fraction

import pytest

from tickwise import schemas
from tickwise.operators import legs
from tickwise.operators.bars import counted_bars
from tickwise.operators.indicators import with_signals

DAY = dt.date(2020, 1, 1)


def brute(closes, fast, slow):
    """Per bar: (signal, sma_fast, sma_slow) with exact means, rounded half away from zero."""
    def mean(frame):
        vals = [Fraction(c) for c in frame if c is not None]
        return Fraction(sum(vals), len(vals)) if vals else None

    out, prev = [], None
    for i in range(len(closes)):
        mf = mean(closes[max(0, i - fast + 1):i + 1])
        ms = mean(closes[max(0, i - slow + 1):i + 1])
        trend = None if mf is None or ms is None else (mf > ms) - (mf < ms)
        signal = None
        if trend is not None and prev is not None:
            if trend > 0 and prev <= 0:
                signal = "Golden Cross"
            elif trend < 0 and prev >= 0:
                signal = "Death Cross"
        prev = trend

        def r8(x):
            return None if x is None else (D(x.numerator) / D(x.denominator)).quantize(D("1e-8"), ROUND_HALF_UP)
        out.append((signal, r8(mf), r8(ms)))
    return out


def brute_golden_legs(closes, signals):
    res = {}
    for i, s in enumerate(signals):
        if s != "Golden Cross":
            continue
        j = next((k for k in range(i + 1, len(signals)) if signals[k] == "Death Cross"), None)
        if j is None:
            continue
        g, d = closes[i], closes[j]
        change = pct = None
        if g is not None and d is not None:
            change = (d - g).quantize(D("0.01"), ROUND_HALF_UP)
            if g != 0:
                pct = (Fraction(d - g) / Fraction(g) * 100)
                pct = (D(pct.numerator) / D(pct.denominator)).quantize(D("0.01"), ROUND_HALF_UP)
        res[i] = (j, change, pct)
    return res


def random_series(rng, n):
    out, level = [], rng.randint(1, 30)
    for _ in range(n):
        if rng.random() < 0.05:
            out.append(None)
        else:
            level = max(0, level + rng.choice([-2, -1, 0, 0, 1, 2]))
            out.append(D(level) / D(4))
    return out


@pytest.mark.parametrize("fast,slow", [(2, 3), (3, 7), (5, 20)])
def test_signals_and_legs_match_exact_arithmetic(spark, fast, slow):
    rng = random.Random(fast * 100 + slow)
    series = {c: random_series(rng, rng.randint(1, 80)) for c in range(1, 41)}
    rows = [(c * 1000 + i, c, DAY + dt.timedelta(days=i), p, p, p, p, D("1"))
            for c, closes in series.items() for i, p in enumerate(closes)]
    sig = with_signals(counted_bars(spark.createDataFrame(rows, schemas.BAR_HISTORY).repartition(5)), fast, slow)
    got = {}
    for r in sig.collect():
        got.setdefault(r["company_id"], {})[r["bar_no"] - 1] = (r["crossover_signal"], r["sma_fast"], r["sma_slow"])
    got_legs = {}
    for r in legs.golden_legs(legs.with_next_crosses(sig)).collect():
        got_legs[(r["company_id"], (r["golden_date"] - DAY).days)] = (
            (r["death_date"] - DAY).days, r["price_change"], r["percent_change"])
    for c, closes in series.items():
        want = brute(closes, fast, slow)
        assert [got[c][i] for i in range(len(closes))] == want, c
        for i, leg in brute_golden_legs(closes, [w[0] for w in want]).items():
            assert got_legs.pop((c, i)) == leg
    assert not got_legs
