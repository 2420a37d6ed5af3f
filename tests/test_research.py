"""Peers, splits found in prices, and tuned average lengths, on small built histories and at a larger scale."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from helpers import diff, rows
from tickwise import jobs, schemas, sql
from tickwise.operators import peers, reports, splits

DAY = dt.date(2020, 1, 6)
BARS = "company_id bigint, price_date date, price_open decimal(18,8), price_close decimal(18,8)"


@pytest.mark.parametrize("close, opened, ratio", [
    ("2.1", "1", 2.0),  # exactly 5 % off
    ("2.10000001", "1", None),
    ("1.5", "1", 1.5),
    ("1", "1.5", 1 / 1.5),
    ("1", "1.05", None),
    ("2.2", "0.21", 10.0),  # as far from 10 as from 11
    ("0.1", "1.05", 1 / 11),  # as far from 1/10 as from 1/11
    ("9999999999", "0.00000001", 999999999900000000.0),
    ("0.00000001", "9999999999", 1 / 999999999900000000),
    ("1", "0", None),
    ("0", "1", None),
])
def test_jumps_near_split_ratios(spark, close, opened, ratio):
    bars = spark.createDataFrame([(1, DAY, None, Decimal(close)), (1, DAY + dt.timedelta(1), Decimal(opened), None)], BARS)
    none = spark.createDataFrame([], "company_id bigint, split_date date, ratio decimal(18,8)")
    assert [r["ratio"] for r in splits.split_detection(bars, none).collect()] == ([ratio] if ratio else [])


def test_peers_do_not_depend_on_blocks(spark, monkeypatch):
    """Made-up closes: several companies follow a common walk, one never moves, one is young."""
    random = np.random.default_rng(3)
    walk = random.normal(0, 0.01, 400)
    frames = []
    for company in range(1, 13):
        moves = np.zeros(400) if company == 12 else walk * (company % 4) + random.normal(0, 0.01, 400)
        closes = 100 * np.exp(np.cumsum(moves))
        first = 200 if company == 11 else 0
        frames.append(pd.DataFrame({"company_id": company, "day": range(first, 400), "price_close": closes[first:]}))
    every = pd.concat(frames)
    bars = spark.createDataFrame(every).selectExpr(
        "company_id", "date_add(date'2020-01-06', int(day)) AS price_date", "CAST(NULL AS decimal(18,8)) AS price_open",
        "CAST(price_close AS decimal(18,8)) AS price_close")
    whole = peers.company_peers(bars).collect()
    assert {r["company_id"] for r in whole} == set(range(1, 11))  # neither the flat nor the young company
    assert {r["rank"] for r in whole} == {1, 2, 3, 4, 5}
    monkeypatch.setattr(peers, "BLOCK", 3)
    assert rows(peers.company_peers(bars).collect()) == rows(whole)
    monkeypatch.setattr(peers, "BLOCKS", 2)  # of several parts each
    assert rows(peers.company_peers(bars).collect()) == rows(whole)

    returns = every.assign(price_close=every["price_close"].round(8)).pivot(index="day", columns="company_id", values="price_close").pct_change(fill_method=None)
    plain = returns.drop(columns=[11, 12]).corr()
    for r in whole:
        assert r["correlation"] == pytest.approx(plain.loc[r["company_id"], r["peer_id"]], abs=1e-6)


def test_more_companies_are_not_sent_to_more_tasks():
    assert peers.number_of_blocks(90_000) == peers.number_of_blocks(9_000) < 30


def test_long_averages_cost_no_more_than_short_ones(spark, data_dir):
    """No frame is summed up bar by bar."""
    crosses = reports.with_pair_crosses(jobs.counted_bars(jobs.split_compound(spark, str(data_dir / "sf0.001"))), [(5, 20), (50, 200)])
    plan = crosses._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding" in plan and "RowFrame, -199, currentrow" not in plan


def test_later_bars_do_not_change_the_tuned_pair(spark, data_dir):
    bars = jobs.counted_bars(jobs.split_compound(spark, str(data_dir / "sf0.01")))
    pair = lambda df: {r["year"]: (r["fast"], r["slow"], r["past_legs"], r["past_percent"]) for r in df.collect()}
    pairs = [(5, 20), (10, 20), (30, 60)]
    whole = pair(reports.window_walk_forward(bars, pairs))
    year = sorted(whole)[len(whole) // 2]
    assert pair(reports.window_walk_forward(bars.where(f"year(price_date) <= {year}"), pairs))[year] == whole[year]


def test_no_history_gives_no_rows(spark):
    bars = spark.createDataFrame([], BARS)
    none = spark.createDataFrame([], f"company_id bigint, split_date date, ratio {schemas.PRICE.simpleString()}")
    assert not peers.company_peers(bars).collect()
    assert not splits.split_detection(bars, none).collect()
    assert not reports.window_walk_forward(bars, [(5, 20), (30, 60)]).collect()
