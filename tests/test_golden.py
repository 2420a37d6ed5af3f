"""Hand-checked cases on small rows built here; prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tickwise import schemas
from tickwise.operators import enrich, legs, splits
from tickwise.operators.bars import counted_bars
from tickwise.operators.indicators import with_signals

START = dt.date(2024, 1, 1)


def history(spark, closes, company_id=1, start=START, first_id=1):
    rows = []
    for i, c in enumerate(closes):
        price = None if c is None else D(str(c))
        rows.append((first_id + i, company_id, start + dt.timedelta(days=i), price, price, price, price, D("100")))
    return spark.createDataFrame(rows, schemas.BAR_HISTORY)


def signals(spark, closes, fast, slow):
    return with_signals(counted_bars(history(spark, closes)), fast, slow)


def signal_rows(df):
    return {r["bar_no"]: r for r in df.collect() if r["crossover_signal"]}


def test_steps_give_three_signals(spark):
    closes = [100] * 30 + [110] * 30 + [90] * 60 + [120] * 60
    sig = signals(spark, closes, 30, 60)
    got = signal_rows(sig)
    assert sorted(got) == [31, 71, 121]
    assert (got[31]["crossover_signal"], got[31]["sma_fast"], got[31]["sma_slow"]) == (
        "Golden Cross", D("100.33333333"), D("100.32258065"))
    assert (got[71]["crossover_signal"], got[71]["sma_fast"], got[71]["sma_slow"]) == (
        "Death Cross", D("102.66666667"), D("103.16666667"))
    assert (got[121]["crossover_signal"], got[121]["sma_fast"], got[121]["sma_slow"]) == (
        "Golden Cross", D("91.00000000"), D("90.50000000"))
    crosses = legs.with_next_crosses(sig)
    g = {r["golden_date"]: r for r in legs.golden_legs(crosses).collect()}
    first = g[dt.date(2024, 1, 31)]
    assert (first["death_date"], first["price_change"], first["percent_change"]) == (
        dt.date(2024, 3, 11), D("-20.00"), D("-18.18"))
    assert dt.date(2024, 4, 30) not in g  # no later death cross
    d = {r["death_date"]: r for r in legs.death_legs(crosses).collect()}
    leg = d[dt.date(2024, 3, 11)]
    assert (leg["golden_date"], leg["price_change"], leg["percent_change"]) == (
        dt.date(2024, 4, 30), D("-30.00"), D("-25.00"))


def test_touch_without_crossing_gives_two_golden_crosses(spark):
    closes = [10, 10, 12, 14, 10, 20, 8, 6, 15, 18]
    sig = signals(spark, closes, 2, 3)
    got = {k: r["crossover_signal"] for k, r in signal_rows(sig).items()}
    assert got == {3: "Golden Cross", 6: "Golden Cross", 8: "Death Cross", 9: "Golden Cross"}
    g = {r["golden_date"]: r for r in legs.golden_legs(legs.with_next_crosses(sig)).collect()}
    assert (g[dt.date(2024, 1, 3)]["price_change"], g[dt.date(2024, 1, 3)]["percent_change"]) == (D("-6.00"), D("-50.00"))
    assert (g[dt.date(2024, 1, 6)]["price_change"], g[dt.date(2024, 1, 6)]["percent_change"]) == (D("-14.00"), D("-70.00"))
    assert g[dt.date(2024, 1, 3)]["death_date"] == g[dt.date(2024, 1, 6)]["death_date"] == dt.date(2024, 1, 8)
    d = legs.death_legs(legs.with_next_crosses(sig)).collect()
    assert [(r["golden_date"], r["price_change"], r["percent_change"]) for r in d] == [
        (dt.date(2024, 1, 9), D("-9.00"), D("-60.00"))]


def test_a_cross_in_the_eighth_decimal_is_found(spark):
    sig = signals(spark, [100] * 30 + ["100.00000001"], 30, 60)
    assert {k: r["crossover_signal"] for k, r in signal_rows(sig).items()} == {31: "Golden Cross"}


def test_null_closes_occupy_frame_slots(spark):
    sig = signals(spark, [10, 10, 12, None, None, 8, 14, 20], 2, 3)
    rows = {r["bar_no"]: r for r in sig.collect()}
    assert rows[5]["sma_fast"] is None
    assert {k: r["crossover_signal"] for k, r in signal_rows(sig).items()} == {3: "Golden Cross", 8: "Golden Cross"}


def test_half_cents_round_away_from_zero_and_zero_price_has_no_percent(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(D("1.000"), D("2.005")), (D("2.005"), D("1.000")), (D("0"), D("5"))],
                               "g decimal(18,8), d decimal(18,8)")
    out = df.select(legs.price_change(F.col("g"), F.col("d")).alias("c"),
                    legs.percent_change(F.col("g"), F.col("d")).alias("p")).collect()
    assert [r["c"] for r in out] == [D("1.01"), D("-1.01"), D("5.00")]
    assert out[2]["p"] is None


def test_constant_series_never_signals(spark):
    assert not signal_rows(signals(spark, [42] * 150, 30, 60))


def test_compounded_splits_round_each_step(spark):
    days = [dt.date(2014, 4, 2), dt.date(2014, 4, 3), dt.date(2015, 4, 27), dt.date(2022, 7, 18)]
    rows = [(i, 7, d, D("1000.28"), D("1000.28"), D("1000.28"), D("1000.28"), D("5")) for i, d in enumerate(days)]
    h = spark.createDataFrame(rows, schemas.BAR_HISTORY)
    ev = spark.createDataFrame([(7, dt.date(2014, 4, 3), D("2.002")), (7, dt.date(2015, 4, 27), D("1.0027455")),
                                (7, dt.date(2022, 7, 18), D("20")), (7, dt.date(2022, 7, 18), D("20"))],
                               schemas.SPLIT_EVENTS)
    out = {r["price_date"]: r for r in splits.split_compound(h, ev).collect()}
    assert [out[d]["price_close"] for d in days] == [D("24.91361765"), D("49.87706253"), D("50.01400000"),
                                                     D("1000.28000000")]
    assert all(out[d]["volume"] == D("5") for d in days)
    # Rerunning from the raw bars gives the same prices.
    again = {r["price_date"]: r["price_open"] for r in splits.split_compound(h, ev).collect()}
    assert again == {d: out[d]["price_open"] for d in days}


def test_repeated_day_keeps_only_the_counted_row(spark):
    h = history(spark, [10, 11, 12]).unionByName(
        spark.createDataFrame([(99, 1, dt.date(2024, 1, 2), D("1"), D("1"), D("1"), D("50"), D("1"))],
                              schemas.BAR_HISTORY))
    out = {r["history_id"]: r for r in enrich.enrich_history(h, 2, 3).collect()}
    assert len(out) == 4
    assert out[2]["sma30"] is None and out[2]["price_close"] == D("11")
    assert out[99]["sma30"] == D("30.00000000")  # mean of 10 and the counted 50


def test_input_order_and_partitioning_do_not_matter(spark):
    closes = [100] * 30 + [110] * 30 + [90] * 60 + [120] * 60
    a = history(spark, closes, company_id=1).unionByName(history(spark, closes[::-1], company_id=2, first_id=1000))
    b = a.repartition(7).orderBy("history_id", ascending=False)
    ea = sorted(map(tuple, enrich.enrich_history(a).collect()))
    eb = sorted(map(tuple, enrich.enrich_history(b).collect()))
    assert ea == eb
    alone = sorted(map(tuple, enrich.enrich_history(history(spark, closes)).collect()))
    assert [r for r in ea if r[1] == 1] == alone  # companies never affect each other


def test_enrichment_plan_collapses_copies_before_shuffling_and_runs_no_python(spark):
    closes = [100] * 30 + [110] * 30 + [90] * 60
    df = enrich.enrich_history(history(spark, closes))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    lines = plan.splitlines()
    # Copies of a day are combined map-side: a partial max_by sits under the first shuffle.
    day_exchange = min(i for i, line in enumerate(lines) if "Exchange hashpartitioning(company_id" in line
                       and "price_date" in line)
    assert any("partial_max_by" in line for line in lines[day_exchange:])
    # The company windows run over one shuffle of the collapsed bars.
    company = [line for line in lines if "Exchange hashpartitioning(company_id" in line and "price_date" not in line]
    assert len(company) <= 1


def test_views_answer_sql(spark, data_dir):
    from tickwise import jobs
    from tickwise.views import register_views
    root = str(data_dir / "sf0.01")
    register_views(spark, root)
    n = spark.sql("SELECT count(*) FROM price_changes_golden WHERE death_date > golden_date").first()[0]
    assert n == jobs.golden_legs(spark, root).count()
    row = spark.sql("SELECT count(*) AS n, count(crossover_signal) AS s FROM full_detail").first()
    assert row["n"] == jobs.crossover_signals(spark, root).count() and row["s"] > 0


def test_leg_scan_reads_only_the_columns_it_uses(spark, data_dir):
    from tickwise import jobs
    df = jobs.golden_legs(spark, str(data_dir / "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas_read = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert schemas_read
    for line in schemas_read:
        for unused in ("price_open", "price_high", "price_low", "volume"):
            assert unused not in line
    assert "SortAggregate" not in plan
