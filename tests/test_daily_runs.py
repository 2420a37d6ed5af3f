"""Daily runs against a chain of single loads, and refreshed rows against whole recomputation (prices are made up)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import diff, rows
from test_load import NAMES, cap_file, firm, price_file
from tickwise import jobs, schemas
from tickwise.operators import incremental, load
from tickwise.operators.enrich import enrich_history
from tickwise.plans import daily_runs as plan
from tickwise.plans.daily_load import run_quarantine_load
from tickwise.plans.daily_runs import DailyRuns
from tickwise.plans.warehouse import BatchTables
from tickwise.sources import tables


def test_runs_equal_a_chain_of_single_loads(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    firms, history = tables.firms(spark, root), tables.bar_history(spark, root)
    entries, caps = tables.feed_entries(spark, root), tables.cap_files(spark, root)
    day = F.to_date("landed_at")
    days = sorted({r[0] for r in entries.select(day).union(caps.select(day)).distinct().collect()})
    want, chain = [], BatchTables(spark, f"{scratch}/chain")
    runs = DailyRuns(BatchTables(spark, f"{scratch}/runs"), firms, entries.where(day <= days[0]), caps.where(day <= days[0]), history)
    runs.catch_up()
    for now in days:
        ld = jobs.Landing(spark, root, entries=entries.where(day <= now), caps=caps.where(day <= now))
        last = run_quarantine_load(ld, history, chain, batch_id=f"day-{now}")
        want += [(now, *r) for r in last.appended.select(*load.APPENDED_COLUMNS).collect()]
    # A new object goes on from the committed tables; the original ones are passed again.
    runs = DailyRuns(BatchTables(spark, f"{scratch}/runs"), firms, entries, caps, history)
    assert len(runs.catch_up()) == 2
    got = rows(runs.appended().collect())
    assert want and got == rows(want), diff(got, rows(want))
    assert rows(runs.company().collect()) == rows(last.company.select(*firms.columns).collect())
    reasons = {(r.company_id, x) for r in runs.quarantined().collect() for x in r.reasons}
    assert reasons == {(r.company_id, r.reason) for r in last.quarantine.collect()}
    # Without new files nothing is added.
    assert len(runs.catch_up()) == 2 and rows(runs.appended().collect()) == got
    whole = enrich_history(history.unionByName(runs.appended().drop("run_date")))
    assert rows(runs.enriched_history().collect()) == rows(whole.collect())


def on(day: int, files: list[tuple]) -> list[tuple]:
    """The same files landed on another day of January 2024."""
    return [(*r[:3], dt.datetime(2024, 1, day, 23, 30), *r[4:]) for r in files]


def prices(*days: int) -> dict:
    return {f"2024-01-{d:02d}": ["1", "2", "1", str(d), "5"] for d in sorted(days, reverse=True)}


def test_late_caps_and_new_companies_find_older_files(spark, scratch, monkeypatch):
    """Also with all companies stored again in between."""
    monkeypatch.setattr(plan, "WHOLE_AFTER", 2)
    entries = on(4, price_file(1, "AAA", prices(2, 3)) + price_file(2, "BBB", prices(3)) + price_file(3, "CCC", prices(2, 3)))
    entries += on(6, price_file(4, "AAA", prices(2, 3, 5)))
    caps = on(4, cap_file(11, "AAA") + cap_file(12, "CCC", '{"market_cap": null}')) + on(5, cap_file(13, "BBB")) + on(7, cap_file(14, "BBB", "{}"))
    history = spark.createDataFrame([(7, 1, dt.date(2024, 1, 1), D(1), D(1), D(1), D(1), D(1))], schemas.BAR_HISTORY)

    def run(upto: int, firms: list[tuple]) -> DailyRuns:
        seen = [spark.createDataFrame([r for r in found if r[3].day <= upto], schema) for found, schema in ((entries, schemas.FEED_ENTRIES), (caps, schemas.CAP_FILES))]
        runs = DailyRuns(BatchTables(spark, scratch), spark.createDataFrame(firms, schemas.FIRMS), *seen, history, 2, 3)
        runs.catch_up()
        return runs

    two = [firm(1, "AAA"), firm(2, " BBB")]
    assert {(r.company_id, *r.reasons) for r in run(4, two).quarantined().collect()} == {(2, "missing_cap_file")}
    assert run(5, two).quarantined().isEmpty()
    three = [*two, firm(3, "CCC")]
    runs = run(6, three)
    found = sorted((r.run_date.day, r.history_id, r.company_id, r.price_date.day) for r in runs.appended().collect())
    assert found == [(4, 8, 1, 3), (4, 9, 1, 2), (5, 10, 2, 3), (6, 11, 1, 5), (6, 12, 3, 3), (6, 13, 3, 2)]
    # A bad cap matters only with new bars.
    runs = run(7, three)
    assert runs.quarantined().isEmpty() and len(runs.tables.committed()) == 4
    assert {r.company_id: (r.current_price, r.current_price_date.day) for r in runs.company().collect()} == {1: (D(5), 5), 2: (D(3), 3), 3: (D(3), 3)}


@pytest.mark.parametrize("late", [False, True])
def test_refreshed_rows_equal_recomputed_ones(spark, late):
    """Random walks in several runs; ``late`` adds bars on days that are already stored."""
    r, found, history_id = random.Random(3), [], 0
    for company in range(1, 25):
        day, price = dt.date(2024, 1, 1), 10
        for run in range(4):
            for _ in range(r.choice((0, 1, 3, 12)) if run else company % 9):
                history_id, price = history_id + 1, max(1, price + r.choice((-2, -1, 0, 1, 2)))
                found.append((run, history_id, company, day, *[None if r.random() < 0.05 else D(price)] * 4, D(1)))
                day += dt.timedelta(r.choice((1, 3)))
            day -= dt.timedelta(4 if late and run == 0 and company % 3 == 0 else 0)
    bars = spark.createDataFrame(found, "run bigint, history_id bigint, company_id bigint, price_date date, price_open decimal(18,8), price_high decimal(18,8), price_low decimal(18,8), price_close decimal(18,8), volume decimal(32,2)")
    stored, new = bars.where("run = 0").drop("run"), bars.where("run > 0")
    touched = new.select("company_id").distinct()
    want = incremental.recomputed_changes(bars.join(touched, "company_id"), 2, 4)
    state = incremental.refresh_state(stored, 2, 4)
    mixed = incremental.overlapping(new, state)
    assert mixed.isEmpty() != late
    changes, after = incremental.appended_changes(new.join(mixed, "company_id", "left_anti"), state, 2, 4)
    got, expected = rows(changes.collect()), rows(want.join(mixed, "company_id", "left_anti").select(*changes.columns).collect())
    assert {x[2] for x in expected} == {"added", "changed"} and got == expected, diff(got, expected)
    # The state after the runs is the one that all bars give.
    same = lambda df: sorted((x.company_id, sorted(map(tuple, x.tail)), sorted(map(tuple, x.open))) for x in df.collect())
    assert same(after) == same(incremental.refresh_state(bars, 2, 4).join(touched, "company_id").join(mixed, "company_id", "left_anti"))


def test_repairing_repaired_bars_changes_nothing(spark, data_dir):
    root = str(data_dir / "sf0.01")
    ld = jobs.Landing(spark, root)
    once = load.history_repair(ld.firms, ld.parsed_all, ld.history.where("history_id % 20 > 0"))
    assert {r.change for r in once.select("change").distinct().collect()} == {"filled", "corrected", "kept"}
    again = load.history_repair(ld.firms, ld.parsed_all, once.select(*ld.history.columns))
    assert again.where("change <> 'kept' or file_id is not null").isEmpty()
    assert rows(again.select(*ld.history.columns).collect()) == rows(once.select(*ld.history.columns).collect())


def test_a_null_sent_keeps_the_stored_value(spark):
    days = {"2024-01-03": ["1", None, "3", "4", "5"], "2024-01-02": ["1", "2", "3", "4", "5"]}
    entries = spark.createDataFrame(price_file(1, "AAA", days, NAMES), schemas.FEED_ENTRIES)
    history = spark.createDataFrame([(7, 1, dt.date(2024, 1, 3), D(1), D(9), None, D(4), D(5))], schemas.BAR_HISTORY)
    ld = jobs.Landing(spark, "", spark.createDataFrame([firm(1, "AAA", dt.date(2024, 1, 3))], schemas.FIRMS), entries, history, history)
    found = sorted(map(tuple, load.history_repair(ld.firms, ld.parsed_all, ld.history).collect()))
    assert found == [(7, 1, dt.date(2024, 1, 3), D(1), D(9), D(3), D(4), D(5), "corrected", 1), (8, 1, dt.date(2024, 1, 2), D(1), D(2), D(3), D(4), D(5), "filled", 1)]
