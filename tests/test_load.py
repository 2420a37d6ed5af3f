"""The incremental load on small landed documents built here (tickers and prices are made up)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from tickwise import jobs, schemas
from tickwise.operators import load
from tickwise.plans.daily_load import LoadRejected, run_daily_load, run_quarantine_load
from tickwise.plans.warehouse import BatchTables

LANDED = dt.datetime(2024, 1, 4, 6, 0, 0)
DAYS = {"2024-01-03": ["11.0", "12.0", "10.5", "11.5", "200"], "2024-01-02": ["10.0", "12.0", "9.0", "11.0", "100"]}
NAMES = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


def price_file(file_id, symbol, days=DAYS, names=NAMES, raw=None, delivery=1):
    name = f"stock_data_{symbol}.json"
    if raw is not None:
        return [(file_id, delivery, name, LANDED, 0, None, raw)]
    out = []
    for seq, (day, values) in enumerate(days.items()):
        entry = values if isinstance(values, str) else json.dumps(dict(zip(names, values)))
        out.append((file_id, delivery, name, LANDED, seq, day, entry))
    return out


def cap_file(file_id, symbol, body='{"market_cap": 3100000000000}', delivery=1):
    return [(file_id, delivery, f"stock_data_MC_{symbol}.json", LANDED, body)]


def firm(company_id, symbol, mark=None, cap=D("5.00")):
    return (company_id, f"Company {company_id}", symbol, D("9.5") if mark else None, mark, cap,
            dt.datetime(2023, 10, 1, 12, 0))


def landing(spark, firms, entries, caps, history=()):
    return jobs.Landing(spark, "unused",
                        firms=spark.createDataFrame(firms, schemas.FIRMS),
                        entries=spark.createDataFrame(entries, schemas.FEED_ENTRIES),
                        caps=spark.createDataFrame(caps, schemas.CAP_FILES),
                        history=spark.createDataFrame(list(history), schemas.BAR_HISTORY))


def bars(ld):
    return sorted((r["company_id"], r["price_date"], r["price_close"]) for r in ld.new_bars.collect())


def test_null_mark_loads_everything_newest_first(spark):
    ld = landing(spark, [firm(1, "AAA")], price_file(1, "AAA"), cap_file(2, "AAA"))
    appended = load.history_append(ld.new_bars, ld.history).collect()
    ids = {r["price_date"]: r["history_id"] for r in appended}
    assert ids == {dt.date(2024, 1, 3): 1, dt.date(2024, 1, 2): 2}
    snap = ld.snapshot.collect()[0]
    assert (snap["current_price"], snap["current_price_date"], snap["market_cap"]) == (
        D("11.5"), dt.date(2024, 1, 3), D("3100000000000.00"))
    assert snap["updated_at"] == dt.datetime(2023, 10, 1, 12, 0)


def test_mark_filters_and_a_current_mark_changes_nothing(spark):
    ld = landing(spark, [firm(1, "AAA", dt.date(2024, 1, 2))], price_file(1, "AAA"), cap_file(2, "AAA"))
    assert bars(ld) == [(1, dt.date(2024, 1, 3), D("11.5"))]
    ld = landing(spark, [firm(1, "AAA", dt.date(2024, 1, 3))], price_file(1, "AAA"),
                 cap_file(2, "AAA", '{"market_cap": 1}'))
    assert bars(ld) == []
    snap = ld.snapshot.collect()[0]
    assert (snap["current_price"], snap["market_cap"], snap["updated"]) == (D("9.5"), D("5.00"), False)


def test_audit_counts_scanned_and_updated_separately(spark):
    firms = [firm(1, "AAA"), firm(2, "BBB", dt.date(2024, 1, 3))]
    ld = landing(spark, firms, price_file(1, "AAA") + price_file(3, "BBB"), cap_file(2, "AAA"))
    audit = load.load_audit(ld.new_bars, ld.firms, ld.snapshot, ld.winners, ld.unknown).collect()[0]
    assert (audit["rows_inserted"], audit["companies_scanned"], audit["companies_updated"]) == (2, 2, 1)


def test_symbols_are_matched_after_trimming_and_by_exact_name(spark):
    firms = [firm(1, " AAA\t"), firm(2, "MCD")]
    entries = price_file(1, "AAA") + price_file(3, "MCD") + price_file(5, "ZZZ")
    ld = landing(spark, firms, entries, cap_file(2, "AAA") + cap_file(4, "MCD"))
    assert {r[0] for r in bars(ld)} == {1, 2}
    unknown = {r["file_name"] for r in ld.unknown.collect()}
    assert unknown == {"stock_data_ZZZ.json"}


def test_fields_are_read_by_position_and_json_null_stays_null(spark):
    days = {"2024-01-03": ["11.0", "12.0", "10.5", None, "200"]}
    ld = landing(spark, [firm(1, "AAA")], price_file(1, "AAA", days, names=["o", "h", "l", "c", "v"]),
                 cap_file(2, "AAA", '{"market_cap": null}'))
    rows = ld.new_bars.collect()
    assert [(r["price_open"], r["price_close"], r["volume"]) for r in rows] == [(D("11.0"), None, D("200.00"))]
    snap = ld.snapshot.collect()[0]
    assert snap["updated"] and snap["market_cap"] is None


# Deliberately broken documents, made up for the test.
BROKEN = {
    "truncated": {"2024-01-03": '{"1. open": "11.0", "2. high": "12'},
    "four_fields": {"2024-01-03": ["11.0", "12.0", "10.5", "11.5"]},
    "bad_number": {"2024-01-03": ["11.0", "N/A", "10.5", "11.5", "200"]},
    "bad_date": {"2024/01/03": ["11.0", "12.0", "10.5", "11.5", "200"]},
}


@pytest.mark.parametrize("case", sorted(BROKEN) + ["limit_note", "empty_series", "missing_file"])
def test_bad_documents_reject_the_whole_load(spark, scratch, case):
    firms = [firm(1, "AAA"), firm(2, "BBB")]
    good_prices = price_file(10, "BBB")
    caps = cap_file(11, "BBB") + cap_file(2, "AAA")
    if case in BROKEN:
        entries = price_file(1, "AAA", BROKEN[case])
    elif case == "limit_note":
        entries = price_file(1, "AAA", raw='{"Information": "limit"}')
    elif case == "empty_series":
        entries = price_file(1, "AAA", raw="{}")
    else:
        entries = []
    ld = landing(spark, firms, entries + good_prices, caps)
    assert {r["company_id"] for r in ld.violations.collect()} == {1}
    tables = BatchTables(spark, scratch)
    with pytest.raises(LoadRejected):
        run_daily_load(ld, ld.history, tables)
    assert tables.committed() == [] and tables.read("history") is None
    # The isolating load still loads the good company.
    out = run_quarantine_load(ld, ld.history, BatchTables(spark, scratch + "/q"))
    assert {r["company_id"] for r in out.appended.collect()} == {2}
    assert {r["company_id"] for r in out.quarantine.collect()} == {1}


def test_missing_cap_file_matters_only_with_new_bars(spark):
    firms = [firm(1, "AAA"), firm(2, "BBB", dt.date(2024, 1, 3))]
    ld = landing(spark, firms, price_file(1, "AAA") + price_file(3, "BBB"), [])
    assert {(r["company_id"], r["reason"]) for r in ld.violations.collect()} == {(1, "missing_cap_file")}


def test_duplicate_symbols_are_violations(spark):
    ld = landing(spark, [firm(1, "AAA"), firm(2, " AAA")], price_file(1, "AAA"), cap_file(2, "AAA"))
    assert {(r["company_id"], r["reason"]) for r in ld.violations.collect()} == {
        (1, "duplicate_symbol"), (2, "duplicate_symbol")}


def test_a_committed_load_is_not_applied_twice(spark, scratch):
    ld = landing(spark, [firm(1, "AAA")], price_file(1, "AAA"), cap_file(2, "AAA"))
    tables = BatchTables(spark, scratch)
    first = run_daily_load(ld, ld.history, tables)
    again = run_daily_load(ld, ld.history, tables)
    assert first.batch_id == again.batch_id and tables.committed() == [first.batch_id]
    assert again.appended.count() == 2
    # With the written company table the marks have moved: a new run appends nothing.
    moved = jobs.Landing(spark, "unused", firms=tables.latest("company"), entries=ld.entries, caps=ld.caps,
                         history=ld.history)
    assert moved.new_bars.count() == 0


def test_a_row_landed_twice_is_one_entry(spark):
    copied = price_file(1, "AAA") + price_file(1, "AAA")[:1]
    ld = landing(spark, [firm(1, "AAA")], copied, cap_file(2, "AAA"))
    assert bars(ld) == [(1, dt.date(2024, 1, 2), D("11.0")), (1, dt.date(2024, 1, 3), D("11.5"))]


def test_a_heavily_copied_row_is_collapsed_before_the_file_shuffle(spark, monkeypatch):
    from tickwise.operators import documents
    plain = price_file(1, "AAA")
    copied = plain + plain[:1] * 500
    ld = landing(spark, [firm(1, "AAA")], copied, cap_file(2, "AAA"))
    clean = landing(spark, [firm(1, "AAA")], plain, cap_file(2, "AAA"))
    assert bars(ld) == bars(clean)
    parsed = documents.parse_entries(ld.entries)
    parsed.collect()
    plan = parsed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    lines = plan.splitlines()
    # The bottom-most shuffle has a hash aggregate under it, inside the scan stage.
    first = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line)
    assert any("HashAggregate(keys=[" in line and "entry_seq" in line for line in lines[first:])
    assert any("Exchange hashpartitioning(file_id#" in line for line in lines[:first])
    # The archived document holds each entry once, whichever way the files are filtered.
    winners = documents.landed_directory(ld.entries, ld.caps)
    expected = sorted(map(tuple, documents.raw_payloads(clean.entries, clean.caps, winners).collect()))
    assert sorted(map(tuple, documents.raw_payloads(ld.entries, ld.caps, winners).collect())) == expected
    monkeypatch.setattr(documents, "BROADCAST_FILE_IDS", 0)
    assert sorted(map(tuple, documents.raw_payloads(ld.entries, ld.caps, winners).collect())) == expected
    assert bars(landing(spark, [firm(1, "AAA")], copied, cap_file(2, "AAA"))) == bars(clean)


def test_both_ways_of_filtering_the_feed_give_the_same_load(spark, data_dir, monkeypatch):
    from helpers import rows
    from tickwise.operators import documents
    root = str(data_dir / "sf0.001")

    def results():
        return rows(jobs.new_bars(spark, root).collect()), rows(jobs.delivery_replay(spark, root).collect())

    broadcast = results()
    monkeypatch.setattr(documents, "BROADCAST_FILE_IDS", 0)
    assert results() == broadcast
    assert broadcast[0] and broadcast[1]
