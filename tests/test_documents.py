"""Landed documents and stored bars with faults (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from test_load import cap_file, firm, landing, price_file
from tickwise import schemas
from tickwise.operators import documents, enrich, load, quality
from tickwise.operators.bars import counted_bars


def parsed(spark, texts: list[str]) -> list:
    days = {f"2024-01-{k + 1:02d}": text for k, text in enumerate(texts)}
    ld = landing(spark, [firm(1, "AAA")], price_file(1, "AAA", days), [])
    return sorted(documents.parse_entries(ld.entries).collect(), key=lambda r: r.entry_seq)


def test_members_are_read_by_position_as_written(spark):
    same = '{"p": "1.0", "p": "2.0", "p": 3, "p": null, "p": "5"}'
    long = '{"o": 1234567890.12345678, "h": -0.000000015, "l": 1e2, "c": " 4.5 ", "v": 12345678901234567890}'
    odd = ['{"o": "1", "h": "1", "l": "1", "c": "1", "v": "1"} junk', '{"o": "1"} {"o": "2"}', '["1"]', '"1"', "{", '{"a\\"b": "1\\u0030", "h": [1, 2], "l": "3", "c": "4", "v": "5"}', "{}"]
    a, b, *rest = parsed(spark, [same, long, *odd])
    values = lambda r: (r.price_open, r.price_high, r.price_low, r.price_close, r.volume)
    assert values(a) == (D(1), D(2), D(3), None, D(5)) and a.entry_ok and a.width == 5
    assert values(b) == (D("1234567890.12345678"), D("-0.00000002"), D(100), D("4.5"), D("12345678901234567890"))
    assert [r.is_object for r in rest] == [False] * 5 + [True, True]
    assert values(rest[5]) == (D(10), None, D(3), D(4), D(5)) and not rest[5].entry_ok


def test_cap_files_are_read_exactly(spark):
    bodies = ['{"market_cap": 123456789012345678.25}', '{"market_cap": 5} {}', '{\n  "ticker": "A, {B}",\n  "market_cap": null\n}', '{"ticker": "A"}']
    ld = landing(spark, [firm(1, "AAA")], [], sum((cap_file(k, "AAA", x) for k, x in enumerate(bodies)), []))
    found = {r.file_id: (r.cap_state, r.market_cap) for r in documents.market_caps(ld.caps).collect()}
    assert found == {0: ("value", D("123456789012345678.25")), 1: ("invalid", None), 2: ("null", None), 3: ("missing", None)}


def test_long_documents_neither_stop_the_run_nor_the_others(spark):
    """Deliberately oversized texts, made up for the test: members, escapes, blanks and nesting by the ten thousands."""
    many = ", ".join(f'"m{k}": "{k}"' for k in range(100_000))
    escapes = '{"o": "' + 100_000 * "\\n" + '", "h": "2", "l": "1", "c": "1", "v": "1"}'
    blanks = '{"o": "1' + 100_000 * " " + '2", "h": "2", "l": "1", "c": "1", "v": "1"}'
    good = '{"o": "1", "h": "2", "l": "1", "c": "1", "v": "1"}'
    rows = parsed(spark, ["{" + many + "}", '{"n": [1], ' + many + "}", escapes, blanks, 50_000 * '{"a":' + "1" + 50_000 * "}", 100_000 * "{", good])
    assert [(r.is_object, r.width) for r in rows] == [(True, 100_000), (True, 100_001), (True, 5), (True, 5), (False, None), (False, None), (True, 5)]
    assert [r.entry_ok for r in rows] == 6 * [False] + [True]
    caps = cap_file(1, "AAA", "{" + many + ', "market_cap": 7}') + cap_file(2, "BBB", '{"n": {}, ' + many + ', "market_cap": 123456789012345678.25}')
    found = {r.file_id: r.market_cap for r in documents.market_caps(spark.createDataFrame(caps, schemas.CAP_FILES)).collect()}
    assert found == {1: D(7), 2: D("123456789012345678.25")}


def test_what_only_looks_like_json_is_refused(spark):
    """Also long numbers beside a nested member keep their digits."""
    fives = lambda first: '{"o": %s, "h": "2", "l": "1", "c": "1", "v": "1"}' % first
    texts = ["{'o': '1', 'h': '2', 'l': '1', 'c': '1', 'v': '1'}", fives("NaN"), fives("01"), fives("[1]").replace('"v": "1"', '"v": 123456789012345678901.25')]
    rows = parsed(spark, texts)
    assert [r.is_object for r in rows] == [False, False, False, True]
    assert (rows[3].volume, rows[3].entry_ok) == (D("123456789012345678901.25"), False)
    bodies = ["{'market_cap': 5}", '{"market_cap": 1234567890123456789.25, "n": [1]}', '{"market_cap": 1, "n": {}, "market_cap": 2}']
    found = {r.file_id: (r.cap_state, r.market_cap) for r in documents.market_caps(
        spark.createDataFrame(sum((cap_file(k, "AAA", x) for k, x in enumerate(bodies)), []), schemas.CAP_FILES)).collect()}
    assert found == {0: ("invalid", None), 1: ("value", D("1234567890123456789.25")), 2: ("value", D(2))}


def stored(spark, bars):
    return spark.createDataFrame([(k + 1, 1, day, *(None if x is None else D(x) for x in prices)) for k, (day, prices) in enumerate(bars)], schemas.BAR_HISTORY)


def test_a_null_price_rules_out_the_rules_that_use_it(spark):
    day = dt.date(2024, 1, 2)
    bars = [(0, None, 5, 20, 1), (None, 5, 9, 20, 1), (4, 10, None, 20, -1), (4, 10, 5, None, 1), (0, 10, 5, 7, None)]
    found = {}
    for r in quality.ohlc_inconsistencies(stored(spark, [(day, b) for b in bars])).collect():
        found.setdefault(r.history_id, set()).add(r.rule)
    assert found == {2: {"high_below_low", "close_outside"}, 3: {"negative_volume"}, 4: {"open_outside"}, 5: {"open_outside", "non_positive_price"}}


def test_a_weekend_bar_does_not_split_a_gap(spark):
    days = [dt.date(2024, 1, 4), dt.date(2024, 1, 7), dt.date(2024, 1, 9), dt.date(2024, 1, 13)]  # Thursday, Sunday, Tuesday, Saturday
    bars = counted_bars(stored(spark, [(d, (1, 1, 1, 1, 1)) for d in days]))
    found = sorted((r.gap_start.day, r.gap_end.day, r.weekdays) for r in quality.history_gaps(bars).collect())
    assert found == [(5, 8, 2), (10, 12, 3)]


def test_a_broken_entry_does_not_hide_the_valid_one_before_it(spark):
    entries = price_file(1, "AAA", {"2024-01-02": ["1", "1", "1", "9", "1"]}) + [(*price_file(1, "AAA")[0][:4], 1, "2024-01-02", "{")]
    history = [(1, 1, dt.date(2024, 1, 2), D(1), D(1), D(1), D(1), D(1))]
    ld = landing(spark, [firm(1, "AAA")], entries, [], history)
    (row,) = load.corrections_report(ld.firms, documents.price_files(ld.entries), ld.parsed_all, counted_bars(ld.history)).collect()
    assert (row.company_id, row.sent_close, row.fields_changed) == (1, D(9), 1)


def test_one_extreme_leg_does_not_stop_the_history(spark):
    start = dt.date(2020, 1, 1)
    closes = ["100"] * 60 + ["0.00000001"] + ["1000"] * 30 + ["9999999999"] * 5 + ["1"] * 100
    history = stored(spark, [(start + dt.timedelta(k), (c, c, c, c, 1)) for k, c in enumerate(closes)] + [(start, (5, 5, 5, 5, 1))])
    found = enrich.enrich_history(history)
    assert found.count() == len(closes) + 1
    assert [r.history_id for r in found.where("price_date = '2020-01-01' and sma30 is null").collect()] == [1]


def test_sums_before_each_key_need_no_common_task(spark):
    rows = spark.range(1000).selectExpr("(id * 7) % 1000 as k", "id % 5 as n")
    found = load.sums_before(rows, ["k"], "n", "before")
    total, want = 0, {}
    for k, n in sorted(map(tuple, rows.collect())):
        want[k], total = total, total + n
    assert {r.k: r.before for r in found.collect()} == want
