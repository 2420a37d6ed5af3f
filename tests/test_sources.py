"""Plain JSON documents on disk read into landed rows, then parsed like any landed file."""

from __future__ import annotations

import json
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from helpers import rows
from tickwise.operators import documents
from tickwise.operators.bars import counted_bars
from tickwise.operators.indicators import with_signals
from tickwise.operators.legs import with_next_crosses
from tickwise.sources import bucketed, tables
from tickwise.sources.landing import read_cap_documents, read_price_documents

# Made-up documents in the downloader's layout.
SERIES = {"Time Series (Daily)": {
    "2024-01-03": {"1. open": "11.0", "2. high": "12.0", "3. low": "10.5", "4. close": "11.5", "5. volume": "200"},
    "2024-01-02": {"1. open": "10.0", "2. high": "12.0", "3. low": "9.0", "4. close": "11.0", "5. volume": "100"},
}}


def test_price_and_cap_documents_from_a_folder(spark, scratch):
    folder = Path(scratch) / "landing"
    folder.mkdir()
    (folder / "stock_data_AAA.json").write_text(json.dumps(SERIES, indent=4))
    (folder / "stock_data_MCD.json").write_text(json.dumps(SERIES, indent=4))
    (folder / "stock_data_BBB.json").write_text(json.dumps({"Information": "limit"}, indent=4))
    (folder / "stock_data_MC_AAA.json").write_text(json.dumps({"market_cap": 3100000000000}, indent=4))
    entries = read_price_documents(spark, str(folder), delivery_id=7)
    parsed = documents.parse_entries(entries)
    docs = {(r["symbol"], r["price_date"]): r for r in documents.price_documents(parsed).collect()}
    assert {s for s, _ in docs} == {"AAA", "MCD"}
    assert docs[("AAA", __import__("datetime").date(2024, 1, 3))]["price_close"] == D("11.5")
    assert all(r["file_ok"] for r in docs.values())
    stats = {r["file_name"]: r for r in documents.file_stats(parsed).collect()}
    assert not stats["stock_data_BBB.json"]["file_ok"]
    caps = documents.market_caps(read_cap_documents(spark, str(folder))).collect()
    assert [(r["symbol"], r["cap_state"], r["market_cap"]) for r in caps] == [
        ("AAA", "value", D("3100000000000.00"))]
    assert entries.select(F.countDistinct("file_id")).first()[0] == 3


def test_indicators_over_bucketed_history_shuffle_nothing(spark, data_dir, scratch):
    history = tables.bar_history(spark, str(data_dir / "sf0.01"))
    bucketed.write_history(history.where("history_id % 9 > 0"), "bars_by_company", f"{scratch}/bars", buckets=6)
    bucketed.write_history(history.where("history_id % 9 = 0"), "bars_by_company", f"{scratch}/bars", buckets=6, append=True)
    crosses = lambda bars: with_next_crosses(with_signals(counted_bars(bars)))
    found = crosses(bucketed.read_history(spark, "bars_by_company"))
    assert rows(found.collect()) == rows(crosses(history).collect())
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in crosses(history)._jdf.queryExecution().executedPlan().toString()
