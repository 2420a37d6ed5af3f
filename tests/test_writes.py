"""Jobs that write tables, and reports without a SQL statement, checked by round trips and brute force."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import rows
from tickwise import jobs, schemas
from tickwise.operators import enrich, legs
from tickwise.operators.reports import _duration_bucket
from tickwise.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def _pick(df, cols):
    return rows(df.select(*cols).collect())


def test_write_backs_equal_the_recomputed_columns(spark, root):
    enriched = jobs.enriched_history(spark, root)
    ind = ["history_id", "company_id", "price_date", "sma30", "sma60", "crossover_signal"]
    assert _pick(jobs.indicator_refresh(spark, root), ind) == _pick(enriched, ind)
    golden = ["history_id", *[c for c in enrich.DERIVED if c.startswith("golden_cross_")]]
    assert _pick(jobs.golden_leg_refresh(spark, root), golden) == _pick(enriched, golden)
    death = ["history_id", *[c for c in enrich.DERIVED if c.startswith("death_cross_")]]
    assert _pick(jobs.death_leg_refresh(spark, root), death) == _pick(enriched, death)
    assert any(r[5] is not None for r in _pick(enriched, ind))


def test_split_adjusted_history_is_compounded_prices_with_their_signals(spark, root):
    out = jobs.split_adjust_history(spark, root)
    prices = ["history_id", "company_id", "price_date", *schemas.BAR_COLUMNS, "volume"]
    assert _pick(out, prices) == _pick(jobs.split_compound(spark, root), prices)
    derived = enrich.enrich_history(jobs.split_compound(spark, root))
    ind = ["history_id", "sma30", "sma60", "crossover_signal"]
    assert _pick(out, ind) == _pick(derived, ind)


def test_bootstrap_seeds_every_company_with_empty_quotes(spark, root):
    out = jobs.table_bootstrap(spark, root).collect()
    firms = tables.firms(spark, root).orderBy("company_id").collect()
    assert [r["company_id"] for r in sorted(out, key=lambda r: r["company_id"])] == list(range(1, len(firms) + 1))
    assert sorted((r["company_name"], r["symbol"]) for r in out) == sorted(
        (r["company_name"], r["symbol"]) for r in firms)
    assert all(r["current_price"] is None and r["current_price_date"] is None and r["market_cap"] is None
               for r in out)
    assert len({r["updated_at"] for r in out}) == 1


def test_database_round_trip_returns_stored_plus_appended_rows(spark, root):
    got = rows(jobs.jdbc_round_trip(spark, root).collect())
    stored = rows(tables.bar_history(spark, root).collect())
    known = {r["company_id"] for r in tables.firms(spark, root).collect()}
    appended = rows(r for r in jobs.history_append(spark, root).collect() if r["company_id"] in known)
    assert got == sorted(stored + appended, key=repr)


def test_archived_documents_parse_back_to_the_winning_entries(spark, root):
    archived = jobs.raw_payload_archive(spark, root).collect()
    winners = {r["file_id"]: r for r in jobs.landed_directory(spark, root).collect()}
    feed = defaultdict(list)
    for r in tables.feed_entries(spark, root).collect():
        feed[r["file_id"]].append(r)
    caps = {r["file_id"]: r["body"] for r in tables.cap_files(spark, root).collect()}
    assert {r["file_id"] for r in archived} == set(winners)
    checked = 0
    for r in archived:
        if r["kind"] == "cap":
            assert r["payload"] == caps[r["file_id"]]
            continue
        entries = sorted(feed[r["file_id"]], key=lambda e: e["entry_seq"])
        if any(e["day_key"] is None for e in entries):
            continue
        assert r["entries"] == len(entries)
        try:
            doc = json.loads(r["payload"], object_pairs_hook=list)
            want = [(e["day_key"], json.loads(e["entry"], object_pairs_hook=list)) for e in entries]
        except json.JSONDecodeError:
            continue  # a file holding a malformed entry is archived as landed, not re-parsed here
        assert doc == [("Time Series (Daily)", want)]
        checked += 1
    assert checked > 0


def test_return_quantiles_sit_at_their_ranks(spark, root):
    got = jobs.leg_return_quantiles(spark, root).collect()
    by_year = defaultdict(list)
    for r in jobs.golden_legs(spark, root).collect():
        if r["percent_change"] is not None:
            by_year[r["golden_date"].year].append(r["percent_change"])
    assert got and {r["year"] for r in got} == set(by_year)
    for r in got:
        values = sorted(by_year[r["year"]])
        n = len(values)
        assert r["legs"] == n
        assert math.isclose(r["mean_percent"], float(sum(values)) / n, rel_tol=1e-12)
        for p, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= math.ceil(p * n) and at_most >= math.floor(p * n)


def test_duration_buckets_match_a_plain_count_and_median(spark, root):
    got = {r["bucket"]: r for r in jobs.leg_duration_buckets(spark, root).collect()}
    held = (legs.golden_legs_with_bars(jobs._crosses(spark, root))
            .withColumn("bucket", _duration_bucket(F.col("bars_held"))).collect())
    by_bucket = defaultdict(list)
    for r in held:
        by_bucket[r["bucket"]].append(r)
    assert got and set(got) == set(by_bucket)
    for bucket, members in by_bucket.items():
        bars = sorted(m["bars_held"] for m in members)
        assert got[bucket]["legs"] == len(members)
        assert got[bucket]["median_bars"] == bars[(len(bars) - 1) // 2]
        priced = [m["percent_change"] for m in members if m["percent_change"] is not None]
        if priced:
            assert math.isclose(got[bucket]["avg_percent"], float(sum(priced)) / len(priced), rel_tol=1e-12)
