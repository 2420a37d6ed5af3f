"""Delivery replay and the ingest stream against a one-delivery-at-a-time loop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import diff, rows
from tickwise import jobs, schemas
from tickwise.operators import documents, load, replay
from tickwise.operators.bars import counted_bars
from tickwise.operators.enrich import enrich_counted
from tickwise.sources import tables
from tickwise.sources.landing import cap_rows_as_landed, price_rows_as_landed
from tickwise.streaming import ingest
from tickwise.streaming.ingest import DeliveryStream

BAR = ["company_id", "price_date", "price_open", "price_high", "price_low", "price_close", "volume"]


def sequential_replay(spark, root, details=False):
    """Apply deliveries one at a time with the single-load operators (the slow, obvious way).

    Returns the appended rows, and with ``details`` also the per-delivery audit,
    the late drops and the final company table.
    """
    entries, caps = tables.feed_entries(spark, root), tables.cap_files(spark, root)
    stored = tables.bar_history(spark, root)
    stored_days = {(r[0], r[1]) for r in stored.select("company_id", "price_date").collect()}
    order = (entries.select("delivery_id", "landed_at").unionByName(caps.select("delivery_id", "landed_at"))
             .groupBy("delivery_id").agg(F.min("landed_at").alias("t")).orderBy("t", "delivery_id").collect())
    firms = tables.firms(spark, root)
    out, seen, audit, late = [], [], [], []
    for n, d in enumerate(order, start=1):
        delivery = d["delivery_id"]
        seen.append(delivery)
        ld = jobs.Landing(spark, root, firms=firms, entries=entries.where(F.col("delivery_id").isin(seen)),
                          caps=caps.where(F.col("delivery_id").isin(seen)))
        bad = {r[0] for r in ld.violations.select("company_id").collect()}
        good = ld.new_bars.where(~F.col("company_id").isin(list(bad) or [-1]))
        appended = good.select(*BAR).collect()
        out += [tuple(r) + (delivery,) for r in appended]
        if details:
            winner = {r["file_id"]: r["delivery_id"] for r in ld.winners.collect()}
            marks = {r["company_id"]: r["mark"] for r in ld.matches.collect()}
            landed_now = set()
            for m in ld.matches.collect():
                if winner.get(m["price_file_id"]) == delivery or winner.get(m["cap_file_id"]) == delivery:
                    landed_now.add(m["company_id"])
            audit.append((delivery, n, len(appended), len({r[0] for r in appended}), len(bad & landed_now)))
            parsed = {}
            for r in ld.parsed.where("day_key IS NOT NULL").select("file_id", "price_date").collect():
                parsed.setdefault(r[0], []).append(r[1])
            for m in ld.matches.collect():
                c, mark = m["company_id"], marks[m["company_id"]]
                if c in bad or mark is None or winner.get(m["price_file_id"]) != delivery:
                    continue
                days = [x for x in parsed.get(m["price_file_id"], []) if x <= mark]
                if days:
                    gaps = sum(1 for x in days if (c, x) not in stored_days)
                    late.append((delivery, c, mark, len(days), min(days), max(days), gaps))
        eligible = firms.select("company_id").where(~F.col("company_id").isin(list(bad) or [-1]))
        snap = load.company_snapshot(firms, load.latest_bar(good), ld.firm_caps, eligible=eligible)
        firms = spark.createDataFrame(snap.drop("updated").collect(), tables.firms(spark, root).schema)
    if details:
        return out, audit, late, firms
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_sequential_loads(spark, data_dir, scale):
    root = str(data_dir / scale)
    got = rows(jobs.delivery_replay(spark, root).select(*BAR, "delivery_id").collect())
    want = rows(sequential_replay(spark, root))
    assert got == want, diff(got, want)


def test_replay_never_repeats_a_day(spark, data_dir):
    out = jobs.delivery_replay(spark, str(data_dir / "sf0.01"))
    assert out.groupBy("company_id", "price_date").count().where("count > 1").isEmpty()
    assert out.select("history_id").distinct().count() == out.count()


def _land_deliveries(spark, root, folder, only=None):
    """Write each delivery as its own file of landed rows, in landing order."""
    entries, caps = tables.feed_entries(spark, root), tables.cap_files(spark, root)
    landed = price_rows_as_landed(entries).unionByName(cap_rows_as_landed(caps))
    order = [r[0] for r in landed.groupBy("delivery_id").agg(F.min("landed_at").alias("t"))
             .orderBy("t", "delivery_id").collect()]
    for i, d in enumerate(order):
        if only is None or i in only:
            landed.where(F.col("delivery_id") == d).coalesce(1).write.mode("overwrite").parquet(f"{folder}/d{i:04d}")
    return order


def _stream_rows(stream):
    return rows(stream.appended().select(*BAR, "delivery_id").collect())


def test_stream_equals_replay_across_batches_and_restart(spark, data_dir, scratch):
    root = str(data_dir / "sf0.01")
    want = rows(jobs.delivery_replay(spark, root).select(*BAR, "delivery_id").collect())
    firms, history = tables.firms(spark, root), tables.bar_history(spark, root)
    landing = f"{scratch}/landing"
    # First run sees only the first delivery, then stops.
    order = _land_deliveries(spark, root, landing, only={0})
    stream = DeliveryStream(spark, firms, history, f"{scratch}/state")
    stream.run_landed(landing + "/*")
    assert stream.committed() == [0]
    # The rest lands; a new stream object over the same state resumes.
    _land_deliveries(spark, root, landing, only=set(range(1, len(order))))
    DeliveryStream(spark, firms, history, f"{scratch}/state").run_landed(landing + "/*")
    stream = DeliveryStream(spark, firms, history, f"{scratch}/state")
    assert len(stream.committed()) == len(order)
    got = _stream_rows(stream)
    assert got == want, diff(got, want)
    # A replayed delivery (the same files landing again) appends nothing.
    _land_deliveries(spark, root, f"{scratch}/landing_again", only={0})
    spark.read.parquet(f"{scratch}/landing_again/d0000").write.parquet(f"{landing}/d9999")
    DeliveryStream(spark, firms, history, f"{scratch}/state").run_landed(landing + "/*")
    assert _stream_rows(DeliveryStream(spark, firms, history, f"{scratch}/state")) == want


def test_stream_job_equals_replay(spark, data_dir):
    root = str(data_dir / "odd")
    want = rows(jobs.delivery_replay(spark, root).select(*BAR).collect())
    got = rows(jobs.stream_ingest(spark, root).select(*BAR).collect())
    assert got == want, diff(got, want)


def test_stream_outputs_equal_sequential_loads(spark, data_dir):
    root = str(data_dir / "odd")
    bars, audit, late, final = sequential_replay(spark, root, details=True)
    got_audit = rows(jobs.stream_load_audit(spark, root).collect())
    assert got_audit == rows(audit), diff(got_audit, rows(audit))
    got_late = rows(jobs.stream_late_drop(spark, root).collect())
    assert got_late == rows(late), diff(got_late, rows(late))
    got_snap = rows(jobs.stream_snapshot_upsert(spark, root).collect())
    assert got_snap == rows(final.collect()), diff(got_snap, rows(final.collect()))
    # Alerts: signals on stored plus streamed bars, for the streamed bars only.
    from tickwise.operators.indicators import with_signals
    streamed = spark.createDataFrame([b[:7] for b in bars], schemas.NEW_BARS)
    combined = (tables.bar_history(spark, root).drop("history_id").withColumn("s", F.lit(0))
                .unionByName(streamed.withColumn("s", F.lit(1))))
    best = counted_bars(combined.withColumn("history_id", F.lit(0)), priority=F.col("s"))
    sig = with_signals(best).where("s = 1 AND crossover_signal IS NOT NULL")
    delivery = {(b[0], b[1]): b[7] for b in bars}
    want = rows((r["company_id"], r["price_date"], delivery[(r["company_id"], r["price_date"])],
                 r["crossover_signal"], r["price_close"]) for r in sig.collect())
    got = rows(jobs.stream_signal_alerts(spark, root).collect())
    assert got == want, diff(got, want)


def test_sweep_row_for_the_default_windows_agrees_with_golden_legs(spark, data_dir):
    root = str(data_dir / "sf0.01")
    row = [r for r in jobs.window_sweep(spark, root).collect() if (r["fast"], r["slow"]) == (30, 60)][0]
    legs_df = jobs.golden_legs(spark, root)
    assert row["legs"] == legs_df.count()
    assert row["wins"] == legs_df.where("price_change > 0").count()
    signals = jobs.crossover_signals(spark, root)
    assert row["golden_crosses"] == signals.where("crossover_signal = 'Golden Cross'").count()
    assert row["death_crosses"] == signals.where("crossover_signal = 'Death Cross'").count()


@pytest.mark.parametrize("whole_after", [1, 30])
def test_stream_refresh_equals_one_batch_over_stored_plus_replayed_bars(spark, data_dir, scratch, monkeypatch, whole_after):
    """In several micro-batches, of which each stores only what it touches, or everything."""
    monkeypatch.setattr(ingest, "WHOLE_AFTER", whole_after)
    root = str(data_dir / "sf0.01")
    stored = tables.bar_history(spark, root)
    landing = f"{scratch}/landing"
    order = _land_deliveries(spark, root, landing)
    stream = DeliveryStream(spark, tables.firms(spark, root), stored, f"{scratch}/state")
    stream.run_landed(landing + "/*")
    assert len(stream.committed()) == len(order)
    combined = stored.unionByName(stream.appended().select(*stored.columns))
    want = rows(enrich_counted(counted_bars(combined)).drop("history_id", "price_open", "price_high", "price_low", "volume").collect())
    got = rows(stream.refreshed().collect())
    assert got == want, diff(got, want)
    # The last delivery brings bars for few companies, and little is stored for it.
    last = stream._committed_rows("enriched", stream.committed()[-1:])
    new = stream._committed_rows("bars", stream.committed()[-1:])
    assert last.where("change = 'added'").count() == new.count()
    if whole_after > 1:
        assert stream._committed_rows("legs", stream.committed()[-1:]).count() == new.select("company_id").distinct().count()
