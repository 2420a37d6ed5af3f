"""Loads and streams that go on from what the last one left (tickers and prices are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import rows
from test_load import cap_file, firm, landing, price_file
from tickwise import jobs, session
from tickwise.plans.daily_load import run_daily_load
from tickwise.plans.warehouse import BatchTables

VALUES = ["11.0", "12.0", "10.5", "11.5", "200"]


def test_loads_in_a_row_repeat_no_day_and_no_id(spark, scratch):
    """The original company table is passed each time; delivery 100 follows delivery 2."""
    tables = BatchTables(spark, scratch)
    first, second = (price_file(k, "AAA", {f"2024-01-{d:02d}": VALUES for d in days}, delivery=k) for k, days in ((2, (3, 2)), (100, (5, 4, 3, 2))))
    for entries, delivery in ((first, 2), (second, 100), (second, 101)):
        entries = [(x[0], delivery, *x[2:]) for x in entries]
        ld = landing(spark, [firm(1, "AAA"), firm(2, " AAA")], entries, cap_file(1000 + delivery, "AAA", delivery=delivery))
        run_daily_load(ld, ld.history, tables)
    stored = tables.rows("history").collect()
    assert sorted((r.company_id, r.price_date.day) for r in stored) == [(c, d) for c in (1, 2) for d in (2, 3, 4, 5)]
    assert sorted(r.history_id for r in stored) == [*range(1, 9)]
    assert [x.split("-")[0] for x in tables.committed()] == ["d2", "d100", "d101"]
    assert {r.current_price_date for r in tables.latest("company").collect()} == {dt.date(2024, 1, 5)}


@pytest.fixture()
def lasting(spark, scratch):
    spark.conf.set("spark.tickwise.tables.dir", f"{scratch}/kept")
    yield f"{scratch}/kept"
    spark.conf.unset("spark.tickwise.tables.dir")


def test_stream_reads_tables_of_several_part_files_and_resumes(spark, data_dir, scratch, lasting):
    root = f"{scratch}/tables"
    for name in ("firms", "bar_history", "feed_entries", "cap_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    want = rows(jobs.delivery_replay(spark, root).select("company_id", "price_date", "price_close").collect())
    ingested = lambda: rows(jobs.stream_ingest(spark, root).select("company_id", "price_date", "price_close").collect())
    assert want and ingested() == want
    # Another checkpoint folder, as a new session has, changes nothing: the state is kept in the lasting folder.
    spark.sparkContext.setCheckpointDir(f"{scratch}/later")
    assert ingested() == want


def test_each_kind_of_load_commits_its_own_batch(spark, data_dir, lasting):
    """The strict load is refused here, the other one still finds its tables empty; a repeat adds nothing."""
    root = f"{data_dir}/sf0.001"
    want = rows(jobs.quarantine_load(spark, root).collect())
    tables = jobs._loaded_tables(spark, "any", root)
    assert want and len(tables.committed()) == 1 and not tables.rows("quarantine").isEmpty()
    assert jobs.daily_load(spark, root).isEmpty()
    assert rows(jobs.quarantine_load(spark, root).collect()) == want
    assert jobs._loaded_tables(spark, "any", f"{data_dir}/odd").committed() == []


def test_folders_of_jobs_differ_for_different_sources(spark):
    long = "/data/" + "x" * 200
    places = ["/data/a-b", "/data/a_b", f"/one{long}", f"/two{long}"]
    assert len({session.job_dir(spark, "job", x) for x in places}) == 4
