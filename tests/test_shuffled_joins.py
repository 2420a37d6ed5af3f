"""Jobs that keep tables, with every join shuffled as it is on large tables (tickers and prices are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from test_load import cap_file, firm, price_file
from tickwise import jobs, schemas
from tickwise.sources import tables

COMPANIES = 40


@pytest.fixture()
def folder(spark, scratch):
    """Each company has 70 stored bars and a file with the last of them and two more."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    start = dt.date(2023, 10, 25)
    days = [start + dt.timedelta(k) for k in range(72)]
    price = lambda company, k: 10 + (k * company) % 7
    made = {"firms": [], "bar_history": [], "feed_entries": [], "cap_files": []}
    for c in range(1, COMPANIES + 1):
        made["firms"].append(firm(c, f"T{c}", days[69]))
        made["bar_history"] += [(c * 100 + k, c, days[k], *[D(price(c, k))] * 4, D(1)) for k in range(70)]
        made["feed_entries"] += price_file(c, f"T{c}", {str(days[k]): [str(price(c, k))] * 4 + ["1"] for k in (71, 70, 69)})
        made["cap_files"] += cap_file(1000 + c, f"T{c}")
    for name, found in made.items():
        spark.createDataFrame(found, schemas.TABLES[name]).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    yield scratch
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_union_is_dealt_by_key_before_it_is_grouped(spark, folder):
    """Each part and then the union: Spark may run a union with its parts one after the other."""
    spark.conf.unset("spark.sql.unionOutputPartitioning")
    bars = tables.bar_history(spark, folder).groupBy("company_id").agg(F.max("price_date").alias("day"))
    grouped = bars.unionByName(bars.where("day is not null")).groupBy("company_id").count()
    assert grouped._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_stream_outputs(spark, folder):
    rows = {"stream_ingest": 2 * COMPANIES, "stream_late_drop": COMPANIES, "stream_load_audit": 1, "stream_refresh": 72 * COMPANIES, "stream_signal_alerts": 23, "stream_snapshot_upsert": COMPANIES}
    assert {name: getattr(jobs, name)(spark, folder).count() for name in rows} == rows


def test_daily_run_outputs(spark, folder):
    rows = {"daily_runs": 2 * COMPANIES, "refresh_changes": 2 * COMPANIES + 23}
    assert {name: getattr(jobs, name)(spark, folder).count() for name in rows} == rows
