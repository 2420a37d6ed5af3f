"""The daily incremental load, as an all-or-nothing batch and as a per-company quarantine.

All-or-nothing: every company must have a valid winning price file, and a usable cap file when it has new bars; files for
unknown symbols are ignored. Any violation means nothing is written and
``LoadRejected`` carries the violations as a DataFrame. Otherwise the new bars
are appended to the history, the company snapshot is rewritten and an audit row
is written, in that order, under one batch id, and the batch is committed last.

Quarantine: violating companies, and those that share a symbol, are written to a quarantine table and left
untouched; the others load.

Both read the company marks from the warehouse's latest committed company table
when there is one, so a rerun after a successful load appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import load
from tickwise.plans.warehouse import BatchTables


class LoadRejected(Exception):
    """The load found violations and wrote nothing."""

    def __init__(self, violations: DataFrame):
        super().__init__("load rejected: landed files or companies violate the load rules")
        self.violations = violations


@dataclass
class LoadResult:
    batch_id: str
    appended: DataFrame
    company: DataFrame
    audit: DataFrame
    quarantine: DataFrame | None = None


COMPANY_COLUMNS = [f.name for f in schemas.FIRMS.fields]


def current_history(tables: BatchTables, base: DataFrame) -> DataFrame:
    appended = tables.rows("history")
    if appended is None:
        return base
    return base.unionByName(appended.select(*base.columns))


def continued(landing, history: DataFrame, tables: BatchTables):
    """The landing with the company table as the last load left it, and the stored history with all loads' bars."""
    company = tables.latest("company")
    return (landing if company is None else landing.with_firms(company.select(*COMPANY_COLUMNS))), current_history(tables, history)


def batch_id_of(landing) -> str:
    """A load is identified by the newest landed delivery it sees, so a retry reuses it."""
    row = landing.winners.agg(F.max("delivery_id"), F.max("landed_at")).first()
    return f"d{row[0]}-{row[1]:%Y%m%dT%H%M%S}" if row[0] is not None else "empty"


def run_daily_load(landing, history: DataFrame, tables: BatchTables, batch_id: str | None = None) -> LoadResult:
    """Validate everything, then append, snapshot and audit under one committed batch."""
    batch_id = batch_id or batch_id_of(landing)
    if batch_id in tables.committed():
        return LoadResult(batch_id, tables.rows("history", [batch_id]), tables.rows("company", [batch_id]),
                          tables.rows("audit", [batch_id]))
    landing, history = continued(landing, history, tables)
    # Firms may share a symbol: each takes the file's bars after its own mark.
    violations = landing.violations.where("reason <> 'duplicate_symbol'")
    if not violations.isEmpty():
        raise LoadRejected(violations)
    appended = load.history_append(landing.new_bars, history)
    tables.write(appended, "history", batch_id)
    appended = tables.rows("history", [batch_id])
    snapshot = landing.snapshot
    tables.write(snapshot.select(*COMPANY_COLUMNS), "company", batch_id)
    audit = load.load_audit(landing.new_bars, landing.firms, snapshot, landing.winners, landing.unknown)
    tables.write(audit, "audit", batch_id)
    tables.commit(batch_id)
    return LoadResult(batch_id, appended, tables.rows("company", [batch_id]), tables.rows("audit", [batch_id]))


def run_quarantine_load(landing, history: DataFrame, tables: BatchTables, batch_id: str | None = None) -> LoadResult:
    """Load the good companies; write the bad ones with their reasons to a quarantine table."""
    batch_id = batch_id or f"{batch_id_of(landing)}-quarantine"
    if batch_id in tables.committed():
        return LoadResult(batch_id, tables.rows("history", [batch_id]), tables.rows("company", [batch_id]),
                          tables.rows("audit", [batch_id]), tables.rows("quarantine", [batch_id]))
    landing, history = continued(landing, history, tables)
    violations = landing.violations
    tables.write(violations, "quarantine", batch_id)
    bad = tables.rows("quarantine", [batch_id]).select("company_id").distinct()
    good_bars = landing.new_bars.join(bad, "company_id", "left_anti")
    appended = load.history_append(good_bars, history)
    tables.write(appended, "history", batch_id)
    good = landing.firms.select("company_id").join(bad, "company_id", "left_anti")
    snapshot = load.company_snapshot(landing.firms, load.latest_bar(good_bars), landing.firm_caps, eligible=good)
    tables.write(snapshot.select(*COMPANY_COLUMNS), "company", batch_id)
    audit = load.load_audit(good_bars, landing.firms, snapshot, landing.winners, landing.unknown).withColumn(
        "companies_quarantined", bad.select(F.count(F.lit(1))).scalar())
    tables.write(audit, "audit", batch_id)
    tables.commit(batch_id)
    return LoadResult(batch_id, tables.rows("history", [batch_id]), tables.rows("company", [batch_id]),
                      tables.rows("audit", [batch_id]), tables.rows("quarantine", [batch_id]))


def empty_appended(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.BAR_HISTORY)
