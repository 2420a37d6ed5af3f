"""Whole-run plans: the daily run, derived-column refreshes, the split job, bootstrap, archive.

Derived columns are always recomputed from the raw bars and written once per
run as a complete enriched table, replacing the previous one: readers never see
new signals beside old legs, and a split or correction never leaves a stale leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import splits
from tickwise.operators.enrich import enrich_history
from tickwise.operators.load import sums_before
from tickwise.plans.daily_load import LoadRejected, current_history, run_daily_load
from tickwise.plans.warehouse import BatchTables


def refresh_history(history: DataFrame, tables: BatchTables, fast: int = 30, slow: int = 60,
                    split_events: DataFrame | None = None, table: str = "enriched_history") -> DataFrame:
    """Recompute all 13 derived columns (optionally on split-adjusted prices) and replace the table."""
    bars = history if split_events is None else splits.split_compound(history, split_events)
    tables.replace(enrich_history(bars, fast, slow), table)
    return tables.read(table)


def full_refresh(landing, base_history: DataFrame, tables: BatchTables, split_events: DataFrame | None = None,
                 adjust_splits: bool = False, fast: int = 30, slow: int = 60) -> DataFrame:
    """The daily run: load (all or nothing), optional split adjustment, indicators and legs.

    A rejected load appends nothing; the enriched history is still rebuilt from
    what is stored.
    """
    try:
        run_daily_load(landing, base_history, tables)
    except LoadRejected:
        pass
    combined = current_history(tables, base_history)
    return refresh_history(combined, tables, fast, slow, split_events if adjust_splits else None)


def split_adjust_history(history: DataFrame, split_events: DataFrame, tables: BatchTables,
                         fast: int = 30, slow: int = 60) -> DataFrame:
    """The manual split job: adjusted history written beside the raw one, derived columns refreshed."""
    out = refresh_history(history, tables, fast, slow, split_events, table="adjusted_history")
    return out.select("history_id", "company_id", "price_date", *schemas.BAR_COLUMNS, "volume",
                      "sma30", "sma60", "crossover_signal")


def table_bootstrap(seed: DataFrame, tables: BatchTables) -> DataFrame:
    """Create the typed tables: companies from an ordered (name, symbol) seed, empty history.

    ``seed`` carries ``company_name``, ``symbol`` and an ``ordinal`` giving list
    order; ids are positions from 1. Every row shares one load timestamp. A NULL
    symbol is rejected before anything is written.
    """
    if not seed.where(F.col("symbol").isNull()).isEmpty():
        raise ValueError("seed rows must have a symbol")
    spark = seed.sparkSession
    numbered = (sums_before(seed.withColumn("_one", F.lit(1)), ["ordinal"], "_one", "_position")
                .select((F.col("_position") + 1).cast("long").alias("company_id"), "company_name", "symbol"))
    company = numbered.select(
        "company_id", "company_name", "symbol",
        F.lit(None).cast(schemas.PRICE).alias("current_price"),
        F.lit(None).cast("date").alias("current_price_date"),
        F.lit(None).cast(schemas.MARKET_CAP).alias("market_cap"),
        F.localtimestamp().alias("updated_at"))
    tables.replace(spark.createDataFrame([], schemas.ENRICHED_HISTORY), "stock_price_history")
    tables.replace(company, "stock_company")
    return tables.read("stock_company")


def archive_payloads(payloads: DataFrame, tables: BatchTables) -> DataFrame:
    """Replace the raw archive, partitioned by kind."""
    tables.replace(payloads, "raw_payload_archive", partition_by=["kind"])
    return tables.read("raw_payload_archive")
