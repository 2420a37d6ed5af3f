"""The incremental load: which landed bars are new, and what the load changes.

A company is matched to the winning price and market-cap files named after its
cleaned symbol. Bars of its winning price file dated strictly after its
high-water mark (``current_price_date``; every bar when NULL) are new; older
rows, corrections and gap fills are dropped. The mark comes from the company
table only, never from the stored history.

All joins here are equi-joins between the (large) entries and small per-file or
per-company tables; adaptive execution broadcasts the small side when its
measured size allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas, session
from tickwise.functions.symbols import cap_file_name, clean_symbol, price_file_name
from tickwise.operators.documents import CAP_USABLE, ENTRY_FIELDS, by_file_day, entries_of_files, parse_entries

NEW_BAR_COLUMNS = ["company_id", "price_date", *ENTRY_FIELDS]
APPENDED_COLUMNS = ["history_id", *NEW_BAR_COLUMNS]


def firm_symbols(firms: DataFrame) -> DataFrame:
    """Firms with ``symbol_clean`` and ``symbol_firms`` (rows sharing that cleaned symbol)."""
    return firms.withColumn("symbol_clean", clean_symbol(F.col("symbol"))).withColumn(
        "symbol_firms", F.count(F.lit(1)).over(Window.partitionBy("symbol_clean")))


def file_symbol_match(firms: DataFrame, winners: DataFrame) -> DataFrame:
    """One row per firm with its winning price and cap file ids (NULL when absent)."""
    f = firm_symbols(firms)
    by_name = winners.select("file_name", "file_id")
    price = by_name.select(F.col("file_name").alias("_pn"), F.col("file_id").alias("price_file_id"))
    cap = by_name.select(F.col("file_name").alias("_cn"), F.col("file_id").alias("cap_file_id"))
    return (f.join(price, price_file_name(f["symbol_clean"]) == price["_pn"], "left")
            .join(cap, cap_file_name(f["symbol_clean"]) == cap["_cn"], "left")
            .select("company_id", "symbol_clean", "price_file_id", "cap_file_id", "symbol_firms",
                    F.col("current_price_date").alias("mark")))


def winning_entries(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Parsed entries of the price files some firm currently reads (whole files only)."""
    wanted = matches.where(F.col("price_file_id").isNotNull()).select(F.col("price_file_id").alias("file_id"))
    return parse_entries(entries_of_files(entries, wanted))


def new_bars(matches: DataFrame, parsed: DataFrame) -> DataFrame:
    """Bars of each firm's winning, valid price file dated after the firm's mark."""
    rows = parsed.where(F.col("day_key").isNotNull() & F.col("file_ok")).select(
        F.col("file_id").alias("price_file_id"), "price_date", *ENTRY_FIELDS)
    m = matches.select("company_id", "price_file_id", "mark")
    return (rows.join(m, "price_file_id")
            .where(F.col("mark").isNull() | (F.col("price_date") > F.col("mark")))
            .select(*NEW_BAR_COLUMNS))


def sums_before(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows with smaller ``keys``, which are unique.

    Rows are dealt into ranges of keys; each range is summed by itself, and only one
    row for each range meets in a single task.
    """
    ranges = session.materialize(rows.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    upto = lambda window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = (ranges.groupBy("_range").agg(F.sum(value).alias(value))
               .select("_range", upto(Window.orderBy("_range")).alias("_earlier")))
    return (ranges.join(earlier, "_range")
            .withColumn(name, F.col("_earlier") + upto(Window.partitionBy("_range").orderBy(*keys))).drop("_range", "_earlier"))


def number_new_rows(bars: DataFrame, last_id, order_keys=("company_id",)) -> DataFrame:
    """Give new rows surrogate ids ``last_id + n``.

    ``n`` numbers rows by ``order_keys`` ascending, then price_date descending.
    Rows are numbered within each group, and each group's offset comes from
    ``sums_before``, so no window ever sees all groups.
    """
    keys = list(order_keys)
    counts = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sums_before(counts, keys, "_n", "_offset").drop("_n")
    within = Window.partitionBy(*keys).orderBy(F.col("price_date").desc())
    return (bars.join(offsets, keys)
            .withColumn("history_id", (F.lit(last_id) + F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_offset"))


def last_history_id(history: DataFrame):
    """Largest stored history_id (0 for an empty table), as a scalar subquery column."""
    return F.coalesce(history.select(F.max("history_id")).scalar(), F.lit(0).cast("long"))


def history_append(bars: DataFrame, history: DataFrame) -> DataFrame:
    return number_new_rows(bars, last_history_id(history)).select(*APPENDED_COLUMNS)


def latest_bar(bars: DataFrame) -> DataFrame:
    """Newest new date and its close per company: the new mark and quote."""
    return bars.groupBy("company_id").agg(
        F.max("price_date").alias("price_date"),
        F.max_by("price_close", "price_date").alias("price_close"),
        F.count(F.lit(1)).alias("new_rows"))


def firm_caps(matches: DataFrame, caps_parsed: DataFrame) -> DataFrame:
    """Each firm's winning cap file state and value; 'absent' when no file landed."""
    c = caps_parsed.select(F.col("file_id").alias("cap_file_id"), "cap_state", "market_cap")
    return (matches.join(c, "cap_file_id", "left")
            .select("company_id", "symbol_clean", "cap_file_id",
                    F.when(F.col("cap_file_id").isNull(), "absent").otherwise(F.col("cap_state")).alias("cap_state"),
                    "market_cap"))


def company_snapshot(firms: DataFrame, latest: DataFrame, caps_of_firms: DataFrame,
                     eligible: DataFrame | None = None) -> DataFrame:
    """Upsert quotes, marks and caps for firms with new bars and a usable cap file.

    A matched JSON null cap overwrites the stored cap with NULL, so the update is
    a ``when(updated, new).otherwise(old)``, never a ``coalesce``. ``eligible``
    optionally restricts updates to a set of company ids.
    """
    lb = latest.select("company_id", F.col("price_date").alias("_d"), F.col("price_close").alias("_c"))
    cp = caps_of_firms.select("company_id", F.col("cap_state").alias("_s"), F.col("market_cap").alias("_m"))
    out = firms.join(lb, "company_id", "left").join(cp, "company_id", "left")
    updated = F.col("_d").isNotNull() & F.col("_s").isin(*CAP_USABLE)
    if eligible is not None:
        out = out.join(eligible.select("company_id", F.lit(True).alias("_ok")), "company_id", "left")
        updated = updated & F.coalesce(F.col("_ok"), F.lit(False))
    return out.select(
        "company_id", "company_name", "symbol",
        F.when(updated, F.col("_c")).otherwise(F.col("current_price")).cast(schemas.PRICE).alias("current_price"),
        F.when(updated, F.col("_d")).otherwise(F.col("current_price_date")).alias("current_price_date"),
        F.when(updated, F.col("_m")).otherwise(F.col("market_cap")).cast(schemas.MARKET_CAP).alias("market_cap"),
        "updated_at",
        updated.alias("updated"))


def changed_companies(firms: DataFrame, bars: DataFrame) -> DataFrame:
    agg = bars.groupBy("company_id").agg(F.min("price_date").alias("first_new"),
                                         F.max("price_date").alias("new_mark"),
                                         F.count(F.lit(1)).alias("new_rows"))
    return (firms.select("company_id", F.col("current_price_date").alias("old_mark"))
            .join(agg, "company_id").select("company_id", "old_mark", "first_new", "new_mark", "new_rows"))


def missing_price_files(firms: DataFrame, entries: DataFrame) -> DataFrame:
    """Firms with no landed price file of their cleaned symbol, in any version."""
    names = entries.select(F.col("file_name").alias("_pn")).distinct()
    f = firm_symbols(firms)
    return (f.join(names, price_file_name(f["symbol_clean"]) == names["_pn"], "left_anti")
            .select("company_id", "symbol_clean"))


def missing_cap_files(bars: DataFrame, caps_of_firms: DataFrame) -> DataFrame:
    """Firms with new bars whose winning cap file is absent or unusable."""
    changed = bars.select("company_id").distinct()
    return (caps_of_firms.join(changed, "company_id", "left_semi")
            .where(~F.col("cap_state").isin(*CAP_USABLE))
            .select("company_id", "symbol_clean", "cap_state"))


def unknown_symbol_files(firms: DataFrame, winners: DataFrame) -> DataFrame:
    """Winning files whose symbol matches no firm (or whose name has another form)."""
    known = firm_symbols(firms).select(F.col("symbol_clean").alias("symbol")).distinct()
    return (winners.join(known, "symbol", "left_anti")
            .select("file_name", "kind", "symbol", "file_id"))


def files_of_firms(firms: DataFrame, files: DataFrame) -> DataFrame:
    """``file_id`` and ``company_id`` for each landed price file of a firm's cleaned symbol."""
    named = firms.select("company_id", price_file_name(clean_symbol(F.col("symbol"))).alias("file_name"))
    return files.select("file_id", "file_name").join(named, "file_name").select("file_id", "company_id")


def symbol_universe(firms: DataFrame, files: DataFrame, documents: DataFrame) -> DataFrame:
    """Parsed price entries restricted to the cleaned symbols of the company table.

    Files are matched first, so entries stay where their ``file_id`` has put them.
    """
    return (documents.join(files_of_firms(firms, files), "file_id", "left_semi")
            .select("file_id", "entry_seq", "symbol", "price_date", "price_close", "entry_ok", "file_ok"))


def firm_violations(matches: DataFrame, stats: DataFrame, caps_of_firms: DataFrame, bars: DataFrame) -> DataFrame:
    """Reasons a firm would fail the load, one row per (company_id, reason)."""
    ok = stats.select(F.col("file_id").alias("price_file_id"), "file_ok")
    changed = bars.select("company_id").distinct().withColumn("has_new", F.lit(True))
    cap = caps_of_firms.select("company_id", "cap_state")
    f = (matches.join(ok, "price_file_id", "left").join(changed, "company_id", "left").join(cap, "company_id", "left"))
    has_new = F.coalesce(F.col("has_new"), F.lit(False))
    reasons = F.array(
        F.when(F.col("symbol_firms") > 1, F.lit("duplicate_symbol")),
        F.when(F.col("price_file_id").isNull(), F.lit("missing_price_file")),
        F.when(F.col("price_file_id").isNotNull() & ~F.coalesce(F.col("file_ok"), F.lit(False)),
               F.lit("bad_price_file")),
        F.when(has_new & (F.col("cap_state") == "absent"), F.lit("missing_cap_file")),
        F.when(has_new & F.col("cap_state").isin("missing", "invalid"), F.lit("bad_cap_file")),
    )
    return (f.select("company_id", "symbol_clean", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")))


def load_audit(bars: DataFrame, firms: DataFrame, snapshot: DataFrame, winners: DataFrame,
               unknown: DataFrame) -> DataFrame:
    """One row: bars inserted, companies scanned, with new bars, updated; files scanned and ignored."""
    spark = bars.sparkSession
    return spark.range(1).select(
        bars.select(F.count(F.lit(1))).scalar().alias("rows_inserted"),
        firms.select(F.count(F.lit(1))).scalar().alias("companies_scanned"),
        bars.select(F.count_distinct("company_id")).scalar().alias("companies_with_new_bars"),
        snapshot.select(F.count(F.when(F.col("updated"), 1))).scalar().alias("companies_updated"),
        winners.select(F.count(F.when(F.col("kind") == "price", 1))).scalar().alias("files_scanned"),
        unknown.select(F.count(F.lit(1))).scalar().alias("files_ignored"),
    )


def dropped_late_rows(matches: DataFrame, parsed: DataFrame, history: DataFrame) -> DataFrame:
    """Entries at or before the mark that the stored history lacks: gap fills the load drops."""
    rows = parsed.where(F.col("day_key").isNotNull() & F.col("file_ok")).select(
        F.col("file_id").alias("price_file_id"), "price_date", "price_close")
    stored = history.select("company_id", "price_date")
    return (rows.join(matches.where(F.col("mark").isNotNull()).select("company_id", "price_file_id", "mark"),
                      "price_file_id")
            .where(F.col("price_date") <= F.col("mark"))
            .join(stored, ["company_id", "price_date"], "left_anti")
            .select("company_id", "price_date", F.col("price_file_id").alias("file_id"), "price_close"))


def corrections_report(firms: DataFrame, files: DataFrame, documents_all: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Re-sent entries whose values differ from the counted stored bar of the same day.

    Every landed version is compared, by its last valid entry of a day. Files are
    matched to firms first; entries then join on ``file_id``, by which they are
    already partitioned, and meet the stored bars on company and day.
    """
    day = F.col("price_date")
    valid = documents_all.where("entry_ok").withColumn("_next", F.lead(day).over(by_file_day()))
    sent = valid.where(F.col("_next").isNull() | (F.col("_next") != day)).select(
        "file_id", "price_date", *[F.col(c).alias(f"sent_{c}") for c in ENTRY_FIELDS])
    stored = stored_bars.select("company_id", "price_date", *ENTRY_FIELDS)
    diffs = [F.when(~F.col(f"sent_{c}").eqNullSafe(F.col(c)), 1).otherwise(0) for c in ENTRY_FIELDS]
    return (sent.join(files_of_firms(firms, files), "file_id").join(stored, ["company_id", "price_date"])
            .withColumn("fields_changed", sum(diffs[1:], diffs[0]).cast("int"))
            .where(F.col("fields_changed") > 0)
            .select("file_id", "company_id", "price_date", F.col("price_close").alias("stored_close"),
                    F.col("sent_price_close").alias("sent_close"), "fields_changed"))


def history_repair(firms: DataFrame, documents_all: DataFrame, history: DataFrame) -> DataFrame:
    """Stored bars with the values that valid files re-sent, plus the days they fill, one row per company and day.

    Only days up to a company's mark are repaired; later ones are for the load. The
    latest landed file holding a day counts, value by value: a NULL sent keeps the
    stored value. ``documents_all`` are all parsed price entries. Stored and sent bars
    meet in one aggregate, so copies and re-sent days are combined before the shuffle.
    """
    alone = firm_symbols(firms).where((F.col("symbol_firms") == 1) & F.col("current_price_date").isNotNull())
    names = alone.select("company_id", price_file_name(F.col("symbol_clean")).alias("file_name"), F.col("current_price_date").alias("mark"))
    values = F.struct(*ENTRY_FIELDS)
    sent = (documents_all.where(F.col("file_ok") & F.col("day_key").isNotNull()).join(names, "file_name").where(F.col("price_date") <= F.col("mark"))
            .select("company_id", "price_date", F.lit(None).cast("bigint").alias("history_id"), F.struct("landed_at", "file_id").alias("file"), values.alias("bar")))
    stored = history.select("company_id", "price_date", "history_id", F.lit(None).cast(sent.schema["file"].dataType).alias("file"), values.alias("bar"))
    days = stored.unionByName(sent).groupBy("company_id", "price_date").agg(
        F.max("history_id").alias("history_id"), F.max_by("bar", "history_id").alias("old"), F.max("file").alias("file"), F.max_by("bar", "file").alias("new"))
    repaired = {c: F.coalesce(F.col("new")[c], F.col("old")[c]) for c in ENTRY_FIELDS}
    same = reduce(lambda a, b: a & b, (v.eqNullSafe(F.col("old")[c]) for c, v in repaired.items()))
    change = F.when(F.col("history_id").isNull(), "filled").when(same, "kept").otherwise("corrected")
    rows = session.stored(days.select("history_id", "company_id", "price_date", *[v.alias(c) for c, v in repaired.items()], change.alias("change"),
                                      F.when(change != "kept", F.col("file.file_id")).alias("file_id")), "repaired-bars")
    filled = number_new_rows(rows.where("change = 'filled'").drop("history_id"), last_history_id(history))
    return rows.where("change <> 'filled'").unionByName(filled)


def cap_history(firms: DataFrame, caps_parsed: DataFrame) -> DataFrame:
    """Every market-cap file ever landed for each company's cleaned symbol, with its parsed state."""
    names = firm_symbols(firms).select("company_id", "symbol_clean", cap_file_name(F.col("symbol_clean")).alias("_n"))
    c = caps_parsed.select("file_id", "delivery_id", "landed_at", "cap_state", "market_cap", F.col("file_name").alias("_n"))
    return (names.join(c, "_n")
            .select("company_id", "symbol_clean", "file_id", "delivery_id", "landed_at", "cap_state", "market_cap"))
