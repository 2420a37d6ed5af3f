"""Apply landed deliveries in landing order, as repeated daily loads would.

Each delivery is one load in the isolating (quarantine) form: a company is good
when its cleaned symbol is unique, its winning price file exists and is valid,
and, when that file has bars after the company's mark, its winning cap file is
usable. Good companies append their new bars and move their mark; others are
left untouched.

The sequential fold collapses into window functions. For a company, nothing can
change at a delivery that lands none of its files, so only its file-landing
events matter. At event ``k`` the winning files are running maxima of
``(landed_at, file_id)`` over the events so far. The mark after ``k`` is the
greater of the starting mark and the last day of every eligible winning file so
far (a load only ever moves a mark forward, to the newest day of the file it
reads), so the mark in force at ``k`` is a running maximum over the earlier
events. Every step is then a row of one small per-company window, and only the
steps that append touch the entries, through one equi-join on file_id.

The same step function drives the stream: the starting state is the company
table plus the winning files already seen, and ``base_seq`` numbers the
micro-batch's deliveries after the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.symbols import cap_file_name, price_file_name
from tickwise.operators.documents import CAP_USABLE, ENTRY_FIELDS
from tickwise.operators.load import firm_symbols, number_new_rows

PRICE_STRUCT = "struct<landed_at:timestamp,file_id:bigint,delivery_id:bigint,file_ok:boolean,last_day:date,last_close:decimal(18,8)>"
CAP_STRUCT = "struct<landed_at:timestamp,file_id:bigint,delivery_id:bigint,cap_state:string,market_cap:decimal(32,2)>"
# What a company's last load put into the company table.
QUOTE_STRUCT = "struct<d:date,close:decimal(18,8),cap:decimal(32,2)>"


def _run():
    return Window.partitionBy("company_id").orderBy("seq")


def so_far():
    return _run().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before():
    return _run().rowsBetween(Window.unboundedPreceding, -1)


def delivery_sequence(price_stats: DataFrame, caps: DataFrame, base_seq=0) -> DataFrame:
    """Deliveries numbered in order of their earliest landed_at, ties by delivery_id.

    One row per delivery, so the global ordering window sees only a handful of rows.
    """
    d = (price_stats.select("delivery_id", "landed_at").unionByName(caps.select("delivery_id", "landed_at"))
         .groupBy("delivery_id").agg(F.min("landed_at").alias("first_landed")))
    order = Window.orderBy("first_landed", "delivery_id")
    return d.withColumn("seq", (F.lit(base_seq) + F.row_number().over(order)).cast("long"))


def initial_state(firms: DataFrame) -> DataFrame:
    """Replay state before any delivery: marks from the company table, no files seen."""
    return firm_symbols(firms).select(
        "company_id", "symbol_clean", "symbol_firms", F.col("current_price_date").alias("mark"),
        F.lit(None).cast(PRICE_STRUCT).alias("w"), F.lit(None).cast(CAP_STRUCT).alias("c"))


def price_events(state: DataFrame, price_stats: DataFrame, seqs: DataFrame) -> DataFrame:
    files = price_stats.join(seqs.select("delivery_id", "seq"), "delivery_id").select(
        "file_name", "seq",
        F.struct("landed_at", "file_id", "delivery_id", F.coalesce("file_ok", F.lit(False)).alias("file_ok"),
                 "last_day", "last_close").cast(PRICE_STRUCT).alias("p"))
    names = state.select("company_id", price_file_name(F.col("symbol_clean")).alias("file_name"))
    return names.join(files, "file_name").select("company_id", "seq", "p",
                                                 F.lit(None).cast(CAP_STRUCT).alias("c"))


def cap_events(state: DataFrame, caps_parsed: DataFrame, seqs: DataFrame) -> DataFrame:
    files = caps_parsed.join(seqs.select("delivery_id", "seq"), "delivery_id").select(
        "file_name", "seq",
        F.struct("landed_at", "file_id", "delivery_id", "cap_state", "market_cap").cast(CAP_STRUCT).alias("c"))
    names = state.select("company_id", cap_file_name(F.col("symbol_clean")).alias("file_name"))
    return names.join(files, "file_name").select("company_id", "seq", F.lit(None).cast(PRICE_STRUCT).alias("p"), "c")


def steps(state: DataFrame, price_stats: DataFrame, caps_parsed: DataFrame, seqs: DataFrame,
          base_seq=0) -> DataFrame:
    """One row per (company, delivery) at which the company's files changed.

    Columns: ``company_id``, ``seq``, ``delivery_id``, winning files ``w`` and
    ``c`` after the delivery, ``prev_mark`` (the mark in force), ``new_mark``,
    ``has_new``, ``good`` and ``appended``. A row at ``base_seq`` carries the
    starting state and is never an output step.
    """
    start = state.select("company_id", F.lit(base_seq).cast("long").alias("seq"),
                         F.col("w").alias("p"), "c")
    events = (start.unionByName(price_events(state, price_stats, seqs))
              .unionByName(cap_events(state, caps_parsed, seqs))
              .groupBy("company_id", "seq").agg(F.max("p").alias("p"), F.max("c").alias("c")))
    attrs = state.select("company_id", "symbol_firms", F.col("mark").alias("mark0"))
    s = events.join(attrs, "company_id").withColumns({
        "w": F.max("p").over(so_far()),
        "c": F.max("c").over(so_far()),
    })
    w, c = F.col("w"), F.col("c")
    unique = F.col("symbol_firms") == 1
    valid_file = w.isNotNull() & F.coalesce(w["file_ok"], F.lit(False))
    eligible = unique & valid_file & c["cap_state"].isin(*CAP_USABLE)
    s = s.withColumn("candidate", F.when(eligible, w["last_day"]))
    s = s.withColumns({
        "prev_mark": F.greatest(F.col("mark0"), F.max("candidate").over(before())),
        "new_mark": F.greatest(F.col("mark0"), F.max("candidate").over(so_far())),
    })
    has_new = valid_file & (F.col("prev_mark").isNull() | (w["last_day"] > F.col("prev_mark")))
    good = unique & valid_file & (~has_new | F.coalesce(c["cap_state"].isin(*CAP_USABLE), F.lit(False)))
    s = s.withColumns({
        "has_new": F.coalesce(has_new, F.lit(False)),
        "good": F.coalesce(good, F.lit(False)),
    }).withColumn("appended", F.col("good") & F.col("has_new") & (F.col("seq") > base_seq))
    seq_ids = seqs.select("seq", "delivery_id")
    return (s.join(seq_ids, "seq", "left")
            .select("company_id", "seq", "delivery_id", "w", "c", "mark0", "prev_mark", "new_mark",
                    "has_new", "good", "appended", "symbol_firms"))


def appended_bars(step_rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """The bars each appending step adds: its file's entries after the mark in force."""
    s = step_rows.where("appended").select("company_id", "seq", "delivery_id", F.col("w.file_id").alias("file_id"),
                                           "prev_mark")
    rows = parsed.where(F.col("day_key").isNotNull()).select("file_id", "price_date", *ENTRY_FIELDS)
    return (s.join(rows, "file_id")
            .where(F.col("prev_mark").isNull() | (F.col("price_date") > F.col("prev_mark")))
            .select("seq", "delivery_id", "company_id", "price_date", *ENTRY_FIELDS))


def number_appended(bars: DataFrame, last_id: Column) -> DataFrame:
    """Surrogate ids after ``last_id``: by delivery order, company, then newest day first."""
    return number_new_rows(bars, last_id, order_keys=("seq", "company_id"))


def final_state(state: DataFrame, step_rows: DataFrame) -> DataFrame:
    """State after the last step: marks, winning files and the snapshot values to upsert."""
    last = step_rows.groupBy("company_id").agg(
        F.max_by(F.struct("w", "c", "new_mark"), "seq").alias("last"),
        F.max_by(F.struct(F.col("w.last_day").alias("d"), F.col("w.last_close").alias("close"),
                          F.col("c.market_cap").alias("cap")),
                 F.when(F.col("appended"), F.col("seq"))).alias("upd"))
    return (state.join(last, "company_id", "left")
            .select("company_id", "symbol_clean", "symbol_firms",
                    F.coalesce(F.col("last.new_mark"), F.col("mark")).alias("mark"),
                    F.coalesce(F.col("last.w"), F.col("w")).alias("w"),
                    F.coalesce(F.col("last.c"), F.col("c")).alias("c"),
                    F.col("upd")))


def upsert_snapshot(firms: DataFrame, final: DataFrame) -> DataFrame:
    """The company table with each appended company's last quote, mark and cap."""
    u = final.select("company_id", "upd")
    hit = F.col("upd").isNotNull()
    return firms.join(u, "company_id", "left").select(
        "company_id", "company_name", "symbol",
        F.when(hit, F.col("upd.close")).otherwise(F.col("current_price")).cast(schemas.PRICE).alias("current_price"),
        F.when(hit, F.col("upd.d")).otherwise(F.col("current_price_date")).alias("current_price_date"),
        F.when(hit, F.col("upd.cap")).otherwise(F.col("market_cap")).cast(schemas.MARKET_CAP).alias("market_cap"),
        "updated_at")


def batch_audit(seqs: DataFrame, step_rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Per delivery: rows inserted, companies updated and companies quarantined."""
    landed_now = (F.col("w.delivery_id") == F.col("delivery_id")) | (F.col("c.delivery_id") == F.col("delivery_id"))
    per_step = step_rows.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(
        F.count(F.when(F.col("appended"), 1)).alias("companies_updated"),
        F.count(F.when(~F.col("good") & F.coalesce(landed_now, F.lit(False)), 1)).alias("companies_quarantined"))
    rows = bars.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return (seqs.join(per_step, "delivery_id", "left").join(rows, "delivery_id", "left")
            .select("delivery_id", F.col("seq").cast("int").alias("batch_no"),
                    F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
                    F.coalesce("companies_updated", F.lit(0)).cast("long").alias("companies_updated"),
                    F.coalesce("companies_quarantined", F.lit(0)).cast("long").alias("companies_quarantined")))


def late_drops(step_rows: DataFrame, parsed: DataFrame, history: DataFrame) -> DataFrame:
    """Per delivery and good company whose price file it landed: entries at or before the mark."""
    s = (step_rows.where(F.col("good") & (F.col("w.delivery_id") == F.col("delivery_id"))
                         & F.col("prev_mark").isNotNull())
         .select("delivery_id", "company_id", F.col("w.file_id").alias("file_id"), F.col("prev_mark").alias("mark")))
    rows = parsed.where(F.col("day_key").isNotNull()).select("file_id", "price_date")
    stored = history.select("company_id", "price_date").distinct().withColumn("_stored", F.lit(True))
    dropped = (s.join(rows, "file_id").where(F.col("price_date") <= F.col("mark"))
               .join(stored, ["company_id", "price_date"], "left"))
    return dropped.groupBy("delivery_id", "company_id").agg(
        F.max("mark").alias("mark"),
        F.count(F.lit(1)).alias("dropped"),
        F.min("price_date").alias("first_dropped"),
        F.max("price_date").alias("last_dropped"),
        F.count(F.when(F.col("_stored").isNull(), 1)).alias("gap_fills"))
