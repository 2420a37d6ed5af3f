"""Daily operation: one load for each day on which files landed, each going on from the last.

``DailyRuns.catch_up`` applies all landing days since the last committed run, in date
order; run every day, that is one day's files. Days are folded in one pass by the same
windows as a replay, with a day in place of a delivery, so a long backlog costs no more
jobs than a single day.

Everything lives in batch tables and is committed together: appended bars, each company's
state, reasons for quarantine, and the enriched rows that the new bars add or change. What
a later run needs comes from there, also in a new session: marks, winning files, the last
id, facts of files landed earlier, and what is needed to refresh derived columns.
A batch stores state only for companies it touches. After ``WHOLE_AFTER`` such batches
one stores all companies again, so readers never gather more than those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import session
from tickwise.operators import documents, incremental, load, replay
from tickwise.operators.documents import CAP_USABLE
from tickwise.operators.enrich import enrich_history
from tickwise.plans.warehouse import BatchTables

WHOLE_AFTER = 30

_KEPT = {"mark": "date", "w": replay.PRICE_STRUCT, "c": replay.CAP_STRUCT, "upd": replay.QUOTE_STRUCT,
         "tail": incremental.TAIL, "open": incremental.OPEN}


def landing_day(landed_at: Column) -> Column:
    """The UTC day on which a file landed, as days since 1970, whatever the session's time zone."""
    return F.floor(F.unix_micros(landed_at) / 86_400_000_000).cast("bigint")


def run_date(run: Column) -> Column:
    return F.date_from_unix_date(run.cast("int"))


def quarantine_reasons(steps: DataFrame) -> DataFrame:
    """Each company's reasons for quarantine from a run on, until its next row; none once it is fine."""
    price, cap = F.col("w"), F.coalesce(F.col("c.cap_state"), F.lit("absent"))
    reasons = F.array(
        F.when(F.col("symbol_firms") > 1, "duplicate_symbol"),
        F.when(price.isNull(), "missing_price_file"),
        F.when(price.isNotNull() & ~price["file_ok"], "bad_price_file"),
        F.when(F.col("has_new") & (cap == "absent"), "missing_cap_file"),
        F.when(F.col("has_new") & (cap != "absent") & ~cap.isin(*CAP_USABLE), "bad_cap_file"))
    return steps.select("company_id", F.col("seq").alias("run"), F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


class DailyRuns:
    """Daily runs over a landing folder's files, kept in ``tables``."""

    def __init__(self, tables: BatchTables, firms: DataFrame, entries: DataFrame, caps: DataFrame, history: DataFrame,
                 fast: int = 30, slow: int = 60):
        self.tables, self.firms, self.entries, self.caps, self.history = tables, firms, entries, caps, history
        self.fast, self.slow = fast, slow
        self.spark: SparkSession = firms.sparkSession

    # -- what earlier runs left ----------------------------------------------------

    def _state(self, ids: list[str]) -> DataFrame:
        """All companies of the company table with the newest state that any batch stored for them."""
        whole = max((k for k, x in enumerate(ids) if x.endswith("whole")), default=0)
        start = replay.initial_state(self.firms)
        stored = self.tables.rows("state", ids[whole:])
        if stored is None:
            return start.withColumns({k: F.lit(None).cast(t) for k, t in _KEPT.items() if k not in start.columns}).withColumn("new", F.lit(True))
        last = stored.groupBy("company_id").agg(F.max_by(F.struct(*_KEPT), "run").alias("kept"))
        return start.join(last, "company_id", "left").select(
            "company_id", "symbol_clean", "symbol_firms", F.col("kept").isNull().alias("new"),
            F.coalesce("kept.mark", "mark").alias("mark"), *[F.col("kept")[k].alias(k) for k in _KEPT if k != "mark"])

    def _bars(self, ids: list[str]) -> DataFrame:
        """Stored bars and those of earlier runs."""
        earlier = self.tables.rows("history", ids)
        bars = self.history.select(*load.APPENDED_COLUMNS)
        return bars if earlier is None else bars.unionByName(earlier.select(*load.APPENDED_COLUMNS))

    # -- a batch of runs --------------------------------------------------------------

    def catch_up(self) -> list[str]:
        """Applies every landing day since the last run; without new files nothing is written. Returns all committed batches."""
        ids = self.tables.committed()
        last = self.tables.rows("runs", ids[-1:])
        last_run, last_id = last.select("run", "last_id").first() if last is not None else (None, None)
        day = landing_day(F.col("landed_at"))
        since = lambda df: df if last_run is None else df.where(F.col("landed_at") >= F.timestamp_seconds(F.lit((last_run + 1) * 86400)))
        entries, caps = since(self.entries), since(self.caps)
        newest = max((r[0] for df in (entries, caps) for r in [df.agg(F.max(day)).first()] if r[0] is not None), default=None)
        if newest is None:
            return ids
        batch_id = f"{newest}-{'whole' if len(ids) % WHOLE_AFTER == 0 else 'changed'}"
        if last_id is None:
            last_id = self.history.agg(F.max("history_id")).first()[0] or 0

        # Files that landed since are parsed once; of older ones only the facts are read.
        parsed = session.stored(documents.parse_entries(entries).drop("entry"), "parsed-entries")
        self.tables.write(documents.file_stats(parsed), "files", batch_id)
        self.tables.write(documents.market_caps(caps), "caps", batch_id)
        state = session.materialize(self._state(ids))
        first = F.lit((last_run or 0) + 1)
        old = ids if not state.where("new").isEmpty() else []  # a company listed since then finds its files among the older ones
        files, cap_files = (self._landed(name, batch_id, old, day, first) for name in ("files", "caps"))
        seqs = files.select("delivery_id").union(cap_files.select("delivery_id")).distinct().withColumn("seq", F.col("delivery_id"))
        seqs = session.materialize(seqs.unionByName(self.spark.range(1).select(first.alias("delivery_id"), first.alias("seq"))).distinct())
        base = last_run or 0
        steps = session.materialize(replay.steps(state, files, cap_files, seqs, base))

        bars = self._appended(steps, parsed, last_id, batch_id)
        final = session.materialize(replay.final_state(state.drop("upd"), steps))
        refreshed = self._refresh(bars, state, ids, batch_id)
        touched = steps.where(F.col("seq") > base).select("company_id").distinct().withColumn("touched", F.lit(True))
        kept = (state.select("company_id", F.col("upd").alias("old"), F.col("tail").alias("old_tail"), F.col("open").alias("old_open"))
                .join(final, "company_id").join(refreshed, "company_id", "left").join(touched, "company_id", "left")
                .withColumns({"upd": F.coalesce(F.col("upd").cast(replay.QUOTE_STRUCT), "old"), "tail": F.coalesce("tail", "old_tail"), "open": F.coalesce("open", "old_open")}))
        if batch_id.endswith("changed"):
            kept = kept.where("touched")
        self.tables.write(kept.select("company_id", F.lit(newest).cast("bigint").alias("run"), *_KEPT), "state", batch_id)
        # Companies that no file touches are judged in their first run.
        judged = steps.where(F.col("seq") > base)
        judged = judged.unionByName(steps.join(state.where("new").select("company_id"), "company_id", "left_semi")
                                    .where(F.col("seq") == base).join(judged.select("company_id"), "company_id", "left_anti")
                                    .withColumn("seq", F.lit(newest).cast("bigint")))
        self.tables.write(quarantine_reasons(judged), "quarantine", batch_id)
        end = bars.agg(F.max("history_id")).first()[0] or last_id
        self.tables.write(self.spark.createDataFrame([(newest, end)], "run bigint, last_id bigint"), "runs", batch_id)
        self.tables.commit(batch_id)
        return [*ids, batch_id]

    def _landed(self, name: str, batch_id: str, old: list[str], day: Column, first: Column) -> DataFrame:
        """Facts of the files landed since the last run, by day; those of ``old`` batches count as landed on the first one."""
        now = self.tables.rows(name, [batch_id]).withColumn("delivery_id", day)
        before = self.tables.rows(name, old) if old else None
        return now if before is None else now.unionByName(before.withColumn("delivery_id", first.cast("bigint")))

    def _appended(self, steps: DataFrame, parsed: DataFrame, last_id: int, batch_id: str) -> DataFrame:
        """The bars that the runs append, written to the history."""
        wanted = session.materialize(steps.where("appended").select(F.col("w.file_id").alias("file_id")).distinct())
        older = session.materialize(wanted.join(self.tables.rows("files", [batch_id]), "file_id", "left_anti"))
        if not older.isEmpty():  # good files that waited, say for a cap file
            parsed = parsed.unionByName(documents.parse_entries(documents.entries_of_files(self.entries, older)).drop("entry"))
        new = session.materialize(replay.appended_bars(steps, parsed))
        numbered = replay.number_appended(new, F.lit(last_id).cast("bigint"))
        self.tables.write(numbered.select(F.col("seq").alias("run"), *load.APPENDED_COLUMNS), "history", batch_id)
        return self.tables.rows("history", [batch_id])

    def _refresh(self, bars: DataFrame, state: DataFrame, ids: list[str], batch_id: str) -> DataFrame:
        """Writes the enriched rows that ``bars`` add and change; returns the changed companies' state for the next refresh."""
        stored = self._bars(ids)
        changed = bars.select("company_id").distinct()
        known = state.where(F.col("tail").isNotNull()).select("company_id", "tail", "open")
        fresh = changed.join(known, "company_id", "left_anti")
        if not fresh.isEmpty():  # never refreshed: read their histories once
            known = known.unionByName(incremental.refresh_state(stored.join(fresh, "company_id", "left_semi"), self.fast, self.slow))
        known = session.materialize(known.join(changed, "company_id", "left_semi"))
        mixed = session.materialize(incremental.overlapping(bars, known))
        changes, after = incremental.appended_changes(bars.join(mixed, "company_id", "left_anti"), known, self.fast, self.slow)
        if not mixed.isEmpty():
            whole = stored.withColumn("run", F.lit(0).cast("bigint")).unionByName(bars).join(mixed, "company_id", "left_semi")
            changes = changes.unionByName(incremental.recomputed_changes(whole, self.fast, self.slow))
            after = after.unionByName(incremental.refresh_state(whole, self.fast, self.slow))
        self.tables.write(changes, "changes", batch_id)
        return after

    # -- results ------------------------------------------------------------------------

    def appended(self) -> DataFrame:
        """All bars that runs have appended, with their ``run_date``."""
        return self.tables.rows("history").select(run_date(F.col("run")).alias("run_date"), *load.APPENDED_COLUMNS)

    def changes(self) -> DataFrame:
        """The enriched rows that each run added or changed, with their values after it."""
        return self.tables.rows("changes").select(run_date(F.col("run")).alias("run_date"), *incremental.CHANGE_COLUMNS[1:])

    def enriched_history(self) -> DataFrame:
        """The enriched history after the last run: the one before all runs, with the changes of each."""
        rows = self.tables.rows("history")
        return incremental.apply_changes(enrich_history(self.history, self.fast, self.slow), rows, self.tables.rows("changes"))

    def company(self) -> DataFrame:
        """The company table after the last run."""
        return replay.upsert_snapshot(self.firms, self._state(self.tables.committed()))

    def quarantined(self) -> DataFrame:
        """Companies in quarantine after the last run: ``company_id`` and the ``reasons``."""
        last = self.tables.rows("quarantine").groupBy("company_id").agg(F.max_by("reasons", "run").alias("reasons"))
        return last.where(F.size("reasons") > 0)
