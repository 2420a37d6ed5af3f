"""Recurring ingest of landed files with Structured Streaming.

Each micro-batch (``foreachBatch``) applies its deliveries in landing order with
the same step function as the batch replay, starting from the state the earlier
batches left: per-company marks and winning files, the company snapshot and the
bars appended so far. The mark is per company, so it is kept as state rather
than as a global watermark; entries at or before it are dropped and counted.

Every output of batch ``n`` (parsed entries and cap files, per-file facts,
steps, bars, state, snapshot, audit, late drops, refreshed rows and alerts) is
written to ``<table>/batch_id=n`` with overwrite,
and a one-row ``commits/batch_id=n`` is written last. Readers only see committed
batches, and a re-run of batch ``n`` (after a restart, Spark replays the same
rows under the same id) reads only the state of batches before ``n`` and
rewrites the same folders, so a batch is applied exactly once and a replayed
delivery appends nothing.

State is stored for the companies that a batch touches only; every ``WHOLE_AFTER``
batches all companies are stored again, so a reader never gathers more than those.

Derived columns (averages, signals, legs) are refreshed from a small state per company:
its last bars and its open crosses. A batch writes the rows that its bars add or change.
A company's whole history is enriched once, when its first bar arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickwise import schemas, session
from tickwise.operators import documents, incremental, replay
from tickwise.operators.bars import counted_bars
from tickwise.operators.documents import ENTRY_FIELDS
from tickwise.operators.enrich import DERIVED, enrich_counted
from tickwise.sources.landing import LANDED, landed_stream, split_landed

BAR_COLUMNS = ["history_id", "company_id", "price_date", *ENTRY_FIELDS]
WHOLE_AFTER = 30


class DeliveryStream:
    """State and outputs of one ingest stream under ``state_dir`` (a shared folder)."""

    def __init__(self, spark: SparkSession, firms: DataFrame, history: DataFrame, state_dir: str,
                 fast: int = 30, slow: int = 60):
        self.spark = spark
        self.firms = firms
        self.history = history
        self.dir = state_dir.rstrip("/")
        self.fast, self.slow = fast, slow

    # -- storage ----------------------------------------------------------------

    def _path(self, table: str) -> str:
        return f"{self.dir}/{table}"

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self._path(table)).parquet(self._path(table))
        except AnalysisException:
            return None

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self._path(table)}/batch_id={batch_id}")

    def committed(self, before: int | None = None) -> list[int]:
        """Ids of committed batches (a small control table), optionally only those before ``before``."""
        commits = self._read("commits")
        if commits is None:
            return []
        ids = sorted({r["batch_id"] for r in commits.select("batch_id").distinct().collect()})
        return [i for i in ids if before is None or i < before]

    def _committed_rows(self, table: str, ids: list[int]) -> DataFrame | None:
        if not ids:
            return None
        df = self._read(table)
        return None if df is None else df.where(F.col("batch_id").isin(ids))

    def _newest(self, table: str, ids: list[int]) -> DataFrame | None:
        """Each company's row as the last batch that touched it left it."""
        df = self._committed_rows(table, ids[(len(ids) - 1) // WHOLE_AFTER * WHOLE_AFTER:] if ids else ids)
        if df is None:
            return None
        rest = [c for c in df.columns if c not in ("company_id", "batch_id")]
        return df.groupBy("company_id").agg(F.max_by(F.struct(*rest), "batch_id").alias("s")).select("company_id", "s.*")

    def _write_state(self, df: DataFrame, touched: DataFrame, table: str, ids: list[int], batch_id: int) -> None:
        """Stores the rows of ``touched`` companies, or of all when it is time for that."""
        self._write(df if len(ids) % WHOLE_AFTER == 0 else df.join(touched, "company_id", "left_semi"), table, batch_id)

    # -- one micro-batch -------------------------------------------------------

    def _last_commit(self, ids: list[int]):
        """(last history id, last delivery number) recorded by the newest earlier commit."""
        commits = self._committed_rows("commits", ids[-1:])
        if commits is None:
            return None, 0
        row = commits.select("last_history_id", "last_seq").first()
        return row["last_history_id"], row["last_seq"]

    def process(self, rows: DataFrame, batch_id: int) -> None:
        spark = self.spark
        ids = self.committed(before=batch_id)
        entries, caps = split_landed(rows)
        # The batch's documents are parsed once and kept: typed entries with their
        # validity, and parsed cap files. Nothing is parsed again later.
        self._write(documents.parse_entries(entries), "parsed", batch_id)
        self._write(documents.market_caps(caps), "caps", batch_id)
        parsed_now = self._committed_rows("parsed", [batch_id]).drop("batch_id")
        caps_parsed = self._committed_rows("caps", [batch_id]).drop("batch_id")

        state = self._newest("state", ids)
        if state is None:
            state = replay.initial_state(self.firms).withColumn("quote", F.lit(None).cast(replay.QUOTE_STRUCT))
        last_id, base_seq = self._last_commit(ids)
        if last_id is None:
            last_id = self.history.agg(F.max("history_id")).first()[0] or 0
        bars_prev = self._committed_rows("bars", ids)

        # Per-file facts; ``landed_batch`` lets a later batch read one old file's partition.
        self._write(documents.file_stats(parsed_now).withColumn("landed_batch", F.lit(batch_id)), "files", batch_id)
        stats = self._committed_rows("files", [batch_id]).drop("batch_id")
        seqs = replay.delivery_sequence(stats, caps_parsed, base_seq)
        steps = replay.steps(state, stats, caps_parsed, seqs, base_seq)
        self._write(steps, "steps", batch_id)
        steps = self._committed_rows("steps", [batch_id]).drop("batch_id")

        # Entries of the files that append: landed now or, read by partition, in an earlier batch.
        needed = steps.where("appended").select(F.col("w.file_id").alias("file_id")).distinct()
        pool = parsed_now
        index = self._committed_rows("files", ids)
        if index is not None:
            old = [r[0] for r in index.join(needed, "file_id", "left_semi")
                   .select("landed_batch").distinct().collect()]
            if old:
                pool = pool.unionByName(self._committed_rows("parsed", old).drop("batch_id"))
        new = replay.appended_bars(steps, pool.join(needed, "file_id", "left_semi"))
        numbered = replay.number_appended(new, F.lit(last_id).cast("long"))
        self._write(numbered, "bars", batch_id)
        numbered = self._committed_rows("bars", [batch_id]).drop("batch_id")

        final = (replay.final_state(state, steps).join(state.select("company_id", "quote"), "company_id")
                 .withColumn("quote", F.coalesce(F.col("upd").cast(replay.QUOTE_STRUCT), "quote")).drop("upd"))
        self._write_state(final, steps.where(F.col("seq") > base_seq).select("company_id").distinct(), "state", ids, batch_id)
        self._write(replay.batch_audit(seqs, steps, numbered), "audit", batch_id)
        self._write(replay.late_drops(steps, parsed_now, self.history), "late", batch_id)
        self._refresh(numbered, bars_prev, ids, batch_id)
        marks = numbered.agg(F.max("history_id")).first()[0]
        seq_end = seqs.agg(F.max("seq")).first()[0]
        spark.createDataFrame(
            [(batch_id, int(marks if marks is not None else last_id), int(seq_end if seq_end is not None else base_seq))],
            "committed_batch long, last_history_id long, last_seq long",
        ).write.mode("overwrite").parquet(f"{self._path('commits')}/batch_id={batch_id}")

    def _refresh(self, new: DataFrame, bars_prev: DataFrame | None, ids: list[int], batch_id: int) -> None:
        """Write the enriched rows that this batch adds or changes, and the signals of its own bars."""
        columns = ["history_id", "company_id", "price_date", *ENTRY_FIELDS]
        stored = self.history.select(*columns)
        if bars_prev is not None:
            stored = stored.unionByName(bars_prev.select(*columns))
        bars = new.select(*columns, F.lit(1).cast("bigint").alias("run"))
        changed = session.materialize(new.select("company_id").distinct())
        state = self._newest("legs", ids)
        if state is None:
            state = self.spark.createDataFrame([], f"company_id bigint, tail {incremental.TAIL}, open {incremental.OPEN}")
        fresh = session.materialize(changed.join(state, "company_id", "left_anti"))
        history = stored.join(fresh, "company_id", "left_semi")
        known = session.materialize(state.join(changed, "company_id", "left_semi").unionByName(
            incremental.refresh_state(history, self.fast, self.slow)))
        late = session.materialize(incremental.overlapping(bars, known))
        changes, after = incremental.appended_changes(bars.join(late, "company_id", "left_anti"), known, self.fast, self.slow)
        if not late.isEmpty():
            whole = stored.withColumn("run", F.lit(0).cast("bigint")).unionByName(bars).join(late, "company_id", "left_semi")
            changes = changes.unionByName(incremental.recomputed_changes(whole, self.fast, self.slow))
            after = after.unionByName(incremental.refresh_state(whole, self.fast, self.slow))
        before = enrich_counted(counted_bars(history), self.fast, self.slow).select(
            F.lit(0).cast("bigint").alias("run"), "history_id", F.lit("stored").alias("change"), "company_id", "price_date", *DERIVED)
        self._write(before.unionByName(changes), "enriched", batch_id)
        kept = state.join(changed, "company_id", "left_anti").unionByName(after)
        self._write_state(kept, changed, "legs", ids, batch_id)
        enriched = self._committed_rows("enriched", [batch_id])
        alerts = (enriched.where((F.col("change") == "added") & F.col("crossover_signal").isNotNull())
                  .join(new.select("history_id", "delivery_id", "price_close"), "history_id")
                  .select("company_id", "price_date", "delivery_id", "crossover_signal", "price_close"))
        self._write(alerts, "alerts", batch_id)

    # -- running -----------------------------------------------------------------

    def run(self, price_folder: str, cap_folder: str, max_files: int | None = None,
            price_glob: str | None = None, cap_glob: str | None = None) -> None:
        """Process everything landed so far (``availableNow``) and stop; rerunning resumes."""
        stream = landed_stream(self.spark, price_folder, cap_folder, max_files, price_glob, cap_glob)
        query = (stream.writeStream
                 .foreachBatch(lambda df, batch_id: self.process(df, batch_id))
                 .option("checkpointLocation", self._path("checkpoint"))
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    def run_landed(self, folder: str, max_files: int | None = 1) -> None:
        """Process a folder where each delivery lands as its own file of landed rows.

        Rows have the ``LANDED`` shape (both kinds in one file), so a delivery is
        never split across micro-batches; by default each file is one micro-batch.
        """
        reader = self.spark.readStream.schema(LANDED)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        query = (reader.parquet(folder).writeStream
                 .foreachBatch(lambda df, batch_id: self.process(df, batch_id))
                 .option("checkpointLocation", self._path("checkpoint"))
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()

    # -- results -----------------------------------------------------------------

    def appended(self) -> DataFrame:
        bars = self._committed_rows("bars", self.committed())
        if bars is None:
            return self.spark.createDataFrame([], schemas.NEW_BARS).select(
                "company_id", "price_date", *ENTRY_FIELDS, F.lit(None).cast("long").alias("history_id"),
                F.lit(None).cast("long").alias("delivery_id"))
        return bars.drop("batch_id", "seq")

    def snapshot(self) -> DataFrame:
        """The company table after the last batch."""
        state = self._newest("state", self.committed())
        return self.firms if state is None else replay.upsert_snapshot(self.firms, state.withColumnRenamed("quote", "upd"))

    def audit(self) -> DataFrame:
        a = self._committed_rows("audit", self.committed())
        return a.drop("batch_id") if a is not None else self.spark.createDataFrame(
            [], "delivery_id bigint, batch_no int, rows_inserted bigint, companies_updated bigint, "
                "companies_quarantined bigint")

    def late(self) -> DataFrame:
        a = self._committed_rows("late", self.committed())
        return a.drop("batch_id") if a is not None else self.spark.createDataFrame(
            [], "delivery_id bigint, company_id bigint, mark date, dropped bigint, first_dropped date, "
                "last_dropped date, gap_fills bigint")

    def alerts(self) -> DataFrame:
        a = self._committed_rows("alerts", self.committed())
        return a.drop("batch_id") if a is not None else self.spark.createDataFrame(
            [], "company_id bigint, price_date date, delivery_id bigint, crossover_signal string, "
                "price_close decimal(18,8)")

    def refreshed(self) -> DataFrame:
        """Derived columns per counted bar: as last refreshed, or computed from history for companies without new bars."""
        columns = ["history_id", "company_id", "price_date", "price_close"]
        ids, history = self.committed(), self.history.select(*columns)
        rows = self._committed_rows("enriched", ids)
        if rows is None:
            return enrich_counted(counted_bars(history), self.fast, self.slow).drop("history_id")
        touched = rows.select("company_id").distinct()
        order = F.struct("batch_id", "run")
        last = rows.groupBy("history_id").agg(F.max_by(F.struct(*DERIVED), order).alias("d"))
        bars = history.join(touched, "company_id", "left_semi").unionByName(self._committed_rows("bars", ids).select(*columns))
        others = enrich_counted(counted_bars(history.join(touched, "company_id", "left_anti")), self.fast, self.slow)
        refreshed = counted_bars(bars).join(last, "history_id").select("company_id", "price_date", "price_close", "d.*")
        return refreshed.unionByName(others.drop("history_id"))
