"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``firms``, ``bar_history``, ``feed_entries``, ``cap_files`` and
``split_events`` as ``<name>.parquet``. Every job reads only what it needs with a
declared schema and returns a lazy DataFrame; jobs that also maintain tables
(loads, refreshes, streams) write under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.

Default window lengths are 30 (fast) and 60 (slow) bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas, session
from tickwise.operators import documents, enrich, legs, load, peers, quality, replay, reports, splits
from tickwise.operators.bars import counted_bars
from tickwise.operators.indicators import with_signals
from tickwise.plans import daily_load as daily_load_plan
from tickwise.plans.daily_runs import DailyRuns
from tickwise.plans.landing import Landing
from tickwise.plans import refresh
from tickwise.plans.warehouse import BatchTables
from tickwise.sources import jdbc, tables
from tickwise.streaming.ingest import DeliveryStream

FAST, SLOW = 30, 60


def _signals(spark: SparkSession, root: str) -> DataFrame:
    return with_signals(counted_bars(tables.bar_history(spark, root)), FAST, SLOW)


def _crosses(spark: SparkSession, root: str) -> DataFrame:
    return legs.with_next_crosses(_signals(spark, root))


# -- indicators and legs over the stored history ---------------------------------

def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Fast and slow simple moving averages of the close for every counted bar."""
    return reports.moving_averages(_signals(spark, root))


def crossover_signals(spark: SparkSession, root: str) -> DataFrame:
    """Both averages, the previous bar's averages and the cross flag for every counted bar."""
    return reports.crossover_signals(_signals(spark, root))


def golden_legs(spark: SparkSession, root: str) -> DataFrame:
    """Buy at each golden cross, sell at the company's next death cross."""
    return legs.golden_legs(_crosses(spark, root))


def death_legs(spark: SparkSession, root: str) -> DataFrame:
    """Sell at each death cross, buy back at the company's next golden cross."""
    return legs.death_legs(_crosses(spark, root))


def enriched_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with all 13 derived columns recomputed."""
    return enrich.enrich_history(tables.bar_history(spark, root), FAST, SLOW)


def open_crosses(spark: SparkSession, root: str) -> DataFrame:
    """Crosses with no later opposite cross: the positions each company still holds."""
    return reports.open_crosses(_crosses(spark, root))


def latest_signal(spark: SparkSession, root: str) -> DataFrame:
    """Each company's most recent cross, how long ago it was, and its current trend."""
    return reports.latest_signal(_crosses(spark, root))


def trend_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Market breadth per day: companies above their slow average and crosses that day."""
    return reports.trend_breadth_daily(_signals(spark, root))


def signal_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Golden and death crosses per calendar day across all companies."""
    return reports.signal_counts_daily(_signals(spark, root))


def cross_counts_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Crosses and counted bars per company and year."""
    return reports.cross_counts_by_company(_signals(spark, root))


def leg_summary_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Per company: how often the golden-to-death strategy won, and by how much."""
    return reports.leg_summary_by_company(golden_legs(spark, root))


def leg_summary_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Market regimes: golden and death legs, wins and mean returns per calendar year."""
    return reports.leg_summary_by_year(golden_legs(spark, root), death_legs(spark, root))


def leg_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of golden-leg returns per year."""
    return reports.leg_return_quantiles(golden_legs(spark, root))


def leg_duration_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of how many bars golden-leg positions are held."""
    return reports.leg_duration_buckets(legs.golden_legs_with_bars(_crosses(spark, root)))


def position_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """One long position per company, opened at golden and closed at death crosses."""
    return reports.position_round_trips(_signals(spark, root))


def compounded_trip_returns(spark: SparkSession, root: str) -> DataFrame:
    """Compounded growth of the round-trip strategy per company."""
    return reports.compounded_trip_returns(position_round_trips(spark, root))


def window_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Golden-leg statistics for several (fast, slow) window pairs at once."""
    return reports.window_sweep(counted_bars(tables.bar_history(spark, root)))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return of each counted bar."""
    return reports.daily_returns(counted_bars(tables.bar_history(spark, root)))


def volume_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Volume, bar count, range and last close per company and year."""
    return reports.volume_by_year(counted_bars(tables.bar_history(spark, root)))


def market_cap_top(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest companies by stored market cap."""
    return reports.market_cap_top(tables.firms(spark, root))


def stale_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies with no mark or a mark more than a week behind the newest."""
    return reports.stale_companies(tables.firms(spark, root))


# -- landed documents and the incremental load ------------------------------------

def landed_directory(spark: SparkSession, root: str) -> DataFrame:
    """The landing folder as a reader sees it: the latest version of every file name."""
    return documents.landed_directory(tables.feed_entries(spark, root), tables.cap_files(spark, root))


def price_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every landed price entry parsed by position, with entry and file validity."""
    return documents.price_documents(Landing(spark, root).parsed_all)


def market_caps(spark: SparkSession, root: str) -> DataFrame:
    """Every landed market-cap file parsed into a state and a value."""
    return Landing(spark, root).caps_parsed.drop("file_name")


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed price file: entries, day range, unusable entries and validity."""
    return documents.delivery_profile(Landing(spark, root).parsed_all)


def field_layout_violations(spark: SparkSession, root: str) -> DataFrame:
    """Price files whose entries disagree on member names or order."""
    return documents.layouts(Landing(spark, root).parsed_all)


def document_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every reason a landed price or cap file would fail the load."""
    ld = Landing(spark, root)
    # Parsed once, read by both the per-file counts and the layout check.
    return documents.document_violations(session.materialize(ld.parsed_all), ld.caps_parsed)


def file_symbol_match(spark: SparkSession, root: str) -> DataFrame:
    """Every company with its winning price and cap files."""
    return load.file_symbol_match(tables.firms(spark, root), landed_directory(spark, root))


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Parsed price entries of the companies' own symbols only."""
    ld = Landing(spark, root)
    return load.symbol_universe(ld.firms, documents.price_files(ld.entries), documents.price_documents(ld.parsed_all))


def new_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars dated after each company's high-water mark in its latest valid price file."""
    ld = Landing(spark, root)
    return load.new_bars(ld.matches, ld.parsed)


def history_append(spark: SparkSession, root: str) -> DataFrame:
    """The history rows a load appends, with fresh surrogate ids."""
    ld = Landing(spark, root)
    return load.history_append(ld.new_bars, ld.history)


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """The new mark and quote of every company with new bars."""
    return Landing(spark, root).latest


def company_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The company table after a load's upsert."""
    return Landing(spark, root).snapshot.drop("updated")


def changed_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies a load touches, with old and new marks."""
    ld = Landing(spark, root)
    return load.changed_companies(ld.firms, ld.new_bars)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit: bars inserted, companies scanned, with new bars and updated, files."""
    ld = Landing(spark, root)
    return load.load_audit(ld.new_bars, ld.firms, ld.snapshot, ld.winners, ld.unknown)


def missing_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Companies for which no price file has landed."""
    ld = Landing(spark, root)
    return load.missing_price_files(ld.firms, ld.entries)


def missing_cap_files(spark: SparkSession, root: str) -> DataFrame:
    """Companies with new bars but no usable market-cap file."""
    ld = Landing(spark, root)
    return load.missing_cap_files(ld.new_bars, ld.firm_caps)


def unknown_symbol_files(spark: SparkSession, root: str) -> DataFrame:
    """Winning files whose symbol matches no company."""
    return Landing(spark, root).unknown


def dropped_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Entries at or before the mark that history lacks: gap fills the load drops."""
    ld = Landing(spark, root)
    return load.dropped_late_rows(ld.matches, ld.parsed, ld.history)


def corrections_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-sent entries whose values differ from the stored bar of that day."""
    ld = Landing(spark, root)
    return load.corrections_report(ld.firms, documents.price_files(ld.entries), ld.parsed_all, counted_bars(ld.history))


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each daily bar that was ever sent, with its time span, to see prices as they were known."""
    return documents.bar_versions(Landing(spark, root).parsed_all)


def history_repair(spark: SparkSession, root: str) -> DataFrame:
    """Stored history with re-sent corrections applied and missing days filled, up to each company's mark."""
    ld = Landing(spark, root)
    return load.history_repair(ld.firms, ld.parsed_all, ld.history)


# -- stock splits -------------------------------------------------------------------

# The single split applied by ``split_single``: company 1, 2012-06-01, ratio 3.
SINGLE_SPLIT = (1, "2012-06-01", 3)


def split_single(spark: SparkSession, root: str) -> DataFrame:
    """Back-adjust one company's prices for one split (see ``SINGLE_SPLIT``)."""
    company_id, day, ratio = SINGLE_SPLIT
    return splits.split_single(tables.bar_history(spark, root), company_id, day, ratio)


def split_compound(spark: SparkSession, root: str) -> DataFrame:
    """Back-adjust every stored price for all later recorded splits, rounding each step."""
    return splits.split_compound(tables.bar_history(spark, root), tables.split_events(spark, root))


def _adjusted_signals(spark: SparkSession, root: str) -> DataFrame:
    return with_signals(counted_bars(split_compound(spark, root)), FAST, SLOW)


def adjusted_signals(spark: SparkSession, root: str) -> DataFrame:
    """The indicator view on split-adjusted closes."""
    return reports.crossover_signals(_adjusted_signals(spark, root))


def adjusted_golden_legs(spark: SparkSession, root: str) -> DataFrame:
    """Golden legs measured on split-adjusted prices."""
    return legs.golden_legs(legs.with_next_crosses(_adjusted_signals(spark, root)))


def adjusted_death_legs(spark: SparkSession, root: str) -> DataFrame:
    """Death legs measured on split-adjusted prices."""
    return legs.death_legs(legs.with_next_crosses(_adjusted_signals(spark, root)))


def split_moved_crosses(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose signal changes once prices are split-adjusted."""
    history = tables.bar_history(spark, root)
    # The adjusted close is carried beside the raw one, so both signals share one pass.
    bars = counted_bars(splits.with_adjusted_close(history, tables.split_events(spark, root)))
    return splits.moved_crosses(bars, "adjusted_close", FAST, SLOW)


def split_fit(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded split against the raw closes around its day."""
    return splits.split_fit(counted_bars(tables.bar_history(spark, root)), tables.split_events(spark, root))


def split_event_checks(spark: SparkSession, root: str) -> DataFrame:
    """Recorded splits that cannot be right."""
    return splits.split_event_checks(tables.split_events(spark, root), tables.firms(spark, root),
                                      tables.bar_history(spark, root))


# -- data quality ----------------------------------------------------------------------

def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Not-null and text-length violations in the company and history tables."""
    return quality.constraint_violations(tables.firms(spark, root), tables.bar_history(spark, root))


def orphan_bars(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose company does not exist."""
    return quality.orphan_bars(tables.bar_history(spark, root), tables.firms(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated history ids, company ids and (company, day) pairs."""
    return quality.duplicate_keys(tables.bar_history(spark, root), tables.firms(spark, root))


def duplicate_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Companies sharing a cleaned symbol."""
    return quality.duplicate_symbols(tables.firms(spark, root))


def ohlc_inconsistencies(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose open, high, low, close or volume contradict each other."""
    return quality.ohlc_inconsistencies(tables.bar_history(spark, root))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing weekdays inside each company's stored history."""
    return quality.history_gaps(counted_bars(tables.bar_history(spark, root)))


def mark_history_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose mark disagrees with their newest stored bar."""
    return quality.mark_history_mismatch(tables.firms(spark, root), tables.bar_history(spark, root))


# -- replaying deliveries and the ingest stream ----------------------------------------

def _replay(spark: SparkSession, root: str):
    ld = Landing(spark, root)
    # Per-file facts and the per-company steps are small and read several times.
    stats = session.materialize(documents.file_stats(ld.parsed_all))
    seqs = session.materialize(replay.delivery_sequence(stats, ld.caps))
    state = replay.initial_state(ld.firms)
    steps = session.materialize(replay.steps(state, stats, ld.caps_parsed, seqs))
    needed = steps.where("appended").select(F.col("w.file_id").alias("file_id")).distinct()
    parsed = documents.parse_entries(documents.entries_of_files(ld.entries, needed))
    appended = session.materialize(replay.appended_bars(steps, parsed))
    bars = replay.number_appended(appended, load.last_history_id(ld.history))
    return ld, seqs, steps, bars


def delivery_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery applied in landing order; the bars each one appends."""
    _, _, _, bars = _replay(spark, root)
    return bars.select("delivery_id", "company_id", "price_date", *documents.ENTRY_FIELDS, "history_id")


def _stream(spark: SparkSession, root: str) -> DeliveryStream:
    stream = DeliveryStream(spark, tables.firms(spark, root), tables.bar_history(spark, root),
                            session.job_dir(spark, "ingest-stream", root))
    # As patterns the names match a table stored as one file as well as a folder of part files.
    stream.run(f"{root}/feed_entries.parque[t]", f"{root}/cap_files.parque[t]")
    return stream


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed files ingested as a stream: every bar appended, per-company marks kept."""
    return _stream(spark, root).appended().select(
        "company_id", "price_date", *documents.ENTRY_FIELDS, "history_id")


def stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Derived columns over stored plus streamed bars, refreshed for changed companies only."""
    return _stream(spark, root).refreshed()


def stream_signal_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Cross signals carried by newly streamed bars, emitted once per batch."""
    return _stream(spark, root).alerts()


def stream_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The company table after every streamed batch has been applied."""
    return _stream(spark, root).snapshot()


def stream_late_drop(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and company: re-sent entries dropped for being at or before the mark."""
    return _stream(spark, root).late()


def stream_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per streamed delivery: rows inserted, companies updated and quarantined."""
    return _stream(spark, root).audit()


# -- loads, refreshes and jobs that maintain tables -----------------------------------
# Each run writes under a fresh folder of the session's shared checkpoint dir, loads
# in the lasting tables folder if one is set, and returns what it wrote.

def _tables(spark: SparkSession, job: str) -> BatchTables:
    return BatchTables(spark, session.run_dir(spark, job))


def _loaded_tables(spark: SparkSession, job: str, root: str) -> BatchTables:
    """Where loads keep their tables: in the session's lasting folder if it names one, so that each continues from the last."""
    return BatchTables(spark, session.job_dir(spark, "loads", root)) if session.tables_dir(spark) else _tables(spark, job)


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    """The all-or-nothing daily load; the appended rows, or none when the load is rejected."""
    wh = _loaded_tables(spark, "daily-load", root)
    ld = Landing(spark, root)
    try:
        return daily_load_plan.run_daily_load(ld, ld.history, wh).appended.select(*load.APPENDED_COLUMNS)
    except daily_load_plan.LoadRejected:
        return daily_load_plan.empty_appended(spark).select(*load.APPENDED_COLUMNS)


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """The per-company load: good companies' bars appended, bad ones quarantined."""
    wh = _loaded_tables(spark, "quarantine-load", root)
    ld = Landing(spark, root)
    return daily_load_plan.run_quarantine_load(ld, ld.history, wh).appended.select(*load.APPENDED_COLUMNS)


def _daily_runs(spark: SparkSession, root: str) -> DailyRuns:
    runs = DailyRuns(BatchTables(spark, session.job_dir(spark, "daily-runs", root)), tables.firms(spark, root),
                     tables.feed_entries(spark, root), tables.cap_files(spark, root), tables.bar_history(spark, root), FAST, SLOW)
    runs.catch_up()
    return runs


def daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """One load for each landing day, each going on from the last: the bars that every run appended."""
    return _daily_runs(spark, root).appended()


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """The enriched history rows that each daily run added or changed, old legs it closed included."""
    return _daily_runs(spark, root).changes()


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run: load, indicators, golden and death legs, as one enriched history."""
    wh = _loaded_tables(spark, "full-refresh", root)
    ld = Landing(spark, root)
    out = refresh.full_refresh(ld, ld.history, wh, tables.split_events(spark, root), adjust_splits=False,
                               fast=FAST, slow=SLOW)
    return out.select(*[f.name for f in schemas.ENRICHED_HISTORY.fields])


def _refreshed_history(spark: SparkSession, root: str, job: str) -> DataFrame:
    return refresh.refresh_history(tables.bar_history(spark, root), _tables(spark, job), FAST, SLOW)


def indicator_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Averages and signal rewritten onto every stored history row."""
    return _refreshed_history(spark, root, "indicator-refresh").select(
        "history_id", "company_id", "price_date", "sma30", "sma60", "crossover_signal")


def golden_leg_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Golden-leg columns rewritten onto every history row (NULL off golden-cross legs)."""
    return _refreshed_history(spark, root, "golden-leg-refresh").select(
        "history_id", *[c for c in enrich.DERIVED if c.startswith("golden_cross_")])


def death_leg_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Death-leg columns rewritten onto every history row (NULL off death-cross legs)."""
    return _refreshed_history(spark, root, "death-leg-refresh").select(
        "history_id", *[c for c in enrich.DERIVED if c.startswith("death_cross_")])


def split_adjust_history(spark: SparkSession, root: str) -> DataFrame:
    """The split job: adjusted prices and refreshed signals, written beside the raw history."""
    return refresh.split_adjust_history(tables.bar_history(spark, root), tables.split_events(spark, root),
                                        _tables(spark, "split-adjust"), FAST, SLOW)


def table_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Typed tables created; companies seeded from the company table's names and symbols."""
    seed = tables.firms(spark, root).select("company_name", "symbol", F.col("company_id").alias("ordinal"))
    return refresh.table_bootstrap(seed, _tables(spark, "bootstrap"))


def raw_payload_archive(spark: SparkSession, root: str) -> DataFrame:
    """The latest whole document per file name, archived as text by kind."""
    ld = Landing(spark, root)
    payloads = documents.raw_payloads(ld.entries, ld.caps, ld.winners)
    out = refresh.archive_payloads(payloads, _tables(spark, "raw-archive"))
    return out.select("symbol", "kind", "file_id", "landed_at", "entries", "payload")


def jdbc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Company and history tables through a relational database, plus a load's appended bars.

    Uses an in-memory embedded Derby database private to this Spark process.
    """
    ld = Landing(spark, root)
    url = f"jdbc:derby:memory:tickwise_{abs(hash(session.run_dir(spark, 'jdbc')))};create=true"
    appended = load.history_append(ld.new_bars, ld.history)
    return jdbc.round_trip(spark, url, ld.firms, ld.history, appended)


# -- added reports -----------------------------------------------------------------------

def adjusted_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close returns on split-adjusted closes, so split days stop showing as crashes."""
    return reports.daily_returns(counted_bars(split_compound(spark, root)))


def max_drawdown_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Deepest peak-to-trough fall of each company's split-adjusted close."""
    return reports.max_drawdown(counted_bars(split_compound(spark, root)))


def adjusted_open_crosses(spark: SparkSession, root: str) -> DataFrame:
    """Crosses still open when closes are split-adjusted: each company's current position."""
    return reports.open_crosses(legs.with_next_crosses(_adjusted_signals(spark, root)))


def death_leg_summary_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Per company: how often selling at a death cross and buying back at the next golden cross won."""
    return reports.leg_summary_by_company(death_legs(spark, root), start="death")


def leg_calendar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Golden-leg counts and returns by the calendar month of the golden cross."""
    return reports.leg_calendar_returns(golden_legs(spark, root))


def cap_history(spark: SparkSession, root: str) -> DataFrame:
    """Every market cap a company has reported across deliveries, with the file that carried it."""
    ld = Landing(spark, root)
    return load.cap_history(ld.firms, ld.caps_parsed)


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Daily value of following the crosses with equal weights, against holding every company."""
    return reports.crossover_backtest(_adjusted_signals(spark, root))


def report_charts(spark: SparkSession, root: str) -> DataFrame:
    """Split-adjusted weekly candles per company with averages and crosses, to draw charts from."""
    return reports.report_charts(_adjusted_signals(spark, root), tables.firms(spark, root))


def company_peers(spark: SparkSession, root: str) -> DataFrame:
    """The five companies whose split-adjusted daily returns move most like each company's own."""
    return peers.company_peers(counted_bars(split_compound(spark, root)))


def split_detection(spark: SparkSession, root: str) -> DataFrame:
    """Overnight price jumps that look like splits, and whether each is recorded."""
    return splits.split_detection(counted_bars(tables.bar_history(spark, root)), tables.split_events(spark, root))


def window_walk_forward(spark: SparkSession, root: str) -> DataFrame:
    """What tuning the average lengths on earlier years would have earned, against the default lengths."""
    return reports.window_walk_forward(counted_bars(split_compound(spark, root)), fixed=(FAST, SLOW))
