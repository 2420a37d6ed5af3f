"""One load's inputs and the frames derived from them, each built once.

A load reads the company table, the landed price entries and cap files, and the
stored history. Everything else (winning files, parsed winning entries, matches,
new bars, violations, the snapshot) is derived here lazily; the frames several
steps read are materialised once to the shared checkpoint folder so the large
inputs behind them are scanned and shuffled once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import session
from tickwise.operators import documents, load
from tickwise.sources import tables


class Landing:
    """The inputs of one load and the frames derived from them, built lazily once."""

    def __init__(self, spark: SparkSession, root: str, firms: DataFrame | None = None,
                 entries: DataFrame | None = None, caps: DataFrame | None = None,
                 history: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.firms = firms if firms is not None else tables.firms(spark, root)
        self.entries = entries if entries is not None else tables.feed_entries(spark, root)
        self.caps = caps if caps is not None else tables.cap_files(spark, root)
        self._cache: dict[str, DataFrame] = {} if history is None else {"history": history}

    def with_firms(self, firms: DataFrame) -> Landing:
        """The same landed files seen from another state of the company table."""
        other = Landing(self.spark, self.root, firms, self.entries, self.caps)
        other._cache = {k: v for k, v in self._cache.items() if k in ("history", "winners")}
        return other

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def history(self) -> DataFrame:
        return self._get("history", lambda: tables.bar_history(self.spark, self.root))

    @property
    def winners(self) -> DataFrame:
        return self._get("winners", lambda: session.materialize(documents.landed_directory(self.entries, self.caps)))

    @property
    def parsed_all(self) -> DataFrame:
        return self._get("parsed_all", lambda: documents.parse_entries(self.entries))

    @property
    def caps_parsed(self) -> DataFrame:
        return self._get("caps_parsed", lambda: documents.market_caps(self.caps))

    @property
    def matches(self) -> DataFrame:
        return self._get("matches", lambda: session.materialize(load.file_symbol_match(self.firms, self.winners)))

    @property
    def parsed(self) -> DataFrame:
        """Parsed entries of the winning price files the firms read."""
        return self._get("parsed", lambda: session.stored(
            load.winning_entries(self.entries, self.matches).drop("entry"), "parsed-entries"))

    @property
    def stats(self) -> DataFrame:
        return self._get("stats", lambda: session.materialize(documents.file_stats(self.parsed)))

    @property
    def firm_caps(self) -> DataFrame:
        return self._get("firm_caps", lambda: session.materialize(load.firm_caps(self.matches, self.caps_parsed)))

    @property
    def new_bars(self) -> DataFrame:
        return self._get("new_bars", lambda: session.materialize(load.new_bars(self.matches, self.parsed)))

    @property
    def latest(self) -> DataFrame:
        return self._get("latest", lambda: load.latest_bar(self.new_bars))

    @property
    def violations(self) -> DataFrame:
        return self._get("violations", lambda: load.firm_violations(
            self.matches, self.stats, self.firm_caps, self.new_bars))

    @property
    def snapshot(self) -> DataFrame:
        return self._get("snapshot", lambda: load.company_snapshot(self.firms, self.latest, self.firm_caps))

    @property
    def unknown(self) -> DataFrame:
        return self._get("unknown", lambda: load.unknown_symbol_files(self.firms, self.winners))
