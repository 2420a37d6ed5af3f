"""Landed price and market-cap documents: the landing folder, parsing and validation.

A price file is the set of ``feed_entries`` rows sharing a ``file_id``; each row
is one ``day -> entry`` member of the file's ``Time Series (Daily)`` object, in
``entry_seq`` order. A market-cap file is one ``cap_files`` row.

Entries are parsed by position, as the loader always did: the members of an
entry are open, high, low, close and volume whatever their names. Each value is
JSON null (kept as NULL) or text that must be a decimal number; it is rounded
half away from zero to 8 places (prices) or 2 (volume) and must fit the type.

Per-file checks (NULL-day rows, bad entries, repeated days, differing layouts)
are window aggregates partitioned by ``file_id``. A file is bounded by the
calendar, and re-deliveries of one symbol are distinct files, so a heavily
re-sent symbol spreads over many tasks instead of piling into one. A feed row
landed more than once is one entry; its copies are combined inside the scan
tasks before any shuffle (``distinct_entries``), so a massively repeated row
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.dates import parse_day_key
from tickwise.functions.decimals import parse_decimal
from tickwise.functions.symbols import file_kind, file_symbol

# The five members of a daily entry, by position.
ENTRY_FIELDS = ["price_open", "price_high", "price_low", "price_close", "volume"]
ENTRY_WIDTH = len(ENTRY_FIELDS)
SERIES_KEY = "Time Series (Daily)"

# Largest list of file ids a semi join ships to every task; beyond it the join
# shuffles on file_id instead (a file id is 8 bytes, so this is about 8 MB).
BROADCAST_FILE_IDS = 1_000_000


def by_file():
    return Window.partitionBy("file_id")


def by_file_day():
    return by_file().orderBy(F.col("price_date"), F.col("entry_seq"))


# -- the landing folder ---------------------------------------------------------

def price_files(entries: DataFrame) -> DataFrame:
    """One row per landed price file (file_id, file_name, delivery_id, landed_at)."""
    # All rows of a file agree on these, so the pass over the feed is a hash aggregate.
    files = entries.select("file_id", "file_name", "delivery_id", "landed_at").distinct()
    return files.groupBy("file_id").agg(F.max("file_name").alias("file_name"),
                                        F.max("delivery_id").alias("delivery_id"),
                                        F.max("landed_at").alias("landed_at"))


def landed_files(entries: DataFrame, caps: DataFrame) -> DataFrame:
    """Every landed file of either kind, one row per file_id."""
    cols = ["file_id", "file_name", "delivery_id", "landed_at"]
    return price_files(entries).select(*cols).unionByName(caps.select(*cols))


def winning_files(files: DataFrame) -> DataFrame:
    """For each file name, the version a reader sees: latest landed_at, then largest file_id.

    Files are reduced to one row each before grouping by name, so a symbol that
    is re-delivered many times only contributes one small row per version.
    """
    best = F.max_by(F.struct("file_id", "delivery_id", "landed_at"), F.struct("landed_at", "file_id"))
    fn = F.col("file_name")
    return (files.groupBy("file_name")
            .agg(best.alias("w"), F.count(F.lit(1)).alias("versions"))
            .select("file_name", file_kind(fn).alias("kind"), file_symbol(fn).alias("symbol"),
                    F.col("w.file_id").alias("file_id"), F.col("w.delivery_id").alias("delivery_id"),
                    F.col("w.landed_at").alias("landed_at"), "versions"))


def landed_directory(entries: DataFrame, caps: DataFrame) -> DataFrame:
    return winning_files(landed_files(entries, caps))


# -- price entries ----------------------------------------------------------------

def distinct_entries(entries: DataFrame) -> DataFrame:
    """Feed rows with copies collapsed: rows sharing (file_id, entry_seq) are copies.

    Spark runs this as a hash aggregate in every scan task followed by a final
    one, so copies collapse before the shuffle however many there are.
    """
    return entries.distinct()


def entries_of_files(entries: DataFrame, file_ids: DataFrame) -> DataFrame:
    """The feed rows of the files listed in ``file_ids`` (a ``file_id`` column).

    The list is counted first. Up to ``BROADCAST_FILE_IDS`` ids it is broadcast
    and the filter runs inside the scan tasks; a longer list is joined after
    copies are collapsed, so the file_id shuffle never carries a hot copy group.
    """
    ids = file_ids.select("file_id").distinct()
    if ids.count() <= BROADCAST_FILE_IDS:
        return entries.join(F.broadcast(ids), "file_id", "left_semi")
    return distinct_entries(entries).join(ids, "file_id", "left_semi")


# Patterns over documents never step back into a repeated part (``++`` and ``*+``): a JSON
# text reads in one way only, and so matching takes no more stack for a longer one.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A member of an object without nested values: its name, then a text or a bare value.
_VALUE = rf'{_TEXT}|[^\s",{{}}\[\]]++'
_MEMBER = rf'({_TEXT})\s*+:\s*+({_VALUE})'
_PLAIN_MEMBER = rf'{_TEXT}\s*+:\s*+(?:{_VALUE})'
_FLAT = rf"^\s*+\{{\s*+(?:{_PLAIN_MEMBER}(?:\s*+,\s*+{_PLAIN_MEMBER})*+)?+\s*+\}}\s*+$"

# What Spark's reader would let pass though it isn't JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _unquoted(token: Column) -> Column:
    """The text of a JSON token: NULL for null, digits as written for a number."""
    escaped = F.from_json(F.concat(F.lit("["), token, F.lit("]")), "array<string>", _STRICT)[0]
    return (F.when(token == "null", F.lit(None)).when(~token.startswith('"'), token)
            .when(token.contains("\\"), escaped).otherwise(F.regexp_replace(token, '^"|"$', "")))


class JsonObject:
    """A column's texts as JSON objects, each with its members in order.

    Values are taken from the text itself, so repeated names and long numbers stay
    as they were sent. In an object with nested values, which no document here should
    have, they come from the parser, by name.
    """

    def __init__(self, text: Column):
        # As an array's only element, an object can't be followed by other text.
        alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)
        self.valid = F.coalesce((F.size(alone) == 1) & alone[0].isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))
        self._flat = text.rlike(_FLAT)
        self._keys = F.json_object_keys(text)
        self._tokens = F.regexp_extract_all(text, F.lit(_MEMBER), F.lit(2))
        # A variant keeps all digits of a number but takes no repeated names.
        self._parsed = F.coalesce(F.try_parse_json(text).try_cast("map<string,string>"), alone[0])
        self.names = F.when(self.valid, F.when(
            self._flat, F.transform(F.regexp_extract_all(text, F.lit(_MEMBER), F.lit(1)), _unquoted)).otherwise(self._keys))

    def first_values(self, n: int) -> Column:
        """The texts of the first ``n`` members' values."""
        return F.when(self.valid, F.when(self._flat, F.transform(F.slice(self._tokens, 1, n), _unquoted)).otherwise(
            F.transform(F.slice(self._keys, 1, n), lambda k: F.try_element_at(self._parsed, k))))

    def value_of(self, names: Column, name: str) -> Column:
        """The text of the last value under ``name``, as a JSON reader keeps it; ``names`` are this object's."""
        last = F.size(names) + 1 - F.array_position(F.reverse(names), name)
        same_name = F.map_values(F.map_filter(self._parsed, lambda k, _: k == name))
        return F.when(self._flat, _unquoted(F.try_element_at(self._tokens, last.cast("int")))).otherwise(
            F.try_element_at(same_name, F.lit(-1)))


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse every feed row and add per-entry and per-file validity.

    Adds ``symbol``, ``price_date``, the five typed values, ``is_object``,
    ``layout`` (member names in order), ``width``, ``bad_values`` (positions whose
    text is neither null nor a valid number), ``entry_ok``, ``repeated_day``,
    ``last_of_day`` (the last entry of its day in file order, the one a JSON
    reader keeps) and the per-file ``file_ok``. Rows with a NULL day_key are kept so the file
    checks can see them.
    """
    entry = JsonObject(F.col("entry"))
    # Copies are collapsed before the file shuffle; a copy that differs only in
    # landing details still sits next to its twin in day order and is dropped here.
    entries = (distinct_entries(entries).withColumn("price_date", parse_day_key(F.col("day_key")))
               .withColumn("_copy", F.lag("entry_seq").over(by_file_day()) == F.col("entry_seq"))
               .where(~F.coalesce(F.col("_copy"), F.lit(False))).drop("_copy"))
    df = entries.withColumns({"is_object": entry.valid, "layout": entry.names, "_values": entry.first_values(ENTRY_WIDTH)})
    cols = {
        "symbol": file_symbol(F.col("file_name")),
        "width": F.when(F.col("is_object"), F.size("layout")),
    }
    bad = []
    for i, name in enumerate(ENTRY_FIELDS, start=1):
        raw = F.try_element_at("_values", F.lit(i))
        precision, scale = (32, 2) if name == "volume" else (18, 8)
        value = parse_decimal(raw, precision, scale)
        cols[name] = value
        bad.append(F.when(raw.isNotNull() & value.isNull(), 1).otherwise(0))
    df = df.withColumns(cols).withColumn("bad_values", sum(bad[1:], bad[0])).drop("_values")
    entry_ok = (F.col("price_date").isNotNull() & F.col("is_object") & (F.col("width") == ENTRY_WIDTH)
                & (F.col("bad_values") == 0))
    df = df.withColumn("entry_ok", F.coalesce(entry_ok, F.lit(False)))
    # Repeated valid day inside one file: compare neighbours in day order.
    d = F.col("price_date")
    repeated = d.isNotNull() & ((F.lag(d).over(by_file_day()) == d) | (F.lead(d).over(by_file_day()) == d))
    last_of_day = F.coalesce(F.lead(d).over(by_file_day()) != d, F.lit(True))
    df = df.withColumns({"repeated_day": F.coalesce(repeated, F.lit(False)), "last_of_day": last_of_day})
    has_key = F.col("day_key").isNotNull()
    file_ok = (
        (F.count(F.when(~has_key, 1)).over(by_file()) == 0)
        & (F.count(F.when(has_key, 1)).over(by_file()) > 0)
        & F.coalesce(F.min(F.when(has_key, F.col("entry_ok"))).over(by_file()), F.lit(False))
        & ~F.coalesce(F.max(F.when(has_key, F.col("repeated_day"))).over(by_file()), F.lit(False))
        & F.coalesce(F.min(F.when(has_key, F.col("layout"))).over(by_file())
                     == F.max(F.when(has_key, F.col("layout"))).over(by_file()), F.lit(False))
    )
    return df.withColumn("file_ok", file_ok)


def price_documents(parsed: DataFrame) -> DataFrame:
    """One typed row per entry with a day key, with entry and file validity."""
    return parsed.where(F.col("day_key").isNotNull()).select(
        "file_id", "entry_seq", "delivery_id", "symbol", "price_date", *ENTRY_FIELDS, "entry_ok", "file_ok")


def file_stats(parsed: DataFrame) -> DataFrame:
    """One row per price file: counts behind the validity rules and the day range.

    The parsed rows are already partitioned by file_id, so this aggregate adds no
    shuffle.
    """
    has_key = F.col("day_key").isNotNull()
    newest = F.max_by(F.struct("price_date", "price_close"), F.when(has_key, F.col("price_date")))
    return parsed.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("delivery_id").alias("delivery_id"),
        F.max("landed_at").alias("landed_at"),
        F.max("symbol").alias("symbol"),
        F.count(F.when(has_key, 1)).alias("entries"),
        F.count(F.when(~has_key, 1)).alias("null_day_rows"),
        F.count(F.when(has_key & F.col("price_date").isNull(), 1)).alias("bad_dates"),
        F.count(F.when(has_key & F.col("is_object") & (F.col("width") != ENTRY_WIDTH), 1)).alias("bad_widths"),
        F.count(F.when(has_key & ~F.col("is_object"), 1)).alias("bad_jsons"),
        F.count(F.when(has_key & F.col("is_object") & (F.col("bad_values") > 0), 1)).alias("bad_numbers"),
        F.count(F.when(has_key & F.col("repeated_day"), 1)).alias("repeated_days"),
        F.count(F.when(has_key & ~F.col("entry_ok"), 1)).alias("bad_entries"),
        F.min(F.when(has_key, F.col("price_date"))).alias("first_day"),
        F.max(F.when(has_key, F.col("price_date"))).alias("last_day"),
        newest["price_close"].alias("last_close"),
        F.max("file_ok").alias("file_ok"),
    )


def delivery_profile(parsed: DataFrame) -> DataFrame:
    return file_stats(parsed).select("file_id", "delivery_id", "file_name", "landed_at", "entries",
                                     "first_day", "last_day", "bad_entries", "file_ok")


def layouts(parsed: DataFrame) -> DataFrame:
    """Per price file with more than one entry layout: counts and the main layout."""
    objects = parsed.where(F.col("day_key").isNotNull() & F.col("is_object"))
    # A file_id has one name, so grouping by it too keeps this first pass over
    # every entry a hash aggregate on the file_id partitioning already in place.
    per_layout = (objects.groupBy("file_id", "file_name", "layout")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("text", F.array_join("layout", "|")))
    main = F.min_by(F.struct("text", "n"), F.struct(-F.col("n"), F.col("text")))
    return (per_layout.groupBy("file_id")
            .agg(F.max("file_name").alias("file_name"), F.count(F.lit(1)).alias("layouts"),
                 main.alias("main"), F.sum("n").alias("total"))
            .where(F.col("layouts") > 1)
            .select("file_id", "file_name", "layouts", F.col("main.text").alias("main_layout"),
                    (F.col("total") - F.col("main.n")).alias("odd_entries")))


def bar_versions(parsed: DataFrame) -> DataFrame:
    """Every version of each daily bar that valid files sent, with the time from and to which it was the latest.

    A file whose values differ from those of the file before it starts a version, also if
    it returns to older ones. Files are put in order for one symbol and day at a time, so
    a symbol that is sent over and over spreads over its days.
    """
    sent = parsed.where(F.col("file_ok") & F.col("day_key").isNotNull() & F.col("symbol").isNotNull()).select(
        "symbol", "price_date", "landed_at", "file_id", F.struct(*ENTRY_FIELDS).alias("bar"))
    day = Window.partitionBy("symbol", "price_date")
    in_order = day.orderBy("landed_at", "file_id")
    starts = sent.withColumn("starts", ~F.col("bar").eqNullSafe(F.lag("bar").over(in_order)))
    versions = (starts.withColumn("version", F.count(F.when(F.col("starts"), 1)).over(in_order).cast("int"))
                .groupBy("symbol", "price_date", "version")
                .agg(F.min(F.struct("landed_at", "file_id", "bar")).alias("first"), F.count("*").alias("files")))
    return versions.select(
        "symbol", "price_date", "version", F.col("first.landed_at").alias("known_from"),
        F.lead("first.landed_at").over(day.orderBy("version")).alias("known_to"), "first.file_id", "files", "first.bar.*")


# -- market-cap documents -------------------------------------------------------

def market_caps(caps: DataFrame) -> DataFrame:
    """Parse each cap file into a state ('value', 'null', 'missing', 'invalid') and a value.

    A top-level key list tells a missing ``market_cap`` key from a JSON null.
    """
    body = JsonObject(F.col("body"))
    df = caps.withColumns({"_object": body.valid, "_names": body.names})
    is_object = F.col("_object")
    has_key = F.array_contains("_names", "market_cap")
    raw = F.when(has_key, body.value_of(F.col("_names"), "market_cap"))
    value = parse_decimal(raw, 32, 2)
    state = (F.when(~is_object, "invalid").when(~has_key, "missing").when(raw.isNull(), "null")
             .when(value.isNotNull(), "value").otherwise("invalid"))
    return df.select("file_id", "delivery_id", "landed_at", file_symbol(F.col("file_name")).alias("symbol"),
                     state.alias("cap_state"), F.when(state == "value", value).alias("market_cap"),
                     "file_name")


CAP_USABLE = ("value", "null")


# -- violations -----------------------------------------------------------------

def document_violations(parsed: DataFrame, caps_parsed: DataFrame) -> DataFrame:
    """Every reason a landed file would fail the load, one row per (file, reason)."""
    stats = file_stats(parsed)
    odd = layouts(parsed).select("file_id", "odd_entries")
    s = stats.join(odd, "file_id", "left")
    def reason(name: str, rows: Column) -> Column:
        return F.struct(F.lit(name).alias("reason"), rows.cast("long").alias("rows"))

    reasons = F.array(
        reason("no_series", F.when((F.col("null_day_rows") > 0) | (F.col("entries") == 0), 1).otherwise(0)),
        reason("bad_date", F.col("bad_dates")),
        reason("bad_width", F.col("bad_widths")),
        reason("bad_json", F.col("bad_jsons")),
        reason("bad_number", F.col("bad_numbers")),
        reason("duplicate_date", F.col("repeated_days")),
        reason("layout_differs", F.coalesce(F.col("odd_entries"), F.lit(0))),
    )
    price = (s.select("file_id", "file_name", F.explode(reasons).alias("r"))
             .select("file_id", "file_name", F.col("r.reason").alias("reason"), F.col("r.rows").alias("rows"))
             .where(F.col("rows") > 0))
    cap = (caps_parsed.where(F.col("cap_state").isin("invalid", "missing"))
           .select("file_id", "file_name", F.concat(F.lit("cap_"), F.col("cap_state")).alias("reason"),
                   F.lit(1).cast("long").alias("rows")))
    return price.unionByName(cap)


# -- raw archive ------------------------------------------------------------------

def _json_string(c: Column) -> Column:
    """``c`` as a JSON string literal, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def raw_payloads(entries: DataFrame, caps: DataFrame, winners: DataFrame) -> DataFrame:
    """The latest whole document per file name, as text, unvalidated.

    A price document is rebuilt from its entries in order; a file whose rows
    carry no day key (an error note, an empty body) is kept as those rows' text.
    One document is one group here by nature: its size is bounded by the
    calendar.
    """
    win = winners.select("file_id", "kind", "symbol", "landed_at")
    rows = distinct_entries(entries_of_files(entries, win.where(F.col("kind") == "price")))
    item = F.when(F.col("day_key").isNotNull(),
                  F.concat(_json_string(F.col("day_key")), F.lit(": "), F.col("entry")))
    per_file = rows.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("entry_seq", item.alias("item"),
                                             F.when(F.col("day_key").isNull(), F.col("entry")).alias("note"))))
        .alias("parts"),
        F.count(F.col("day_key")).alias("entries"))
    notes = F.filter(F.transform("parts", lambda p: p["note"]), lambda x: x.isNotNull())
    items = F.filter(F.transform("parts", lambda p: p["item"]), lambda x: x.isNotNull())
    payload = F.when(F.size(notes) > 0, F.array_join(notes, "\n")).otherwise(
        F.concat(F.lit('{"' + SERIES_KEY + '": {'), F.array_join(items, ", "), F.lit("}}")))
    price = (per_file.join(win, "file_id")
             .select("symbol", "kind", "file_id", "landed_at", "entries", payload.alias("payload")))
    cap = (caps.join(win.where(F.col("kind") == "cap").select("file_id", "kind", "symbol"), "file_id")
           .select("symbol", "kind", "file_id", "landed_at", F.lit(0).cast("long").alias("entries"),
                   F.col("body").alias("payload")))
    return price.unionByName(cap)
