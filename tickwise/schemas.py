"""Declared schemas for every table the engine reads or writes.

Every read uses one of these; nothing is inferred. Prices are decimal(18,8),
volumes and market caps decimal(32,2), as in the stored tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)
VOLUME = T.DecimalType(32, 2)
MARKET_CAP = T.DecimalType(32, 2)
CHANGE = T.DecimalType(18, 2)

FIRMS = T.StructType([
    T.StructField("company_id", T.LongType(), False),
    T.StructField("company_name", T.StringType()),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("current_price", PRICE),
    T.StructField("current_price_date", T.DateType()),
    T.StructField("market_cap", MARKET_CAP),
    T.StructField("updated_at", T.TimestampNTZType()),
])

BAR_COLUMNS = ["price_open", "price_high", "price_low", "price_close"]

RAW_BAR_FIELDS = [
    T.StructField("company_id", T.LongType(), False),
    T.StructField("price_date", T.DateType(), False),
    T.StructField("price_open", PRICE),
    T.StructField("price_high", PRICE),
    T.StructField("price_low", PRICE),
    T.StructField("price_close", PRICE),
    T.StructField("volume", VOLUME),
]

BAR_HISTORY = T.StructType([T.StructField("history_id", T.LongType(), False)] + RAW_BAR_FIELDS)

NEW_BARS = T.StructType(RAW_BAR_FIELDS)

FEED_ENTRIES = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("entry_seq", T.IntegerType(), False),
    T.StructField("day_key", T.StringType()),
    T.StructField("entry", T.StringType(), False),
])

CAP_FILES = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

SPLIT_EVENTS = T.StructType([
    T.StructField("company_id", T.LongType(), False),
    T.StructField("split_date", T.DateType(), False),
    T.StructField("ratio", PRICE, False),
])

TABLES = {
    "firms": FIRMS,
    "bar_history": BAR_HISTORY,
    "feed_entries": FEED_ENTRIES,
    "cap_files": CAP_FILES,
    "split_events": SPLIT_EVENTS,
}

# The 13 derived columns of the enriched history, in table order.
DERIVED_FIELDS = [
    T.StructField("sma30", PRICE),
    T.StructField("sma60", PRICE),
    T.StructField("crossover_signal", T.StringType()),
    T.StructField("golden_cross_start_price", PRICE),
    T.StructField("golden_cross_end_price", PRICE),
    T.StructField("golden_cross_end_date", T.DateType()),
    T.StructField("golden_cross_price_change", PRICE),
    T.StructField("golden_cross_price_change_percentage", PRICE),
    T.StructField("death_cross_start_price", PRICE),
    T.StructField("death_cross_end_price", PRICE),
    T.StructField("death_cross_end_date", T.DateType()),
    T.StructField("death_cross_price_change", PRICE),
    T.StructField("death_cross_price_change_percentage", PRICE),
]

ENRICHED_HISTORY = T.StructType(list(BAR_HISTORY.fields) + DERIVED_FIELDS)

# Plain JSON documents as they land on disk (one indented object per file).
PRICE_DOCUMENT = T.StructType([
    T.StructField("Time Series (Daily)", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    T.StructField("_corrupt_record", T.StringType()),
])

GOLDEN = "Golden Cross"
DEATH = "Death Cross"
