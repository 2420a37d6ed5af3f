-- Every landed price entry with a day key, parsed by position (DuckDB).
SELECT file_id, entry_seq, delivery_id, symbol, price_date, price_open, price_high, price_low, price_close,
    volume, entry_ok, file_ok
FROM ({_price_entries}) WHERE day_key IS NOT NULL
