-- Parsed price entries of the companies' own cleaned symbols (DuckDB).
SELECT file_id, entry_seq, symbol, price_date, price_close, entry_ok, file_ok
FROM ({_price_entries})
WHERE day_key IS NOT NULL
  AND symbol IN (SELECT regexp_replace(symbol, '^\s+|\s+$', '', 'g') FROM firms)
