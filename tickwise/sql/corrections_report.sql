-- Re-sent valid entries that differ from the counted stored bar of the day (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), s AS ({_counted_bars}),
f AS (SELECT company_id, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol FROM firms),
e AS (SELECT * FROM ({_price_entries}) WHERE day_key IS NOT NULL AND entry_ok
      QUALIFY row_number() OVER (PARTITION BY file_id, price_date ORDER BY entry_seq DESC) = 1)
SELECT e.file_id, f.company_id, e.price_date, s.price_close AS stored_close, e.price_close AS sent_close,
    CAST((e.price_open IS DISTINCT FROM s.price_open)::INT + (e.price_high IS DISTINCT FROM s.price_high)::INT
        + (e.price_low IS DISTINCT FROM s.price_low)::INT + (e.price_close IS DISTINCT FROM s.price_close)::INT
        + (e.volume IS DISTINCT FROM s.volume)::INT AS INTEGER) AS fields_changed
FROM e JOIN f ON f.symbol = e.symbol
JOIN s ON s.company_id = f.company_id AND s.price_date = e.price_date
WHERE (e.price_open IS DISTINCT FROM s.price_open) OR (e.price_high IS DISTINCT FROM s.price_high)
   OR (e.price_low IS DISTINCT FROM s.price_low) OR (e.price_close IS DISTINCT FROM s.price_close)
   OR (e.volume IS DISTINCT FROM s.volume)
