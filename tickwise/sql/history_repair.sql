-- Stored bars repaired by the latest valid file holding each day up to the mark (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), s AS ({_counted_bars}),
f AS (SELECT company_id, symbol_clean, mark FROM ({_firm_files}) WHERE symbol_firms = 1),
e AS (SELECT f.company_id, p.* FROM ({_price_entries}) p JOIN f ON p.file_name = 'stock_data_' || f.symbol_clean || '.json'
      WHERE p.file_ok AND p.price_date <= f.mark
      QUALIFY row_number() OVER (PARTITION BY f.company_id, p.price_date ORDER BY p.landed_at DESC, p.file_id DESC) = 1),
r AS (
    SELECT s.history_id, coalesce(s.company_id, e.company_id) AS company_id, coalesce(s.price_date, e.price_date) AS price_date,
        coalesce(e.price_open, s.price_open) AS price_open, coalesce(e.price_high, s.price_high) AS price_high,
        coalesce(e.price_low, s.price_low) AS price_low, coalesce(e.price_close, s.price_close) AS price_close,
        coalesce(e.volume, s.volume) AS volume, e.file_id,
        CASE WHEN s.history_id IS NULL THEN 'filled'
             WHEN coalesce(e.price_open <> s.price_open, e.price_open IS NOT NULL AND s.price_open IS NULL)
               OR coalesce(e.price_high <> s.price_high, e.price_high IS NOT NULL AND s.price_high IS NULL)
               OR coalesce(e.price_low <> s.price_low, e.price_low IS NOT NULL AND s.price_low IS NULL)
               OR coalesce(e.price_close <> s.price_close, e.price_close IS NOT NULL AND s.price_close IS NULL)
               OR coalesce(e.volume <> s.volume, e.volume IS NOT NULL AND s.volume IS NULL) THEN 'corrected'
             ELSE 'kept' END AS change
    FROM s FULL JOIN e ON e.company_id = s.company_id AND e.price_date = s.price_date
)
SELECT coalesce(history_id, (SELECT coalesce(max(history_id), 0) FROM bar_history)
        + row_number() OVER (PARTITION BY history_id IS NULL ORDER BY company_id, price_date DESC)) AS history_id,
    company_id, price_date, price_open, price_high, price_low, price_close, volume, change,
    CASE WHEN change <> 'kept' THEN file_id END AS file_id
FROM r
