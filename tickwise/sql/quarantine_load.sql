-- The per-company load (DuckDB): good firms' new bars numbered after the stored ids.
SELECT (SELECT coalesce(max(history_id), 0) FROM bar_history)
        + row_number() OVER (ORDER BY company_id, price_date DESC) AS history_id,
    company_id, price_date, price_open, price_high, price_low, price_close, volume
FROM ({_new_bars}) WHERE company_id NOT IN (SELECT company_id FROM ({_violations}))
