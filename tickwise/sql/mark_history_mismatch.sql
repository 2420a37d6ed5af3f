-- Companies whose mark differs from their newest stored bar (DuckDB).
SELECT f.company_id, f.current_price_date AS mark,
    (SELECT max(price_date) FROM bar_history h WHERE h.company_id = f.company_id) AS history_last,
    (SELECT count(*) FROM bar_history h WHERE h.company_id = f.company_id AND h.price_date > f.current_price_date) AS bars_after_mark
FROM firms f
WHERE f.current_price_date IS DISTINCT FROM (SELECT max(price_date) FROM bar_history h WHERE h.company_id = f.company_id)
