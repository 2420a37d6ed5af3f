-- Newest new bar per company (DuckDB).
WITH b AS ({_new_bars}),
g AS (SELECT company_id, max(price_date) AS price_date, count(*) AS new_rows FROM b GROUP BY company_id)
SELECT g.company_id, g.price_date, b.price_close, g.new_rows
FROM g JOIN b ON b.company_id = g.company_id AND b.price_date = g.price_date
