-- Repeated history ids, company ids and (company, day) pairs (DuckDB).
SELECT 'history_id' AS key_name, CAST(history_id AS VARCHAR) AS key_value, count(*) AS copies,
    count(DISTINCT (history_id, company_id, price_date, price_open, price_high, price_low, price_close, volume)) AS distinct_rows
FROM bar_history GROUP BY history_id HAVING count(*) > 1
UNION ALL
SELECT 'company_id', CAST(company_id AS VARCHAR), count(*),
    count(DISTINCT (company_id, company_name, symbol, current_price, current_price_date, market_cap, updated_at))
FROM firms GROUP BY company_id HAVING count(*) > 1
UNION ALL
SELECT 'company_date', CAST(company_id AS VARCHAR) || '|' || strftime(price_date, '%Y-%m-%d'), count(*),
    count(DISTINCT (history_id, company_id, price_date, price_open, price_high, price_low, price_close, volume))
FROM bar_history GROUP BY company_id, price_date HAVING count(*) > 1
