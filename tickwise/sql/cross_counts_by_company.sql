-- Crosses and counted bars per company and year (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), ind AS ({_indicators})
SELECT company_id, CAST(year(price_date) AS INTEGER) AS year, count(*) AS bars,
    count(*) FILTER (WHERE crossover_signal = 'Golden Cross') AS golden,
    count(*) FILTER (WHERE crossover_signal = 'Death Cross') AS death,
    count(*) FILTER (WHERE price_close IS NULL) AS null_closes
FROM ind GROUP BY company_id, year(price_date)
