-- Golden and death crosses per calendar day (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), ind AS ({_indicators})
SELECT price_date, crossover_signal, count(*) AS signals, count(DISTINCT company_id) AS companies
FROM ind WHERE crossover_signal IS NOT NULL GROUP BY price_date, crossover_signal
