-- Counted bars whose signal differs between raw and adjusted closes (DuckDB).
WITH raw AS (SELECT * FROM ({crossover_signals})), adj AS (SELECT * FROM ({adjusted_signals}))
SELECT raw.company_id, raw.price_date, raw.crossover_signal AS raw_signal, adj.crossover_signal AS adjusted_signal
FROM raw JOIN adj USING (company_id, price_date)
WHERE raw.crossover_signal IS DISTINCT FROM adj.crossover_signal
