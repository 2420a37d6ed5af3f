-- Indicator view over the stored history (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history)
SELECT company_id, price_date, price_close, sma_fast, sma_slow, prev_sma_fast, prev_sma_slow, crossover_signal
FROM ({_indicators})
