-- Fast and slow moving averages of every counted bar (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history)
SELECT company_id, price_date, price_close, sma_fast, sma_slow FROM ({_indicators})
