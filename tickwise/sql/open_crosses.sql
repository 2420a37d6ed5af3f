-- Crosses with no strictly later opposite cross (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history)
SELECT * FROM ({_open_crosses})
