-- Death legs over the stored history (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history)
SELECT * FROM ({_death_legs})
