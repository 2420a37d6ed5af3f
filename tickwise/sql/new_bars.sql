-- New bars of the load (DuckDB).
SELECT * FROM ({_new_bars})
