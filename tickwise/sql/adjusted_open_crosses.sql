-- Open crosses on split-adjusted closes (DuckDB).
WITH bars_in AS ({_split_compound})
SELECT * FROM ({_open_crosses})
