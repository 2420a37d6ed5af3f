-- Death legs on split-adjusted prices (DuckDB).
WITH bars_in AS ({_split_compound})
SELECT * FROM ({_death_legs})
