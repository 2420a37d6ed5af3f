-- Every stored row back-adjusted for all later recorded splits (DuckDB).
SELECT * FROM ({_split_compound})
