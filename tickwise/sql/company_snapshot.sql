-- The company table after a load (DuckDB).
SELECT * EXCLUDE (updated) FROM ({_snapshot})
