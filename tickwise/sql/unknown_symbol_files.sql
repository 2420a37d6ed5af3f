-- Landed files for symbols no company has (DuckDB).
SELECT * FROM ({_unknown_files})
