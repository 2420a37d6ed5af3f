-- Winning files whose symbol matches no cleaned firm symbol (DuckDB).
SELECT d.file_name, d.kind, d.symbol, d.file_id
FROM ({_landed_directory}) d
WHERE d.symbol IS NULL
   OR d.symbol NOT IN (SELECT regexp_replace(symbol, '^\s+|\s+$', '', 'g') FROM firms)
