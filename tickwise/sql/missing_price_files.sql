-- Companies with no landed price file of their cleaned symbol (DuckDB).
SELECT company_id, symbol_clean FROM (
    SELECT company_id, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol_clean FROM firms
) f
WHERE NOT EXISTS (SELECT 1 FROM feed_entries e WHERE e.file_name = 'stock_data_' || f.symbol_clean || '.json')
