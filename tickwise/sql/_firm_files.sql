-- Each firm with its cleaned symbol, symbol sharing, mark and winning files (DuckDB).
WITH f AS (
    SELECT *, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol_clean FROM firms
), d AS ({_landed_directory})
SELECT f.company_id, f.symbol_clean, p.file_id AS price_file_id, c.file_id AS cap_file_id,
    count(*) OVER (PARTITION BY f.symbol_clean) AS symbol_firms, f.current_price_date AS mark
FROM f
LEFT JOIN d p ON p.file_name = 'stock_data_' || f.symbol_clean || '.json'
LEFT JOIN d c ON c.file_name = 'stock_data_MC_' || f.symbol_clean || '.json'
