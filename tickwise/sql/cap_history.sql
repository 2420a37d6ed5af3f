-- Every landed cap file for each firm's cleaned symbol, with its parsed state (DuckDB).
SELECT f.company_id, f.symbol_clean, c.file_id, c.delivery_id, c.landed_at, c.cap_state, c.market_cap
FROM (SELECT company_id, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol_clean FROM firms) f
JOIN cap_files cf ON cf.file_name = 'stock_data_MC_' || f.symbol_clean || '.json'
JOIN ({market_caps}) c ON c.file_id = cf.file_id
