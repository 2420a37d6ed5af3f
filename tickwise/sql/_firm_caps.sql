-- Each firm's winning cap file state (DuckDB); 'absent' when none landed.
SELECT m.company_id, m.symbol_clean, m.cap_file_id,
    CASE WHEN m.cap_file_id IS NULL THEN 'absent' ELSE c.cap_state END AS cap_state, c.market_cap
FROM ({_firm_files}) m LEFT JOIN ({market_caps}) c ON c.file_id = m.cap_file_id
