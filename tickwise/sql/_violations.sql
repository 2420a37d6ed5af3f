-- Firms that would fail the load, with a reason each (DuckDB).
WITH m AS ({_firm_files}), e AS ({_price_entries}),
ok AS (SELECT file_id, bool_and(file_ok) AS file_ok FROM e GROUP BY file_id),
nb AS (SELECT DISTINCT company_id FROM ({_new_bars})),
fc AS ({_firm_caps})
SELECT m.company_id, 'duplicate_symbol' AS reason FROM m WHERE m.symbol_firms > 1
UNION ALL SELECT m.company_id, 'missing_price_file' FROM m WHERE m.price_file_id IS NULL
UNION ALL SELECT m.company_id, 'bad_price_file' FROM m JOIN ok ON ok.file_id = m.price_file_id WHERE NOT ok.file_ok
UNION ALL SELECT fc.company_id, 'missing_cap_file' FROM fc JOIN nb USING (company_id) WHERE fc.cap_state = 'absent'
UNION ALL SELECT fc.company_id, 'bad_cap_file' FROM fc JOIN nb USING (company_id) WHERE fc.cap_state IN ('missing', 'invalid')
