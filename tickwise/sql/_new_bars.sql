-- Entries of each firm's valid winning price file dated after its mark (DuckDB).
SELECT m.company_id, e.price_date, e.price_open, e.price_high, e.price_low, e.price_close, e.volume
FROM ({_firm_files}) m
JOIN ({_price_entries}) e ON e.file_id = m.price_file_id
WHERE e.day_key IS NOT NULL AND e.file_ok AND (m.mark IS NULL OR e.price_date > m.mark)
