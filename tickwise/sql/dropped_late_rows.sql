-- Valid winning-file entries at or before the mark that history lacks (DuckDB).
SELECT m.company_id, e.price_date, e.file_id, e.price_close
FROM ({_firm_files}) m
JOIN ({_price_entries}) e ON e.file_id = m.price_file_id
WHERE e.day_key IS NOT NULL AND e.file_ok AND m.mark IS NOT NULL AND e.price_date <= m.mark
  AND NOT EXISTS (SELECT 1 FROM bar_history h WHERE h.company_id = m.company_id AND h.price_date = e.price_date)
