-- History rows whose company is not in the company table (DuckDB).
SELECT history_id, company_id, price_date FROM bar_history h
WHERE NOT EXISTS (SELECT 1 FROM firms f WHERE f.company_id = h.company_id)
