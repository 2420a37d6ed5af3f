-- Not-null and text-length violations (DuckDB).
SELECT 'firms' AS table_name, company_id AS row_id, 'symbol_null' AS rule FROM firms WHERE symbol IS NULL
UNION ALL SELECT 'firms', company_id, 'symbol_too_long' FROM firms WHERE length(symbol) > 10
UNION ALL SELECT 'firms', company_id, 'name_too_long' FROM firms WHERE length(company_name) > 255
UNION ALL SELECT 'bar_history', history_id, 'company_id_null' FROM bar_history WHERE company_id IS NULL
UNION ALL SELECT 'bar_history', history_id, 'price_date_null' FROM bar_history WHERE price_date IS NULL
