-- Companies with no mark or a mark more than 7 days behind the newest (DuckDB).
WITH r AS (SELECT max(current_price_date) AS reference_date FROM firms)
SELECT company_id, current_price_date, reference_date,
    CAST(reference_date - current_price_date AS INTEGER) AS lag_days
FROM firms, r
WHERE current_price_date IS NULL OR reference_date - current_price_date > 7
