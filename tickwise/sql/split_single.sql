-- Company 1's prices before 2012-06-01 divided by 3, rounded half away from zero (DuckDB).
SELECT history_id, company_id, price_date,
    CASE WHEN company_id = 1 AND price_date < DATE '2012-06-01' THEN round(price_open / 3.0::DECIMAL(18,8), 8)::DECIMAL(18,8) ELSE price_open END AS price_open,
    CASE WHEN company_id = 1 AND price_date < DATE '2012-06-01' THEN round(price_high / 3.0::DECIMAL(18,8), 8)::DECIMAL(18,8) ELSE price_high END AS price_high,
    CASE WHEN company_id = 1 AND price_date < DATE '2012-06-01' THEN round(price_low / 3.0::DECIMAL(18,8), 8)::DECIMAL(18,8) ELSE price_low END AS price_low,
    CASE WHEN company_id = 1 AND price_date < DATE '2012-06-01' THEN round(price_close / 3.0::DECIMAL(18,8), 8)::DECIMAL(18,8) ELSE price_close END AS price_close,
    volume
FROM bar_history
