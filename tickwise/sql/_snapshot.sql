-- The company table after the load's upsert, with an updated flag (DuckDB).
WITH lb AS ({latest_bar}), fc AS ({_firm_caps})
SELECT f.company_id, f.company_name, f.symbol,
    CASE WHEN u THEN lb.price_close ELSE f.current_price END AS current_price,
    CASE WHEN u THEN lb.price_date ELSE f.current_price_date END AS current_price_date,
    CASE WHEN u THEN fc.market_cap ELSE f.market_cap END AS market_cap,
    f.updated_at, u AS updated
FROM firms f
LEFT JOIN lb ON lb.company_id = f.company_id
LEFT JOIN fc ON fc.company_id = f.company_id,
LATERAL (SELECT lb.company_id IS NOT NULL AND coalesce(fc.cap_state IN ('value', 'null'), false) AS u)
