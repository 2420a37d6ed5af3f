-- Ten largest companies by stored market cap (DuckDB).
SELECT CAST(rank AS INTEGER) AS rank, company_id, symbol, company_name, market_cap, current_price, current_price_date
FROM (
    SELECT row_number() OVER (ORDER BY market_cap DESC, company_id ASC) AS rank, company_id,
        regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol, company_name, market_cap, current_price,
        current_price_date
    FROM firms WHERE market_cap IS NOT NULL
) WHERE rank <= 10
