-- The five companies whose split-adjusted returns correlate most with each company's own (DuckDB, all pairs).
WITH bars_in AS ({_split_compound}),
p AS (
    SELECT company_id, price_date, CAST(price_close AS DOUBLE) AS p FROM ({_counted_bars}) WHERE price_close > 0
), r AS (
    SELECT company_id, price_date, p / lag(p) OVER (PARTITION BY company_id ORDER BY price_date) - 1 AS r
    FROM p QUALIFY r IS NOT NULL
), c AS (
    SELECT a.company_id, b.company_id AS peer_id, count(*) AS days,
        CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(corr(a.r, b.r), 6) END AS correlation
    FROM r a JOIN r b ON a.price_date = b.price_date AND a.company_id <> b.company_id
    GROUP BY a.company_id, b.company_id HAVING count(*) >= 250
)
SELECT company_id, row_number() OVER (PARTITION BY company_id ORDER BY correlation DESC, peer_id) AS rank, peer_id, correlation, days
FROM c WHERE correlation IS NOT NULL QUALIFY rank <= 5
