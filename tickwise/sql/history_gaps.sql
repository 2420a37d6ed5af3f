-- Runs of missing weekdays strictly between a company's stored bars (DuckDB):
-- every missing weekday is enumerated, then consecutive ones grouped.
WITH d AS (SELECT DISTINCT company_id, price_date FROM bar_history),
p AS (SELECT company_id, price_date, lag(price_date) OVER (PARTITION BY company_id ORDER BY price_date) AS prev FROM d),
days AS (
    SELECT company_id, prev, CAST(g AS DATE) AS day
    FROM p, generate_series(prev + 1, price_date - 1, INTERVAL 1 DAY) AS t(g)
    WHERE prev IS NOT NULL AND price_date - prev > 1 AND isodow(CAST(g AS DATE)) <= 5
)
SELECT company_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS weekdays
FROM days GROUP BY company_id, prev
