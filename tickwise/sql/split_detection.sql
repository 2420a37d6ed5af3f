-- Overnight jumps near a split ratio p / q, out of all candidates up to the largest jump (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), b AS ({_counted_bars}),
j AS (
    SELECT b.company_id, b.price_date, a.price_date AS prev_date, a.price_close AS prev_close, b.price_open,
        CAST(CAST(a.price_close AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS c,
        CAST(CAST(b.price_open AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS o
    FROM b ASOF JOIN (SELECT * FROM b WHERE price_close > 0) a ON a.company_id = b.company_id AND a.price_date < b.price_date
    WHERE b.price_open > 0
), n AS (SELECT unnest(range(2, (SELECT CAST(coalesce(max(greatest(c // o, o // c)), 0) AS BIGINT) + 3 FROM j))) AS n),
candidates AS (
    SELECT 3 AS p, 2 AS q UNION ALL SELECT 2, 3 UNION ALL SELECT n, 1 FROM n UNION ALL SELECT 1, n FROM n
), found AS (
    SELECT j.*, p, q, row_number() OVER (PARTITION BY company_id, price_date
        ORDER BY abs(c * q - o * p) / CAST(o * p AS DOUBLE), p / q) AS place
    FROM j JOIN candidates ON 20 * abs(c * q - o * p) <= o * p
)
SELECT company_id, price_date, prev_date, prev_close, price_open,
    CAST(prev_close AS DOUBLE) / CAST(price_open AS DOUBLE) AS factor, p / q AS ratio,
    EXISTS (SELECT 1 FROM split_events s WHERE s.company_id = found.company_id AND s.ratio > 0 AND s.ratio <> 1
        AND s.split_date > prev_date AND s.split_date <= price_date) AS recorded
FROM found WHERE place = 1
