-- Each year with the pair of average lengths that did best before it, against 30 and 60 (DuckDB).
WITH bars_in AS ({_split_compound}),
pairs AS (
    SELECT fast, slow FROM (SELECT unnest([5, 10, 20, 30, 50]) AS fast), (SELECT unnest([20, 50, 60, 100, 200]) AS slow) WHERE fast < slow
), b AS (
    SELECT fast, slow, company_id, price_date, CAST(CAST(price_close AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS c
    FROM ({_counted_bars}), pairs
), s AS (
    SELECT *, sum(c) OVER f AS sf, count(c) OVER f AS nf, sum(c) OVER s AS ss, count(c) OVER s AS ns
    FROM b WINDOW f AS (PARTITION BY fast, slow, company_id ORDER BY price_date ROWS BETWEEN fast - 1 PRECEDING AND CURRENT ROW),
        s AS (PARTITION BY fast, slow, company_id ORDER BY price_date ROWS BETWEEN slow - 1 PRECEDING AND CURRENT ROW)
), t AS (
    SELECT *, CASE WHEN nf > 0 AND ns > 0 THEN sign(sf * ns - ss * nf) END AS g FROM s
), x AS (
    SELECT *, lag(g) OVER (PARTITION BY fast, slow, company_id ORDER BY price_date) AS pg FROM t
), l AS (
    SELECT a.fast, a.slow, year(a.price_date) AS golden, year(d.price_date) AS death,
        CAST(sign(d.c - a.c) * ((2 * abs(d.c - a.c) * 10000 + a.c) // (2 * a.c)) AS HUGEINT) AS pct
    FROM (SELECT * FROM x WHERE g > 0 AND pg <= 0) a ASOF JOIN (SELECT * FROM x WHERE g < 0 AND pg >= 0) d
        ON a.fast = d.fast AND a.slow = d.slow AND a.company_id = d.company_id AND d.price_date > a.price_date
    WHERE a.c > 0 AND d.c IS NOT NULL
), y AS (SELECT DISTINCT year(price_date) AS year FROM bar_history),
past AS (
    SELECT year, fast, slow, count(*) AS n, sum(pct) AS total FROM y JOIN l ON l.death < y.year GROUP BY ALL
), best AS (
    SELECT * FROM past p WHERE NOT EXISTS (
        SELECT 1 FROM past o WHERE o.year = p.year AND (o.total * p.n > p.total * o.n
            OR (o.total * p.n = p.total * o.n AND (o.slow, o.fast) < (p.slow, p.fast))))
)
SELECT year, fast, slow, n AS past_legs, total / 100 / n AS past_percent,
    (SELECT count(*) FROM l WHERE l.fast = best.fast AND l.slow = best.slow AND golden = year) AS legs,
    (SELECT avg(pct) / 100 FROM l WHERE l.fast = best.fast AND l.slow = best.slow AND golden = year) AS avg_percent,
    (SELECT count(*) FROM l WHERE l.fast = 30 AND l.slow = 60 AND golden = year) AS fixed_legs,
    (SELECT avg(pct) / 100 FROM l WHERE l.fast = 30 AND l.slow = 60 AND golden = year) AS fixed_percent
FROM best
