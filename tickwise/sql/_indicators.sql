-- Indicators over the counted bars of bars_in, fast = 30 and slow = 60 bars.
-- Prices are integer units of 1e-8 so the averages and their comparison are
-- exact; n / d (d > 0) rounds half away from zero as sign(n) * ((2|n| + d) // 2d).
WITH bars AS (
    SELECT company_id, price_date, price_close,
        CAST(CAST(price_close AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS c
    FROM ({_counted_bars})
), sums AS (
    SELECT company_id, price_date, price_close,
        row_number() OVER (PARTITION BY company_id ORDER BY price_date) AS bar_no,
        sum(c)   OVER (PARTITION BY company_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sf,
        count(c) OVER (PARTITION BY company_id ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS nf,
        sum(c)   OVER (PARTITION BY company_id ORDER BY price_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS ss,
        count(c) OVER (PARTITION BY company_id ORDER BY price_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS ns
    FROM bars
), means AS (
    SELECT *,
        CASE WHEN nf > 0 THEN sign(sf) * ((2 * abs(sf) + nf) // (2 * nf)) END AS uf,
        CASE WHEN ns > 0 THEN sign(ss) * ((2 * abs(ss) + ns) // (2 * ns)) END AS us,
        CASE WHEN nf > 0 AND ns > 0 THEN sign(sf * ns - ss * nf) END AS g
    FROM sums
), lagged AS (
    SELECT *,
        lag(uf) OVER (PARTITION BY company_id ORDER BY price_date) AS puf,
        lag(us) OVER (PARTITION BY company_id ORDER BY price_date) AS pus,
        lag(g)  OVER (PARTITION BY company_id ORDER BY price_date) AS pg
    FROM means
)
SELECT company_id, price_date, price_close, bar_no, g AS trend,
    CAST(CAST(uf AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS sma_fast,
    CAST(CAST(us AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS sma_slow,
    CAST(CAST(puf AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS prev_sma_fast,
    CAST(CAST(pus AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS prev_sma_slow,
    CASE WHEN g > 0 AND pg <= 0 THEN 'Golden Cross'
         WHEN g < 0 AND pg >= 0 THEN 'Death Cross' END AS crossover_signal
FROM lagged
