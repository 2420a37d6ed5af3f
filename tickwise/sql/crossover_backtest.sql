-- Following the crosses with equal weights against holding every company (DuckDB).
WITH bars_in AS ({_split_compound}),
i AS (
    SELECT company_id, price_date, CASE WHEN price_close > 0 THEN CAST(price_close AS DOUBLE) END AS p,
        last_value(crossover_signal IGNORE NULLS) OVER (PARTITION BY company_id ORDER BY price_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS signal
    FROM ({_indicators})
), r AS (
    SELECT price_date, coalesce(signal = 'Golden Cross', false) AS held,
        p / lag(p) OVER (PARTITION BY company_id ORDER BY price_date) - 1 AS r
    FROM i WHERE p IS NOT NULL
), d AS (
    SELECT price_date, count(*) AS companies, count(*) FILTER (WHERE held) AS held, avg(r) AS market_return,
        coalesce(avg(r) FILTER (WHERE held), 0) AS strategy_return
    FROM r WHERE r IS NOT NULL GROUP BY price_date
)
SELECT *, product(1 + market_return) OVER (ORDER BY price_date) AS market_value,
    product(1 + strategy_return) OVER (ORDER BY price_date) AS strategy_value
FROM d
