-- Death legs over bars_in (DuckDB): each death cross paired by an ASOF JOIN with the same
-- company's earliest strictly later golden cross; measured from golden to death.
WITH signals AS (
    {_indicators}
), g AS (
    SELECT company_id, price_date AS golden_date, price_close AS golden_price
    FROM signals WHERE crossover_signal = 'Golden Cross'
), d AS (
    SELECT company_id, price_date AS death_date, price_close AS death_price
    FROM signals WHERE crossover_signal = 'Death Cross'
), pairs AS (
    SELECT d.company_id, d.death_date, g.golden_date, g.golden_price, d.death_price,
        CAST(CAST(d.death_price - g.golden_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS du,
        CAST(CAST(g.golden_price AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS gu
    FROM d ASOF JOIN g ON d.company_id = g.company_id AND g.golden_date > d.death_date
)
SELECT company_id, death_date, golden_date, golden_price, death_price,
    CAST(CAST(sign(du) * ((2 * abs(du) + 1000000) // 2000000) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS price_change,
    CASE WHEN gu <> 0 THEN CAST(CAST(sign(du) * sign(gu) * ((2 * abs(du) * 10000 + abs(gu)) // (2 * abs(gu))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS percent_change
FROM pairs
