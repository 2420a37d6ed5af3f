-- Golden and death legs by the calendar year of the cross that starts them (DuckDB).
WITH legs AS (
    SELECT year(golden_date) AS year, 'golden' AS kind, price_change, percent_change FROM ({golden_legs})
    UNION ALL SELECT year(death_date), 'death', price_change, percent_change FROM ({death_legs})
)
SELECT CAST(year AS INTEGER) AS year,
    count(*) FILTER (WHERE kind = 'golden') AS golden_legs,
    count(*) FILTER (WHERE kind = 'golden' AND price_change > 0) AS golden_wins,
    avg(CAST(percent_change AS DOUBLE)) FILTER (WHERE kind = 'golden') AS golden_avg_percent,
    count(*) FILTER (WHERE kind = 'death') AS death_legs,
    count(*) FILTER (WHERE kind = 'death' AND price_change > 0) AS death_wins,
    avg(CAST(percent_change AS DOUBLE)) FILTER (WHERE kind = 'death') AS death_avg_percent
FROM legs GROUP BY year
