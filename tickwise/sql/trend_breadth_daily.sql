-- Market breadth per day (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), ind AS ({_indicators})
SELECT price_date,
    count(DISTINCT company_id) AS companies,
    count(trend) AS with_averages,
    count(*) FILTER (WHERE trend > 0) AS above,
    count(*) FILTER (WHERE trend < 0) AS below,
    count(*) FILTER (WHERE trend = 0) AS equal,
    CASE WHEN count(trend) > 0 THEN (count(*) FILTER (WHERE trend > 0))::DOUBLE / count(trend) END AS share_above,
    count(*) FILTER (WHERE crossover_signal = 'Golden Cross') AS golden,
    count(*) FILTER (WHERE crossover_signal = 'Death Cross') AS death
FROM ind GROUP BY price_date
