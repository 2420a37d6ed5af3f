-- Death-leg results per company (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), legs AS ({_death_legs})
SELECT company_id, count(*) AS legs, count(percent_change) AS priced_legs,
    count(*) FILTER (WHERE price_change > 0) AS wins,
    count(*) FILTER (WHERE price_change < 0) AS losses,
    sum(percent_change)::DOUBLE / count(percent_change) AS avg_percent,
    max(percent_change) AS best_percent, min(percent_change) AS worst_percent,
    min(death_date) AS first_death, max(death_date) AS last_death
FROM legs GROUP BY company_id
