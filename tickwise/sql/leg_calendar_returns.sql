-- Golden-leg results by calendar month of the golden cross (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), legs AS ({_golden_legs})
SELECT month(golden_date) AS golden_month, count(*) AS legs, count(percent_change) AS priced_legs,
    count(*) FILTER (WHERE price_change > 0) AS wins,
    count(*) FILTER (WHERE price_change < 0) AS losses,
    sum(percent_change)::DOUBLE / count(percent_change) AS avg_percent,
    max(percent_change) AS best_percent, min(percent_change) AS worst_percent,
    count(DISTINCT company_id) AS companies
FROM legs GROUP BY month(golden_date)
