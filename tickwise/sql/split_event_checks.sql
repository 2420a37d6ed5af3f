-- Recorded splits that cannot be right, one row per distinct split and rule (DuckDB).
WITH d AS (SELECT company_id, split_date, ratio, count(*) AS copies FROM split_events GROUP BY ALL),
span AS (SELECT company_id, min(price_date) AS first_day, max(price_date) AS last_day FROM bar_history GROUP BY 1),
x AS (
    SELECT d.*, span.first_day, span.last_day,
        EXISTS (SELECT 1 FROM bar_history h WHERE h.company_id = d.company_id AND h.price_date = d.split_date) AS traded,
        d.company_id IN (SELECT company_id FROM firms) AS known
    FROM d LEFT JOIN span USING (company_id)
)
SELECT company_id, split_date, ratio, 'repeated' AS rule, copies FROM x WHERE copies > 1
UNION ALL SELECT company_id, split_date, ratio, 'ratio_not_positive', copies FROM x WHERE ratio <= 0
UNION ALL SELECT company_id, split_date, ratio, 'ratio_one', copies FROM x WHERE ratio = 1
UNION ALL SELECT company_id, split_date, ratio, 'unknown_company', copies FROM x WHERE NOT known
UNION ALL SELECT company_id, split_date, ratio, 'before_history', copies FROM x WHERE split_date <= first_day
UNION ALL SELECT company_id, split_date, ratio, 'after_history', copies FROM x WHERE split_date > last_day
UNION ALL SELECT company_id, split_date, ratio, 'no_trading_day', copies FROM x
    WHERE split_date > first_day AND split_date <= last_day AND NOT traded
