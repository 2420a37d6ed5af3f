-- Each company's most recent cross and its trend on the last bar (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), ind AS ({_indicators}),
co AS (SELECT company_id, max(price_date) AS last_date,
              max(CASE WHEN crossover_signal IS NOT NULL THEN price_date END) AS signal_date
       FROM ind GROUP BY company_id)
SELECT co.company_id, co.signal_date, s.crossover_signal, s.price_close AS signal_close, co.last_date,
    CASE WHEN co.signal_date IS NOT NULL THEN
        (SELECT count(*) FROM ind x WHERE x.company_id = co.company_id AND x.price_date > co.signal_date) END AS bars_since,
    CASE WHEN l.trend > 0 THEN 'up' WHEN l.trend < 0 THEN 'down' WHEN l.trend = 0 THEN 'flat' END AS trend
FROM co
LEFT JOIN ind s ON s.company_id = co.company_id AND s.price_date = co.signal_date
JOIN ind l ON l.company_id = co.company_id AND l.price_date = co.last_date
