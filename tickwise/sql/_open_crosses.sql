-- Crosses with no strictly later opposite cross over ``bars_in`` (DuckDB, correlated subqueries).
WITH ind AS ({_indicators})
SELECT s.company_id, s.price_date, s.crossover_signal, s.price_close,
    (SELECT max(x.price_date) FROM ind x WHERE x.company_id = s.company_id) AS last_date,
    (SELECT x.price_close FROM ind x WHERE x.company_id = s.company_id
        AND x.price_date = (SELECT max(y.price_date) FROM ind y WHERE y.company_id = s.company_id)) AS last_close,
    (SELECT count(*) FROM ind x WHERE x.company_id = s.company_id AND x.price_date > s.price_date) AS bars_since
FROM ind s
WHERE s.crossover_signal IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM ind o
    WHERE o.company_id = s.company_id AND o.price_date > s.price_date
      AND o.crossover_signal IS NOT NULL AND o.crossover_signal <> s.crossover_signal)
