-- Counted bars of bars_in: the largest history_id of each (company_id, price_date).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, price_date ORDER BY history_id DESC) AS rn
    FROM bars_in
) WHERE rn = 1
