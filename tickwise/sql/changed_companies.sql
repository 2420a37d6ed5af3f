-- Companies a load touches, with old and new marks (DuckDB).
WITH b AS ({_new_bars})
SELECT f.company_id, f.current_price_date AS old_mark, min(b.price_date) AS first_new,
    max(b.price_date) AS new_mark, count(*) AS new_rows
FROM firms f JOIN b ON b.company_id = f.company_id
GROUP BY f.company_id, f.current_price_date
