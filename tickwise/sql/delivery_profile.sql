-- Per landed price file: entries, day range, bad entries and validity (DuckDB).
SELECT file_id, max(delivery_id) AS delivery_id, max(file_name) AS file_name, max(landed_at) AS landed_at,
    count(*) FILTER (WHERE day_key IS NOT NULL) AS entries,
    min(price_date) FILTER (WHERE day_key IS NOT NULL) AS first_day,
    max(price_date) FILTER (WHERE day_key IS NOT NULL) AS last_day,
    count(*) FILTER (WHERE day_key IS NOT NULL AND NOT entry_ok) AS bad_entries,
    bool_and(file_ok) AS file_ok
FROM ({_price_entries}) GROUP BY file_id
