-- Price files whose object entries show more than one member layout (DuckDB).
WITH l AS (
    SELECT file_id, max(file_name) AS file_name, array_to_string(layout, '|') AS text, count(*) AS n
    FROM ({_price_entries}) WHERE day_key IS NOT NULL AND is_object
    GROUP BY file_id, layout
), r AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, text ASC) AS rk,
        count(*) OVER (PARTITION BY file_id) AS layouts, sum(n) OVER (PARTITION BY file_id) AS total
    FROM l
)
SELECT file_id, file_name, layouts, text AS main_layout, CAST(total - n AS BIGINT) AS odd_entries
FROM r WHERE rk = 1 AND layouts > 1
