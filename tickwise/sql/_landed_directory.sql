-- The winning version of every landed file name (DuckDB).
WITH files AS (
    SELECT DISTINCT file_id, file_name, delivery_id, landed_at FROM feed_entries
    UNION ALL
    SELECT file_id, file_name, delivery_id, landed_at FROM cap_files
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) AS rn,
        count(DISTINCT file_id) OVER (PARTITION BY file_name) AS versions
    FROM files
)
SELECT file_name,
    CASE WHEN starts_with(file_name, 'stock_data_MC_') THEN 'cap' ELSE 'price' END AS kind,
    CASE WHEN starts_with(file_name, 'stock_data_MC_') THEN
            CASE WHEN regexp_matches(file_name, '^stock_data_MC_(.+)\.json$')
                 THEN regexp_extract(file_name, '^stock_data_MC_(.+)\.json$', 1) END
         WHEN regexp_matches(file_name, '^stock_data_(.+)\.json$')
            THEN regexp_extract(file_name, '^stock_data_(.+)\.json$', 1) END AS symbol,
    file_id, delivery_id, landed_at, versions
FROM ranked WHERE rn = 1
