-- Every feed row parsed by position (DuckDB), with entry and file validity.
WITH j AS (
    SELECT f.*,
        CASE WHEN starts_with(file_name, 'stock_data_MC_') THEN
                CASE WHEN regexp_matches(file_name, '^stock_data_MC_(.+)\.json$')
                     THEN regexp_extract(file_name, '^stock_data_MC_(.+)\.json$', 1) END
             WHEN regexp_matches(file_name, '^stock_data_(.+)\.json$')
                THEN regexp_extract(file_name, '^stock_data_(.+)\.json$', 1) END AS symbol,
        CASE WHEN regexp_matches(regexp_replace(day_key, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN TRY_CAST(regexp_replace(day_key, '^\s+|\s+$', '', 'g') AS DATE) END AS price_date,
        CASE WHEN json_valid(entry) AND json_type(entry::JSON) = 'OBJECT' THEN entry::JSON END AS obj
    FROM (SELECT DISTINCT * FROM feed_entries) f
), k AS (
    SELECT *, obj IS NOT NULL AS is_object, json_keys(obj) AS layout, json_extract(obj, '$.*') AS vals FROM j
), t AS (
    SELECT *,
        CASE WHEN len(vals) >= 1 AND json_type(vals[1]) <> 'NULL' THEN CASE WHEN json_type(vals[1]) = 'VARCHAR' THEN vals[1] ->> '$' ELSE vals[1]::VARCHAR END END AS t1,
        CASE WHEN len(vals) >= 2 AND json_type(vals[2]) <> 'NULL' THEN CASE WHEN json_type(vals[2]) = 'VARCHAR' THEN vals[2] ->> '$' ELSE vals[2]::VARCHAR END END AS t2,
        CASE WHEN len(vals) >= 3 AND json_type(vals[3]) <> 'NULL' THEN CASE WHEN json_type(vals[3]) = 'VARCHAR' THEN vals[3] ->> '$' ELSE vals[3]::VARCHAR END END AS t3,
        CASE WHEN len(vals) >= 4 AND json_type(vals[4]) <> 'NULL' THEN CASE WHEN json_type(vals[4]) = 'VARCHAR' THEN vals[4] ->> '$' ELSE vals[4]::VARCHAR END END AS t4,
        CASE WHEN len(vals) >= 5 AND json_type(vals[5]) <> 'NULL' THEN CASE WHEN json_type(vals[5]) = 'VARCHAR' THEN vals[5] ->> '$' ELSE vals[5]::VARCHAR END END AS t5
    FROM k
), n AS (
    SELECT *,
        CASE WHEN regexp_matches(regexp_replace(t1, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(t1, '^\s+|\s+$', '', 'g') AS DECIMAL(18,8)) END AS price_open,
        CASE WHEN regexp_matches(regexp_replace(t2, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(t2, '^\s+|\s+$', '', 'g') AS DECIMAL(18,8)) END AS price_high,
        CASE WHEN regexp_matches(regexp_replace(t3, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(t3, '^\s+|\s+$', '', 'g') AS DECIMAL(18,8)) END AS price_low,
        CASE WHEN regexp_matches(regexp_replace(t4, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(t4, '^\s+|\s+$', '', 'g') AS DECIMAL(18,8)) END AS price_close,
        CASE WHEN regexp_matches(regexp_replace(t5, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(t5, '^\s+|\s+$', '', 'g') AS DECIMAL(32,2)) END AS volume
    FROM t
), e AS (
    SELECT *,
        CASE WHEN is_object THEN len(layout) END AS width,
        (CASE WHEN t1 IS NOT NULL AND price_open IS NULL THEN 1 ELSE 0 END
         + CASE WHEN t2 IS NOT NULL AND price_high IS NULL THEN 1 ELSE 0 END
         + CASE WHEN t3 IS NOT NULL AND price_low IS NULL THEN 1 ELSE 0 END
         + CASE WHEN t4 IS NOT NULL AND price_close IS NULL THEN 1 ELSE 0 END
         + CASE WHEN t5 IS NOT NULL AND volume IS NULL THEN 1 ELSE 0 END) AS bad_values
    FROM n
), o AS (
    SELECT *,
        coalesce(price_date IS NOT NULL AND is_object AND width = 5 AND bad_values = 0, false) AS entry_ok,
        price_date IS NOT NULL AND count(*) OVER (PARTITION BY file_id, price_date) > 1 AS repeated_day,
        row_number() OVER (PARTITION BY file_id, price_date ORDER BY entry_seq DESC) = 1 AS last_of_day
    FROM e
), f AS (
    SELECT file_id,
        count(*) FILTER (WHERE day_key IS NULL) = 0
        AND count(*) FILTER (WHERE day_key IS NOT NULL) > 0
        AND coalesce(bool_and(entry_ok) FILTER (WHERE day_key IS NOT NULL), false)
        AND NOT coalesce(bool_or(repeated_day) FILTER (WHERE day_key IS NOT NULL), false)
        AND count(DISTINCT layout::VARCHAR) FILTER (WHERE day_key IS NOT NULL) = 1 AS file_ok
    FROM o GROUP BY file_id
)
SELECT o.file_id, o.entry_seq, o.delivery_id, o.file_name, o.landed_at, o.day_key, o.symbol, o.price_date,
    o.price_open, o.price_high, o.price_low, o.price_close, o.volume, o.is_object, o.layout, o.width,
    o.bad_values, o.entry_ok, o.repeated_day, o.last_of_day, f.file_ok
FROM o JOIN f USING (file_id)
