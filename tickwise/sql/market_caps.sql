-- Every landed market-cap file parsed into a state and a value (DuckDB).
WITH c AS (
    SELECT file_id, delivery_id, landed_at,
        CASE WHEN regexp_matches(file_name, '^stock_data_MC_(.+)\.json$')
             THEN regexp_extract(file_name, '^stock_data_MC_(.+)\.json$', 1)
             WHEN NOT starts_with(file_name, 'stock_data_MC_') AND regexp_matches(file_name, '^stock_data_(.+)\.json$')
             THEN regexp_extract(file_name, '^stock_data_(.+)\.json$', 1) END AS symbol,
        CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS obj
    FROM cap_files
), v AS (
    SELECT *, list_contains(json_keys(obj), 'market_cap') AS has_key, json_extract(obj, '$.market_cap') AS raw FROM c
), t AS (
    SELECT *, CASE WHEN json_type(raw) = 'VARCHAR' THEN raw ->> '$' ELSE raw::VARCHAR END AS txt FROM v
), p AS (
    SELECT *, CASE WHEN json_type(raw) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                    AND regexp_matches(regexp_replace(txt, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN TRY_CAST(regexp_replace(txt, '^\s+|\s+$', '', 'g') AS DECIMAL(32,2)) END AS value
    FROM t
), s AS (
    SELECT *, CASE WHEN obj IS NULL THEN 'invalid' WHEN NOT has_key THEN 'missing'
                   WHEN json_type(raw) = 'NULL' THEN 'null' WHEN value IS NOT NULL THEN 'value'
                   ELSE 'invalid' END AS cap_state
    FROM p
)
SELECT file_id, delivery_id, landed_at, symbol, cap_state, CASE WHEN cap_state = 'value' THEN value END AS market_cap
FROM s
