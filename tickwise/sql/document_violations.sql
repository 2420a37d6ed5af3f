-- Every reason a landed file would fail the load (DuckDB).
WITH e AS ({_price_entries}),
s AS (
    SELECT file_id, max(file_name) AS file_name,
        CASE WHEN count(*) FILTER (WHERE day_key IS NULL) > 0 OR count(*) FILTER (WHERE day_key IS NOT NULL) = 0
             THEN 1 ELSE 0 END AS no_series,
        count(*) FILTER (WHERE day_key IS NOT NULL AND price_date IS NULL) AS bad_date,
        count(*) FILTER (WHERE day_key IS NOT NULL AND is_object AND width <> 5) AS bad_width,
        count(*) FILTER (WHERE day_key IS NOT NULL AND NOT is_object) AS bad_json,
        count(*) FILTER (WHERE day_key IS NOT NULL AND is_object AND bad_values > 0) AS bad_number,
        count(*) FILTER (WHERE day_key IS NOT NULL AND repeated_day) AS duplicate_date
    FROM e GROUP BY file_id
), u AS (
    UNPIVOT (SELECT s.*, coalesce(l.odd_entries, 0) AS layout_differs FROM s LEFT JOIN ({_layouts}) l USING (file_id))
    ON no_series, bad_date, bad_width, bad_json, bad_number, duplicate_date, layout_differs
    INTO NAME reason VALUE rows
)
SELECT file_id, file_name, reason, CAST(rows AS BIGINT) AS rows FROM u WHERE rows > 0
UNION ALL
SELECT c.file_id, f.file_name, 'cap_' || c.cap_state, 1
FROM ({market_caps}) c JOIN cap_files f USING (file_id) WHERE c.cap_state IN ('invalid', 'missing')
