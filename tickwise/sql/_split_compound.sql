-- Stored prices back-adjusted for every later valid split, oldest first, with the
-- division rounded half away from zero to 8 places at each step (DuckDB). The
-- rounding is done on integer units of 1e-8 so it is exact.
WITH v AS (SELECT DISTINCT company_id, split_date, ratio FROM split_events WHERE ratio > 0),
steps AS (
    SELECT h.history_id, list(CAST(CAST(v.ratio AS DECIMAL(38,8)) * 100000000 AS HUGEINT) ORDER BY v.split_date, v.ratio) AS r
    FROM bar_history h JOIN v ON v.company_id = h.company_id AND v.split_date > h.price_date
    GROUP BY h.history_id
), u AS (
    SELECT h.*, coalesce(s.r, []) AS r,
        CAST(CAST(h.price_open AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS po,
        CAST(CAST(h.price_high AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS ph,
        CAST(CAST(h.price_low AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS pl,
        CAST(CAST(h.price_close AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS pc
    FROM bar_history h LEFT JOIN steps s USING (history_id)
), f AS (
    SELECT *,
        list_reduce(list_prepend(po, r), lambda acc, q: sign(acc) * ((2 * abs(acc) * 100000000 + q) // (2 * q))) AS ao,
        list_reduce(list_prepend(ph, r), lambda acc, q: sign(acc) * ((2 * abs(acc) * 100000000 + q) // (2 * q))) AS ah,
        list_reduce(list_prepend(pl, r), lambda acc, q: sign(acc) * ((2 * abs(acc) * 100000000 + q) // (2 * q))) AS al,
        list_reduce(list_prepend(pc, r), lambda acc, q: sign(acc) * ((2 * abs(acc) * 100000000 + q) // (2 * q))) AS ac
    FROM u
)
SELECT history_id, company_id, price_date,
    CAST(CAST(ao AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS price_open,
    CAST(CAST(ah AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS price_high,
    CAST(CAST(al AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS price_low,
    CAST(CAST(ac AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(18,8)) AS price_close,
    volume
FROM f
