-- Each valid split against the counted closes around its day (DuckDB, correlated lookups).
WITH bars_in AS (SELECT * FROM bar_history), b AS ({_counted_bars}),
v AS (SELECT DISTINCT company_id, split_date, ratio FROM split_events WHERE ratio > 0),
n AS (
    SELECT v.*,
        (SELECT max(price_date) FROM b WHERE b.company_id = v.company_id AND b.price_date < v.split_date) AS before_date,
        (SELECT min(price_date) FROM b WHERE b.company_id = v.company_id AND b.price_date >= v.split_date) AS after_date
    FROM v
)
SELECT n.company_id, n.split_date, n.ratio, n.before_date, bb.price_close AS before_close,
    n.after_date, ba.price_close AS after_close,
    CASE WHEN ba.price_close <> 0 THEN bb.price_close::DOUBLE / ba.price_close::DOUBLE END AS implied_ratio
FROM n
LEFT JOIN b bb ON bb.company_id = n.company_id AND bb.price_date = n.before_date
LEFT JOIN b ba ON ba.company_id = n.company_id AND ba.price_date = n.after_date
