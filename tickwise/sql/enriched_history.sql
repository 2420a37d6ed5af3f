-- Stored history with the 13 derived columns (DuckDB): derived values on the
-- counted row of each (company_id, price_date), NULL on repeats.
WITH bars_in AS (SELECT * FROM bar_history),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, price_date ORDER BY history_id DESC) AS rn
    FROM bar_history
), ind AS ({_indicators}), gl AS ({_golden_legs}), dl AS ({_death_legs})
SELECT r.history_id, r.company_id, r.price_date, r.price_open, r.price_high, r.price_low, r.price_close, r.volume,
    i.sma_fast AS sma30, i.sma_slow AS sma60, i.crossover_signal,
    gl.golden_price AS golden_cross_start_price, gl.death_price AS golden_cross_end_price,
    gl.death_date AS golden_cross_end_date,
    CAST(gl.price_change AS DECIMAL(18,8)) AS golden_cross_price_change,
    CAST(gl.percent_change AS DECIMAL(18,8)) AS golden_cross_price_change_percentage,
    dl.death_price AS death_cross_start_price, dl.golden_price AS death_cross_end_price,
    dl.golden_date AS death_cross_end_date,
    CAST(dl.price_change AS DECIMAL(18,8)) AS death_cross_price_change,
    CAST(dl.percent_change AS DECIMAL(18,8)) AS death_cross_price_change_percentage
FROM ranked r
LEFT JOIN ind i ON r.rn = 1 AND i.company_id = r.company_id AND i.price_date = r.price_date
LEFT JOIN gl ON r.rn = 1 AND gl.company_id = r.company_id AND gl.golden_date = r.price_date
LEFT JOIN dl ON r.rn = 1 AND dl.company_id = r.company_id AND dl.death_date = r.price_date
