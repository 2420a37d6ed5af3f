-- Split-adjusted weekly candles with averages and crosses (DuckDB).
WITH bars_in AS ({_split_compound}),
b AS (SELECT * FROM ({_counted_bars}) JOIN (SELECT company_id, price_date, sma_fast, sma_slow, crossover_signal FROM ({_indicators})) USING (company_id, price_date))
SELECT company_id, CAST(date_trunc('week', price_date) AS DATE) AS week_start,
    (SELECT regexp_replace(any_value(f.symbol), '^\s+|\s+$', '', 'g') FROM firms f WHERE f.company_id = b.company_id) AS symbol,
    count(*) AS bars,
    first(price_open ORDER BY price_date) FILTER (WHERE price_open IS NOT NULL) AS week_open,
    max(price_high) AS week_high, min(price_low) AS week_low,
    last(price_close ORDER BY price_date) FILTER (WHERE price_close IS NOT NULL) AS week_close,
    CAST(sum(volume) AS DECIMAL(38,2)) AS volume,
    last(sma_fast ORDER BY price_date) AS sma30, last(sma_slow ORDER BY price_date) AS sma60,
    count(*) FILTER (WHERE crossover_signal = 'Golden Cross') AS golden,
    count(*) FILTER (WHERE crossover_signal = 'Death Cross') AS death
FROM b GROUP BY company_id, week_start
