-- Bars whose prices contradict each other (DuckDB).
SELECT history_id, company_id, price_date, 'high_below_low' AS rule FROM bar_history WHERE price_high < price_low
UNION ALL SELECT history_id, company_id, price_date, 'open_outside' FROM bar_history
    WHERE price_high IS NOT NULL AND price_low IS NOT NULL AND (price_open < price_low OR price_open > price_high)
UNION ALL SELECT history_id, company_id, price_date, 'close_outside' FROM bar_history
    WHERE price_high IS NOT NULL AND price_low IS NOT NULL AND (price_close < price_low OR price_close > price_high)
UNION ALL SELECT history_id, company_id, price_date, 'non_positive_price' FROM bar_history
    WHERE price_open + price_high + price_low + price_close IS NOT NULL
    AND least(price_open, price_high, price_low, price_close) <= 0
UNION ALL SELECT history_id, company_id, price_date, 'negative_volume' FROM bar_history WHERE volume < 0
UNION ALL SELECT history_id, company_id, price_date, 'fractional_volume' FROM bar_history WHERE volume <> floor(volume)
