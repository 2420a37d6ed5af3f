-- One long position per company (DuckDB): a recursive walk over each company's
-- signals in date order, opening on a golden cross when flat and closing on a
-- death cross when open.
WITH RECURSIVE bars_in AS (SELECT * FROM bar_history),
sig AS (
    SELECT company_id, price_date, price_close, crossover_signal,
        row_number() OVER (PARTITION BY company_id ORDER BY price_date) AS k
    FROM ({_indicators}) WHERE crossover_signal IS NOT NULL
),
walk(company_id, k, is_open, buy_date, buy_price, closed, sell_date, sell_price) AS (
    SELECT company_id, k, crossover_signal = 'Golden Cross',
        CASE WHEN crossover_signal = 'Golden Cross' THEN price_date END,
        CASE WHEN crossover_signal = 'Golden Cross' THEN price_close END,
        false, NULL::DATE, NULL::DECIMAL(18,8)
    FROM sig WHERE k = 1
    UNION ALL
    SELECT s.company_id, s.k,
        CASE WHEN w.is_open THEN s.crossover_signal <> 'Death Cross' ELSE s.crossover_signal = 'Golden Cross' END,
        CASE WHEN w.is_open AND s.crossover_signal <> 'Death Cross' THEN w.buy_date
             WHEN NOT w.is_open AND s.crossover_signal = 'Golden Cross' THEN s.price_date END,
        CASE WHEN w.is_open AND s.crossover_signal <> 'Death Cross' THEN w.buy_price
             WHEN NOT w.is_open AND s.crossover_signal = 'Golden Cross' THEN s.price_close END,
        w.is_open AND s.crossover_signal = 'Death Cross',
        CASE WHEN w.is_open AND s.crossover_signal = 'Death Cross' THEN s.price_date END,
        CASE WHEN w.is_open AND s.crossover_signal = 'Death Cross' THEN s.price_close END
    FROM walk w JOIN sig s ON s.company_id = w.company_id AND s.k = w.k + 1
),
closes AS (
    SELECT w.company_id, w.k, p.buy_date, p.buy_price, w.sell_date, w.sell_price
    FROM walk w JOIN walk p ON p.company_id = w.company_id AND p.k = w.k - 1
    WHERE w.closed
)
SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id ORDER BY k) AS INTEGER) AS trip_no,
    buy_date, sell_date, buy_price, sell_price,
    CASE WHEN buy_price <> 0 THEN sell_price::DOUBLE / buy_price::DOUBLE END AS return_ratio
FROM closes
