-- Close-to-close return of every counted bar (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), b AS ({_counted_bars}),
l AS (SELECT company_id, price_date, price_close,
        lag(price_date) OVER (PARTITION BY company_id ORDER BY price_date) AS prev_date,
        lag(price_close) OVER (PARTITION BY company_id ORDER BY price_date) AS prev_close
      FROM b)
SELECT company_id, price_date, price_close, prev_date, prev_close,
    CASE WHEN prev_close <> 0 THEN price_close::DOUBLE / prev_close::DOUBLE - 1 END AS day_return
FROM l
