-- Activity per company and year over counted bars (DuckDB).
WITH bars_in AS (SELECT * FROM bar_history), b AS ({_counted_bars}),
g AS (SELECT company_id, year(price_date) AS y, count(*) AS bars,
        CAST(sum(volume) AS DECIMAL(38,2)) AS total_volume,
        max(price_high) AS high, min(price_low) AS low, max(price_date) AS last_day
      FROM b GROUP BY company_id, year(price_date))
SELECT g.company_id, CAST(g.y AS INTEGER) AS year, g.bars, g.total_volume, g.high, g.low, b.price_close AS last_close
FROM g JOIN b ON b.company_id = g.company_id AND b.price_date = g.last_day
