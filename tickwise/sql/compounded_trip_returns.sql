-- Compounded growth of the round-trip strategy per company (DuckDB).
WITH trips AS ({position_round_trips})
SELECT company_id, count(*) AS trips, count(return_ratio) AS priced_trips,
    coalesce(product(return_ratio), 1.0)::DOUBLE AS growth,
    min(buy_date) AS first_buy, max(sell_date) AS last_sell
FROM trips GROUP BY company_id
