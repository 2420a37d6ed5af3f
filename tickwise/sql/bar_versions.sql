-- Every version of each daily bar that valid files sent, with its time span (DuckDB).
WITH e AS (
    SELECT symbol, price_date, landed_at, file_id, price_open, price_high, price_low, price_close, volume,
        row_number() OVER w AS n,
        row(price_open, price_high, price_low, price_close, volume)
            IS DISTINCT FROM lag(row(price_open, price_high, price_low, price_close, volume)) OVER w AS starts
    FROM ({_price_entries}) WHERE file_ok AND symbol IS NOT NULL
    WINDOW w AS (PARTITION BY symbol, price_date ORDER BY landed_at, file_id)
), v AS (
    SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY symbol, price_date ORDER BY n) AS INTEGER) AS version FROM e
), c AS (
    SELECT symbol, price_date, version, min(landed_at) AS known_from, arg_min(file_id, n) AS file_id, count(*) AS files,
        arg_min(struct_pack(o := price_open, h := price_high, l := price_low, c := price_close, v := volume), n) AS b
    FROM v GROUP BY ALL
)
SELECT symbol, price_date, version, known_from,
    lead(known_from) OVER (PARTITION BY symbol, price_date ORDER BY version) AS known_to,
    file_id, files, b.o AS price_open, b.h AS price_high, b.l AS price_low, b.c AS price_close, b.v AS volume
FROM c
