-- Companies sharing a cleaned symbol (DuckDB).
SELECT company_id, symbol_clean, firms FROM (
    SELECT company_id, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol_clean,
        count(*) OVER (PARTITION BY regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS firms
    FROM firms
) WHERE firms > 1
