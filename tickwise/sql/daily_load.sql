-- The all-or-nothing load (DuckDB): the appended rows when no firm violates (a shared symbol is no violation), else none.
SELECT * FROM ({history_append}) WHERE NOT EXISTS (SELECT 1 FROM ({_violations}) WHERE reason <> 'duplicate_symbol')
