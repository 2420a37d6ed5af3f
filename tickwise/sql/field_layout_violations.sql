-- Files whose entries disagree on member names or order (DuckDB).
SELECT * FROM ({_layouts})
