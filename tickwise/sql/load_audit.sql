-- One-row load audit (DuckDB).
SELECT (SELECT count(*) FROM ({_new_bars})) AS rows_inserted,
    (SELECT count(*) FROM firms) AS companies_scanned,
    (SELECT count(DISTINCT company_id) FROM ({_new_bars})) AS companies_with_new_bars,
    (SELECT count(*) FROM ({_snapshot}) WHERE updated) AS companies_updated,
    (SELECT count(*) FROM ({_landed_directory}) WHERE kind = 'price') AS files_scanned,
    (SELECT count(*) FROM ({_unknown_files})) AS files_ignored
