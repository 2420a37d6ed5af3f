-- Every company matched to its winning price and cap files (DuckDB).
SELECT * FROM ({_firm_files})
