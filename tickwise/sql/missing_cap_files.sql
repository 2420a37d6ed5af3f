-- Companies with new bars but no usable cap file (DuckDB).
SELECT company_id, symbol_clean, cap_state FROM ({_firm_caps})
WHERE cap_state NOT IN ('value', 'null')
  AND company_id IN (SELECT company_id FROM ({_new_bars}))
