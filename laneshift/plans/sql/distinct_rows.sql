-- Distinct successful call records.
SELECT DISTINCT * FROM calls WHERE call_type = 'success'
