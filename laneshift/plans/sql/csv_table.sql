-- Successful calls among rows with no null and no space in any field.
SELECT * FROM calls
WHERE call_type = 'success'
  AND sid IS NOT NULL AND call_out IS NOT NULL AND call_id IS NOT NULL AND call_type IS NOT NULL
  AND call_time IS NOT NULL AND duration IS NOT NULL
  AND NOT contains(sid || call_out || call_id || call_type, ' ')
