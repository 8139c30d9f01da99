-- Calls of station_1, three named columns.
SELECT call_out, call_type, duration FROM calls WHERE sid = 'station_1'
