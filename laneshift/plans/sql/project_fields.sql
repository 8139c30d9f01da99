-- Columns 0 and 3 of every call.
SELECT sid, call_type FROM calls
