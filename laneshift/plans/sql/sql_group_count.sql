-- Successful calls per station.
SELECT sid, count(sid) AS call_cnt FROM calls WHERE call_type = 'success' GROUP BY sid
