-- Every delivery with its gate limit, 60 for unknown gates or null limits.
SELECT DISTINCT ON (p.seq) p.seq, p.car_no, p.monitor_id, p.speed,
       coalesce(m.limit_speed, 60) AS limit_speed, p.action_time
FROM passes p LEFT JOIN monitors m ON p.monitor_id = m.monitor_id
