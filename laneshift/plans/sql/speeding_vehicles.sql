-- Deliveries faster than 1.1 times their gate's positive limit.
SELECT DISTINCT ON (p.seq) p.seq, p.car_no, p.area_id, p.road_id, p.monitor_id, p.speed,
       m.limit_speed, p.action_time
FROM passes p JOIN monitors m ON p.monitor_id = m.monitor_id
WHERE m.limit_speed > 0 AND p.speed > CAST(m.limit_speed AS DOUBLE) * CAST(1.1 AS DOUBLE)
