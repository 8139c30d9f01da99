-- Hourly speeding counts per area id (null is a group), named from areas.
WITH s AS (
    SELECT DISTINCT ON (p.seq) p.seq, p.area_id, p.action_time
    FROM passes p JOIN monitors m ON p.monitor_id = m.monitor_id
    WHERE m.limit_speed > 0 AND p.speed > CAST(m.limit_speed AS DOUBLE) * CAST(1.1 AS DOUBLE)
      AND p.action_time IS NOT NULL
)
SELECT s.action_time - ((s.action_time % 3600000) + 3600000) % 3600000 AS hour_start, s.area_id,
       coalesce(any_value(a.area_name), 'not find...') AS area_name, count(*) AS speeding_cnt
FROM s LEFT JOIN areas a ON s.area_id = a.area_id
GROUP BY 1, 2
