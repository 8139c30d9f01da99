-- Transits between different gates: consecutive deliveries of a plate in
-- (action_time, seq) order at most 30 minutes apart, summarised per gate pair.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, car_no, monitor_id, action_time FROM passes
    WHERE car_no IS NOT NULL AND monitor_id IS NOT NULL AND action_time IS NOT NULL
),
p AS (
    SELECT *, lag(monitor_id) OVER w AS prev_m, lag(action_time) OVER w AS prev_t
    FROM d WINDOW w AS (PARTITION BY car_no ORDER BY action_time, seq)
),
t AS (
    SELECT prev_m AS from_monitor, monitor_id AS to_monitor, action_time - prev_t AS gap
    FROM p WHERE prev_m IS NOT NULL AND prev_m <> monitor_id AND action_time - prev_t <= 1800000
)
SELECT from_monitor, to_monitor, count(*) AS transit_cnt,
       CAST(sum(gap) AS DOUBLE) / count(*) AS avg_transit_ms,
       min(gap) AS min_transit_ms, max(gap) AS max_transit_ms
FROM t GROUP BY from_monitor, to_monitor
