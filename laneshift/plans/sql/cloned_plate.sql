-- Suspected cloned plates: a pass under 10 s of event time from the plate's
-- earlier-arrived pass with the greatest event time (earliest on ties).
WITH d AS (
    SELECT DISTINCT ON (seq) seq, car_no, monitor_id, action_time
    FROM passes WHERE car_no IS NOT NULL AND action_time IS NOT NULL
),
p AS (
    SELECT *, max({'t': action_time, 'ns': -seq, 'm': monitor_id}) OVER (
               PARTITION BY car_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM d
)
SELECT seq, car_no,
       CASE WHEN action_time <= prev.t THEN monitor_id ELSE prev.m END AS first_monitor,
       CASE WHEN action_time <= prev.t THEN action_time ELSE prev.t END AS first_monitor_time,
       CASE WHEN action_time <= prev.t THEN prev.m ELSE monitor_id END AS second_monitor,
       CASE WHEN action_time <= prev.t THEN prev.t ELSE action_time END AS second_monitor_time,
       '涉嫌套牌' AS msg, action_time
FROM p WHERE prev IS NOT NULL AND abs(action_time - prev.t) < 10000
