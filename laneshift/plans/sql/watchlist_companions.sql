-- Vehicles that passed two or more gates less than 10 s apart from a watchlisted one.
WITH d AS (
    SELECT DISTINCT seq, car_no, monitor_id, action_time FROM passes
    WHERE car_no IS NOT NULL AND monitor_id IS NOT NULL AND action_time IS NOT NULL
)
SELECT w.car_no AS watched_car, o.car_no, count(DISTINCT o.monitor_id) AS gate_cnt, count(*) AS meet_cnt,
       min(w.action_time) AS first_time, max(w.action_time) AS last_time
FROM d w JOIN d o ON o.monitor_id = w.monitor_id AND o.car_no <> w.car_no
    AND o.action_time > w.action_time - 10000 AND o.action_time < w.action_time + 10000
WHERE w.car_no IN (SELECT car_no FROM watchlist)
GROUP BY ALL
HAVING count(DISTINCT o.monitor_id) >= 2
