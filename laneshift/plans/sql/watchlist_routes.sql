-- All gates that each watchlisted vehicle passed, in order of time.
WITH d AS (
    SELECT DISTINCT seq, car_no, monitor_id, action_time FROM passes
    WHERE car_no IN (SELECT car_no FROM watchlist) AND monitor_id IS NOT NULL AND action_time IS NOT NULL
)
SELECT car_no, count(*) AS pass_cnt, list(monitor_id ORDER BY action_time, seq) AS monitors,
       list(action_time ORDER BY action_time, seq) AS times
FROM d GROUP BY car_no
