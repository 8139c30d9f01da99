-- Per gate and 10 s window every 5 s: deliveries and the largest speed.
WITH d AS (
    SELECT DISTINCT ON (seq) * FROM passes WHERE monitor_id IS NOT NULL AND action_time IS NOT NULL
),
x AS (
    SELECT d.*, (action_time - ((action_time % 5000) + 5000) % 5000) - k * 5000 AS window_start
    FROM d, range(0, 2) AS r(k)
)
SELECT monitor_id, window_start, window_start + 10000 AS window_end, count(*) AS cnt, max(speed) AS max_speed
FROM x GROUP BY 1, 2, 3
