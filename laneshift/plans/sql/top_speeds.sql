-- Per gate and 5 s window sliding every 2 s (2 s delay, 2 s lateness), the
-- first-arrived pass of each of the two highest distinct speeds.
WITH d AS (
    SELECT DISTINCT ON (seq) * FROM passes WHERE action_time IS NOT NULL
),
wm AS (
    SELECT *, max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark
    FROM d
),
x AS (
    SELECT wm.*, (action_time - ((action_time % 2000) + 2000) % 2000) - k * 2000 AS window_start
    FROM wm, range(0, 3) AS r(k)
    WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
),
acc AS (
    SELECT * FROM x
    WHERE window_start > action_time - 5000
      AND (watermark IS NULL OR window_start + 5000 - 1 + 2000 > watermark)
),
f AS (
    SELECT window_start, monitor_id, speed, min(seq) AS seq,
           arg_min_null(car_no, seq) AS car_no, arg_min_null(action_time, seq) AS action_time
    FROM acc GROUP BY window_start, monitor_id, speed
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, monitor_id ORDER BY speed DESC) AS rk FROM f
)
SELECT window_start, window_start + 5000 AS window_end, monitor_id, CAST(rk AS INTEGER) AS rank,
       speed, car_no, seq, action_time
FROM r WHERE rk <= 2
