-- Deliveries per gate over 10 s windows every 5 s, under a 2 s watermark.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, action_time, monitor_id FROM passes
    WHERE action_time IS NOT NULL AND monitor_id IS NOT NULL
),
w AS (
    SELECT *, max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
    FROM d
),
x AS (
    SELECT w.*, (action_time - ((action_time % 5000) + 5000) % 5000) - k * 5000 AS window_start
    FROM w, range(0, 2) AS r(k)
)
SELECT window_start, window_start + 10000 AS window_end, monitor_id, count(*) AS car_cnt
FROM x WHERE wm IS NULL OR window_start + 10000 - 1 > wm
GROUP BY 1, 2, 3
