-- Network-wide integer mean speed per 5 s window sliding every 2 s, under a
-- 5 s bounded-disorder watermark: sum of floor(speed) div pass count.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, action_time, speed FROM passes WHERE action_time IS NOT NULL
),
wm AS (
    SELECT *, max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
    FROM d
),
x AS (
    SELECT wm.*, (action_time - ((action_time % 2000) + 2000) % 2000) - k * 2000 AS window_start
    FROM wm, range(0, 3) AS r(k)
    WHERE speed IS NOT NULL AND speed >= 0
),
acc AS (
    SELECT * FROM x
    WHERE window_start > action_time - 5000
      AND (watermark IS NULL OR window_start + 5000 - 1 > watermark)
)
SELECT window_start, window_start + 5000 AS window_end,
       CAST(sum(CAST(floor(speed) AS BIGINT)) // count(*) AS BIGINT) AS avg_speed,
       count(*) AS pass_cnt
FROM acc GROUP BY window_start
