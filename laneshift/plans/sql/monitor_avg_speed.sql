-- Mean speed and pass count per gate over 5-minute windows sliding every
-- minute, keeping rows that arrive before their window fires under a 5 s
-- bounded-disorder watermark (largest earlier event time minus 5000 ms).
WITH d AS (
    SELECT DISTINCT ON (seq) seq, action_time, monitor_id, speed
    FROM passes
    WHERE action_time IS NOT NULL
),
wm AS (
    SELECT *,
           max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
    FROM d
),
x AS (
    SELECT wm.*, (action_time - ((action_time % 60000) + 60000) % 60000) - k * 60000 AS window_start
    FROM wm, range(0, 5) AS r(k)
    WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
),
acc AS (
    SELECT * FROM x
    WHERE window_start > action_time - 300000
      AND (watermark IS NULL OR window_start + 300000 - 1 > watermark)
),
g AS (
    SELECT window_start, monitor_id,
           CAST(sum(CAST(speed AS DECIMAL(38, 6))) * 1000000 AS HUGEINT) AS units,
           count(*) AS car_cnt
    FROM acc GROUP BY window_start, monitor_id
)
SELECT window_start,
       window_start + 300000 AS window_end,
       monitor_id,
       CAST(sign(units) * ((2 * abs(units) + car_cnt * 10000) // (2 * car_cnt * 10000)) AS DOUBLE) / 100 AS avg_speed,
       car_cnt
FROM g
