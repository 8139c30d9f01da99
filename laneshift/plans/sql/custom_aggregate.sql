-- Per gate and one-minute window: deliveries, exact speed sum and mean.
WITH d AS (
    SELECT DISTINCT ON (seq) * FROM passes WHERE monitor_id IS NOT NULL AND action_time IS NOT NULL
),
g AS (
    SELECT monitor_id, action_time - ((action_time % 60000) + 60000) % 60000 AS window_start,
           count(*) AS cnt, CAST(sum(CAST(speed AS DECIMAL(38, 6))) AS DOUBLE) AS speed_sum,
           count(speed) AS n
    FROM d GROUP BY 1, 2
)
SELECT monitor_id, window_start, cnt, speed_sum, CASE WHEN n > 0 THEN speed_sum / n END AS avg_speed FROM g
