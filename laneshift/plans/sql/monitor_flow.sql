-- Deliveries per gate and 20 s tumbling window of arrival time.
WITH d AS (
    SELECT DISTINCT ON (seq) epoch_us(ingest_ts) // 1000 AS ms, monitor_id FROM passes
    WHERE monitor_id IS NOT NULL
)
SELECT make_timestamp((ms - ((ms % 20000) + 20000) % 20000) * 1000) AS window_start,
       make_timestamp((ms - ((ms % 20000) + 20000) % 20000 + 20000) * 1000) AS window_end,
       monitor_id, count(*) AS car_cnt
FROM d GROUP BY 1, 2, 3
