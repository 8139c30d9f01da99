-- How far the passes of each gate lie behind the largest event time before them.
WITH d AS (SELECT DISTINCT * FROM passes WHERE action_time IS NOT NULL),
l AS (
    SELECT *, greatest(0, coalesce(
        max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - action_time, 0)) AS lag
    FROM d
)
SELECT monitor_id, count(*) AS pass_cnt, count(*) FILTER (action_time * 1000 > epoch_us(ingest_ts)) AS ahead_cnt,
       quantile_disc(lag, 0.5) AS lag_median, quantile_disc(lag, 0.99) AS lag_p99, max(lag) AS lag_max
FROM l WHERE monitor_id IS NOT NULL GROUP BY monitor_id
