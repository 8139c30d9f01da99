-- At every second delivery of a gate, the sum of its last three speeds.
WITH d AS (SELECT DISTINCT ON (seq) seq, monitor_id, speed FROM passes WHERE monitor_id IS NOT NULL),
c AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY seq) AS n,
           sum(speed) OVER (PARTITION BY monitor_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS speed_sum
    FROM d
)
SELECT monitor_id, seq, n, speed_sum FROM c WHERE n % 2 = 0
