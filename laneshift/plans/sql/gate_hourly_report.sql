-- Per gate and hour: deliveries, distinct plates, exact half-up mean speed
-- and deliveries faster than 1.1 times the gate's positive limit.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, monitor_id, car_no, speed, action_time FROM passes
    WHERE monitor_id IS NOT NULL AND action_time IS NOT NULL
),
j AS (
    SELECT d.*, m.limit_speed FROM d LEFT JOIN (SELECT * FROM monitors WHERE limit_speed > 0) m
    ON d.monitor_id = m.monitor_id
),
g AS (
    SELECT monitor_id, action_time - ((action_time % 3600000) + 3600000) % 3600000 AS hour_start,
           count(*) AS pass_cnt, count(DISTINCT car_no) AS plate_cnt,
           CAST(sum(CAST(speed AS DECIMAL(38, 6))) * 1000000 AS HUGEINT) AS units, count(speed) AS n,
           count(*) FILTER (WHERE speed > CAST(limit_speed AS DOUBLE) * CAST(1.1 AS DOUBLE)) AS speeding_cnt
    FROM j GROUP BY 1, 2
)
SELECT monitor_id, hour_start, pass_cnt, plate_cnt,
       CASE WHEN n > 0 THEN CAST(sign(units) * ((2 * abs(units) + n * 10000) // (2 * n * 10000)) AS DOUBLE) / 100 END AS avg_speed,
       speeding_cnt
FROM g
