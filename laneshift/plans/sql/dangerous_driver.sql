-- Every run of 3+ consecutive passes of a car above 1.2 times the gate
-- limit (60 when unknown) spanning under 30 s of event time.
WITH d AS (
    SELECT DISTINCT ON (p.seq) p.seq, p.car_no, p.monitor_id, p.speed, p.action_time,
           coalesce(m.limit_speed, 60) AS lim
    FROM passes p LEFT JOIN monitors m ON p.monitor_id = m.monitor_id
    WHERE p.car_no IS NOT NULL AND p.speed IS NOT NULL AND p.action_time IS NOT NULL
),
q AS (
    SELECT *, row_number() OVER (PARTITION BY car_no ORDER BY action_time, seq) AS rn
    FROM d WHERE speed > CAST(lim AS DOUBLE) * CAST(1.2 AS DOUBLE)
),
runs AS (
    SELECT a.car_no, a.rn AS s, b.rn AS e
    FROM q a JOIN q b ON a.car_no = b.car_no AND b.rn >= a.rn + 2
                     AND b.action_time - a.action_time < 30000
)
SELECT r.car_no,
       arg_min(x.seq, x.rn) AS first_seq, arg_max(x.seq, x.rn) AS last_seq,
       CAST(count(*) AS INTEGER) AS pass_cnt,
       min(x.action_time) AS first_time, max(x.action_time) AS last_time,
       list(x.monitor_id ORDER BY x.rn) AS monitors, list(x.speed ORDER BY x.rn) AS speeds
FROM runs r JOIN q x ON x.car_no = r.car_no AND x.rn BETWEEN r.s AND r.e
GROUP BY r.car_no, r.s, r.e
