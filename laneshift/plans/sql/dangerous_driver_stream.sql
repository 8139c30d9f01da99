-- Dangerous runs of the passes that arrive at most 25 hours behind the latest
-- event time before them.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, car_no, monitor_id, speed, action_time FROM passes WHERE action_time IS NOT NULL
),
timed AS (
    SELECT *, max(action_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 90000000 AS watermark
    FROM d
),
q AS (
    SELECT t.*, row_number() OVER (PARTITION BY car_no ORDER BY action_time, seq) AS rn
    FROM timed t LEFT JOIN monitors m ON t.monitor_id = m.monitor_id
    WHERE (watermark IS NULL OR action_time > watermark) AND car_no IS NOT NULL
      AND speed > CAST(coalesce(m.limit_speed, 60) AS DOUBLE) * CAST(1.2 AS DOUBLE)
),
runs AS (
    SELECT a.car_no, a.rn AS s, b.rn AS e
    FROM q a JOIN q b ON a.car_no = b.car_no AND b.rn >= a.rn + 2 AND b.action_time - a.action_time < 30000
)
SELECT r.car_no,
       arg_min(x.seq, x.rn) AS first_seq, arg_max(x.seq, x.rn) AS last_seq,
       CAST(count(*) AS INTEGER) AS pass_cnt,
       min(x.action_time) AS first_time, max(x.action_time) AS last_time,
       list(x.monitor_id ORDER BY x.rn) AS monitors, list(x.speed ORDER BY x.rn) AS speeds
FROM runs r JOIN q x ON x.car_no = r.car_no AND x.rn BETWEEN r.s AND r.e
GROUP BY r.car_no, r.s, r.e
