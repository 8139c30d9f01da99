-- Speeding against the gate limit in force when each delivery arrived.
WITH p AS (
    SELECT DISTINCT ON (seq) seq, car_no, monitor_id, speed, action_time, epoch_us(ingest_ts) // 1000 AS t
    FROM passes
),
j AS (
    SELECT p.seq, u.op, u.limit_speed,
           row_number() OVER (PARTITION BY p.seq ORDER BY u.changed_at DESC, u.change_seq DESC) AS rn
    FROM p JOIN monitor_updates u ON u.monitor_id = p.monitor_id AND u.changed_at <= p.t
),
l AS (SELECT seq, CASE WHEN lower(op) <> 'delete' THEN limit_speed END AS lim FROM j WHERE rn = 1)
SELECT p.seq, p.car_no, p.monitor_id, p.speed, l.lim AS limit_speed, p.action_time
FROM p JOIN l ON l.seq = p.seq
WHERE l.lim > 0 AND p.speed > CAST(l.lim AS DOUBLE) * CAST(1.1 AS DOUBLE)
