-- Gate limit per delivery from the latest change at or before its arrival.
WITH p AS (SELECT DISTINCT ON (seq) seq, monitor_id, epoch_us(ingest_ts) // 1000 AS t FROM passes),
j AS (
    SELECT p.seq, u.op, u.limit_speed,
           row_number() OVER (PARTITION BY p.seq ORDER BY u.changed_at DESC, u.change_seq DESC) AS rn
    FROM p JOIN monitor_updates u ON u.monitor_id = p.monitor_id AND u.changed_at <= p.t
),
l AS (SELECT seq, CASE WHEN lower(op) <> 'delete' THEN limit_speed END AS lim FROM j WHERE rn = 1)
SELECT p.seq, p.monitor_id, CASE WHEN l.lim IS NOT NULL THEN 'found' ELSE 'not found' END AS status,
       l.lim AS limit_speed
FROM p LEFT JOIN l ON l.seq = p.seq
