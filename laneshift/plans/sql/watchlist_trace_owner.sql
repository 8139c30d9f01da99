-- Watchlisted deliveries with the owner registered at pass time.
WITH p AS (
    SELECT DISTINCT ON (seq) seq, car_no, monitor_id, action_time FROM passes
    WHERE car_no IN (SELECT car_no FROM watchlist)
),
j AS (
    SELECT p.seq, o.owner_name,
           row_number() OVER (PARTITION BY p.seq ORDER BY o.changed_at DESC, o.seq DESC) AS rn
    FROM p JOIN owners o ON o.car_no = p.car_no AND o.changed_at <= p.action_time
)
SELECT p.seq, p.car_no, p.monitor_id, p.action_time, j.owner_name
FROM p LEFT JOIN j ON j.seq = p.seq AND j.rn = 1
