-- Passes report the plate's owner at pass time; changes acknowledge themselves.
WITH p AS (
    SELECT DISTINCT ON (seq) seq, car_no, action_time FROM passes WHERE action_time IS NOT NULL
),
j AS (
    SELECT p.seq, o.owner_name,
           row_number() OVER (PARTITION BY p.seq ORDER BY o.changed_at DESC, o.seq DESC) AS rn
    FROM p JOIN owners o ON o.car_no = p.car_no AND o.changed_at <= p.action_time
)
SELECT 'pass' AS side, p.seq, p.car_no, coalesce(j.owner_name, 'not found') AS text
FROM p LEFT JOIN j ON j.seq = p.seq AND j.rn = 1
UNION ALL
SELECT 'owner' AS side, seq, car_no, 'updated' AS text FROM owners
