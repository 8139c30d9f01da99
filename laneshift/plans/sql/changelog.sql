-- The running per-gate count as retract (previous count) and add rows.
WITH d AS (SELECT DISTINCT ON (seq) seq, monitor_id FROM passes WHERE monitor_id IS NOT NULL),
c AS (SELECT seq, monitor_id, count(*) OVER (PARTITION BY monitor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n FROM d)
SELECT seq, true AS is_add, monitor_id, n AS count FROM c
UNION ALL
SELECT seq, false AS is_add, monitor_id, n - 1 AS count FROM c WHERE n > 1
