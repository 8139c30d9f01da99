-- Distinct deliveries per gate.
SELECT monitor_id, count(DISTINCT seq) AS count FROM passes WHERE monitor_id IS NOT NULL GROUP BY monitor_id
