-- Running delivery count per gate.
WITH d AS (SELECT DISTINCT ON (seq) seq, monitor_id FROM passes WHERE monitor_id IS NOT NULL)
SELECT seq, monitor_id, count(*) OVER (PARTITION BY monitor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM d
