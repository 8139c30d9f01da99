-- Firings of per-source 5 s windows kept 3 s past their end: the on-time
-- firing, then one per accepted late row with the running count.
WITH t AS (SELECT seq, event_ms, source_id FROM text_lines WHERE event_ms IS NOT NULL),
w AS (
    SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
              event_ms - ((event_ms % 5000) + 5000) % 5000 AS window_start
    FROM t
),
c AS (
    SELECT *, CASE WHEN wm IS NULL OR wm < window_start + 4999 THEN 'on_time'
                   WHEN wm < window_start + 4999 + 3000 THEN 'late'
                   ELSE 'too_late' END AS cls
    FROM w
),
n0 AS (SELECT source_id, window_start, count(*) AS n FROM c WHERE cls = 'on_time' GROUP BY ALL),
l AS (
    SELECT source_id, window_start,
           row_number() OVER (PARTITION BY source_id, window_start ORDER BY seq) AS k
    FROM c WHERE cls = 'late'
)
SELECT source_id, window_start, CAST(0 AS INTEGER) AS firing, n AS cnt FROM n0
UNION ALL
SELECT l.source_id, l.window_start, CAST(l.k AS INTEGER), coalesce(n0.n, 0) + l.k
FROM l LEFT JOIN n0 ON n0.source_id = l.source_id AND n0.window_start = l.window_start
