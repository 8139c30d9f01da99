-- Rows too late for their 5 s window even with 3 s of allowed lateness.
WITH t AS (SELECT seq, event_ms, source_id FROM text_lines WHERE event_ms IS NOT NULL),
w AS (
    SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
              event_ms - ((event_ms % 5000) + 5000) % 5000 AS window_start
    FROM t
)
SELECT seq, event_ms, source_id, window_start FROM w WHERE wm >= window_start + 4999 + 3000
