-- Per line: largest earlier event time minus 3000 ms, and whether the line
-- is at or behind it.
WITH t AS (SELECT seq, event_ms FROM text_lines WHERE event_ms IS NOT NULL),
w AS (
    SELECT seq, event_ms,
           max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark
    FROM t
)
SELECT seq, event_ms, watermark, coalesce(event_ms <= watermark, false) AS is_late FROM w
