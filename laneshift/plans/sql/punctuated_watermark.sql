-- Word count per 5 s event window; each row proposes its running maximum
-- event time (minus 3000 ms for source 001) as the next watermark.
WITH t AS (SELECT * FROM text_lines WHERE event_ms IS NOT NULL),
p AS (
    SELECT *, max(event_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)
              - CASE WHEN source_id = '001' THEN 3000 ELSE 0 END AS proposal
    FROM t
),
w AS (
    SELECT *, max(proposal) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
              event_ms - ((event_ms % 5000) + 5000) % 5000 AS window_start
    FROM p
),
kept AS (SELECT * FROM w WHERE wm IS NULL OR window_start + 5000 - 1 > wm),
tok AS (SELECT window_start, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM kept)
SELECT window_start, word, count(*) AS cnt FROM tok GROUP BY window_start, word
