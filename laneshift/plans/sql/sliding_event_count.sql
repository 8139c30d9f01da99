-- Word count per 5 s event window (slide 2000 ms) of rows accepted under
-- a 2000 ms bounded-disorder watermark.
WITH t AS (SELECT seq, event_ms, line FROM text_lines WHERE event_ms IS NOT NULL),
w AS (
    SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
    FROM t
),
x AS (
    SELECT w.*, (event_ms - ((event_ms % 2000) + 2000) % 2000) - k * 2000 AS window_start
    FROM w, range(0, 3) AS r(k)
),
kept AS (
    SELECT * FROM x
    WHERE window_start > event_ms - 5000 AND (wm IS NULL OR window_start + 5000 - 1 > wm)
),
tok AS (SELECT window_start, unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word FROM kept)
SELECT window_start, window_start + 5000 AS window_end, word, count(*) AS cnt
FROM tok GROUP BY window_start, word
