-- Per word and 5 s event window, each occurrence of 'spark' fires the
-- occurrences accumulated since the previous firing, itself included.
WITH t AS (SELECT seq, event_ms, line FROM text_lines WHERE event_ms IS NOT NULL),
tok AS (
    SELECT seq, event_ms - ((event_ms % 5000) + 5000) % 5000 AS window_start,
           unnest(range(len(list_filter(string_split(line, ' '), lambda x: x <> '')))) AS pos, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word
    FROM t
),
s AS (
    SELECT *, coalesce(sum(CASE WHEN word = 'spark' THEN 1 ELSE 0 END) OVER (
                  PARTITION BY word, window_start ORDER BY seq, pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
    FROM tok
)
SELECT seq, CAST(pos AS INTEGER) AS pos, word, window_start,
       count(*) OVER (PARTITION BY word, window_start, seg) AS cnt
FROM s QUALIFY word = 'spark'
