-- Words per 2 s tumbling window of arrival time.
WITH t AS (SELECT epoch_us(ingest_ts) // 1000 AS ms, line FROM text_lines),
tok AS (SELECT ms - ((ms % 2000) + 2000) % 2000 AS ws, unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word FROM t)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 2000) * 1000) AS window_end,
       count(*) AS cnt
FROM tok GROUP BY ws
