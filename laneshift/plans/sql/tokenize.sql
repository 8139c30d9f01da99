-- Line-splitter tokens: split at each single ASCII white-space character,
-- keep inner and leading empty tokens, drop trailing ones.
WITH t AS (
    SELECT seq, line, regexp_split_to_array(line, '[\t\n\x0B\f\r ]') AS parts
    FROM text_lines WHERE line IS NOT NULL
),
k AS (
    SELECT seq,
           CASE WHEN line = '' THEN [''] ELSE parts[1:len(parts) - coalesce(list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true), len(parts) + 1) + 1] END AS toks
    FROM t
)
SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM k
