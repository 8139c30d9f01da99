-- One row per single-space token of each line, with its position.
WITH t AS (SELECT seq, list_filter(string_split(line, ' '), lambda x: x <> '') AS toks FROM text_lines WHERE line IS NOT NULL)
SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word, 1 AS one FROM t
