-- Every word occurrence with its line and position among the line's words.
WITH t AS (SELECT seq, list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '') AS toks FROM text_lines WHERE line IS NOT NULL)
SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM t
