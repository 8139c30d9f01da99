-- Each word with the arrival position of its first line.
SELECT word, min(seq) AS first_seq FROM (SELECT seq, unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word FROM text_lines) GROUP BY word
