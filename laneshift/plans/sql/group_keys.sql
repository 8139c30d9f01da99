-- The vocabulary.
SELECT DISTINCT word FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word FROM text_lines)
