-- Latest published value per word: its total count, as text.
SELECT word AS key, CAST(count(*) AS VARCHAR) AS value
FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word FROM text_lines) GROUP BY word
