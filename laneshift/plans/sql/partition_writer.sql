-- Last line written per word: 'word - total'.
SELECT word, word || ' - ' || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word FROM text_lines) GROUP BY word
