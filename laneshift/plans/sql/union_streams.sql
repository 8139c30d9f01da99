-- Single-space token count over the union of both sources' lines.
WITH u AS (
    SELECT line FROM text_lines WHERE source_id = '001'
    UNION ALL
    SELECT line FROM text_lines WHERE source_id <> '001' OR source_id IS NULL
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM u) GROUP BY word
