-- Final per-word fold: the seed followed by 'word,' once per occurrence.
WITH tok AS (SELECT unnest(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')) AS word FROM text_lines)
SELECT word, '结果：' || repeat(word || ',', CAST(count(*) AS BIGINT)) AS acc FROM tok GROUP BY word
