-- Area name per delivery matching ids as whole numbers, 'not found...' on a miss.
WITH a AS (
    SELECT CAST(trim(area_id) AS BIGINT) AS k, area_id, area_name FROM areas
    WHERE regexp_full_match(trim(area_id), '[+-]?[0-9]{1,18}')
),
a1 AS (SELECT k, arg_max(area_name, area_id) AS area_name FROM a GROUP BY k),
p AS (
    SELECT DISTINCT ON (seq) seq, area_id,
           CASE WHEN regexp_full_match(trim(area_id), '[+-]?[0-9]{1,18}') THEN CAST(trim(area_id) AS BIGINT) END AS k
    FROM passes
)
SELECT p.seq, p.area_id, coalesce(a1.area_name, 'not found...') AS area_name
FROM p LEFT JOIN a1 ON a1.k = p.k
